"""Command line: run one job, or the rollup stream.

    python -m callscope list
    python -m callscope run <job> <data_dir> [--output DIR] [--show N]
    python -m callscope stream <input_dir> <output_dir> <checkpoint_dir>
        [--window 10 minutes] [--watermark 30 minutes] [--trigger 5 minutes | --available-now]
        [--max-files 1] [--restarts 3]

Under ``spark-submit`` the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from callscope.plans import event_logs, metrics, profiles, telemetry
from callscope.streaming import run_with_restarts, start_metric_rollup


def jobs() -> dict:
    """Every job ``name(spark, data_dir)`` of the plan modules."""
    found = {}
    for module in (metrics, profiles, telemetry, event_logs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="callscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    stream = sub.add_parser("stream", help="run the metric rollup stream")
    stream.add_argument("input_dir")
    stream.add_argument("output_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("--name", default="metric-rollup")
    stream.add_argument("--window", default="10 minutes")
    stream.add_argument("--watermark", default="30 minutes")
    stream.add_argument("--trigger", default="5 minutes")
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--max-files", type=int, default=1)
    stream.add_argument("--restarts", type=int, default=3)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name}\t{doc}")
        return 0

    spark = SparkSession.builder.appName(f"callscope-{args.command}").getOrCreate()
    if args.command == "run":
        table = jobs()
        if args.job not in table:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = table[args.job](spark, args.data_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    def start():
        return start_metric_rollup(
            spark,
            args.input_dir,
            args.output_dir,
            args.checkpoint_dir,
            query_name=args.name,
            window=args.window,
            watermark=args.watermark,
            max_files_per_trigger=args.max_files,
            trigger_interval=args.trigger,
            available_now=args.available_now,
        )

    run_with_restarts(start, max_restarts=args.restarts)
    return 0


if __name__ == "__main__":
    sys.exit(main())
