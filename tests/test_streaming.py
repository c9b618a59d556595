"""The streaming rollup on small landing files built by the tests.

Times are minutes after 2024-01-01 00:00 UTC; one key, 10-minute windows,
a 30-minute watermark delay and one file per micro-batch.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from callscope.streaming import  run_with_restarts, start_metric_rollup

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def rows_at(minutes, value=None):
    out = []
    for m in minutes:
        ts = None if m is None else T0 + dt.timedelta(minutes=m)
        v = float(m if value is None else value) if m is not None else 0.0
        out.append((ts, f"call-{m}", "mos", v, "US", "inbound", (ts or T0) + dt.timedelta(seconds=5)))
    return out


def windows(spark, out):
    rows = spark.read.parquet(out).collect()
    return sorted(
        (int((r["window_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 60), r["total"], r["mean"])
        for r in rows
    )


def dirs(tmp_path):
    return str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")


def run(spark, tmp_path, **kw):
    src, out, ckpt = dirs(tmp_path)
    q = start_metric_rollup(spark, src, out, ckpt, available_now=True, state_partitions=2, **kw)
    q.awaitTermination()
    return q


def test_restarts_are_bounded(spark, tmp_path):
    src, out, ckpt = dirs(tmp_path)
    os.makedirs(os.path.join(src, "batch=000"))
    with open(os.path.join(src, "batch=000", "part-0.parquet"), "wb") as fh:
        fh.write(b"corrupt")  # deliberately corrupt, made up for the test
    failures = []

    def start():
        return start_metric_rollup(spark, src, out, ckpt, available_now=True, state_partitions=2)

    with pytest.raises(StreamingQueryException):
        run_with_restarts(start, max_restarts=2, on_failure=lambda e, n: failures.append(n))
    assert failures == [0, 1, 2]


def test_empty_paths_are_rejected(spark, tmp_path):
    src, out, ckpt = dirs(tmp_path)
    for args in (("", out, ckpt), (src, " ", ckpt), (src, out, "")):
        with pytest.raises(ValueError):
            start_metric_rollup(spark, *args)


def test_given_vocabulary_expansion_runs_on_a_stream(spark, tmp_path):
    from callscope.operators.reshape import expand_array

    src = str(tmp_path / "profiles")
    spark.createDataFrame([(1, ["vip", "x"]), (2, None), (3, ["VIP"])], "id long, tags array<string>").write.parquet(src)
    stream = spark.readStream.schema("id long, tags array<string>").parquet(src)
    flagged = expand_array(stream, "tags", ["vip", "VIP", "spam"], on_collision="suffix")
    out = str(tmp_path / "out")
    q = flagged.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(out)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "tags_vip", "tags_VIP__2", "tags_spam").collect())
    assert got == [(1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 1, 0)]
