"""Telemetry jobs against DuckDB reference SQL and small built cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from _support import assert_same, data_dir
from callscope.operators import telemetry as tm
from callscope.plans import telemetry as T

NAMES = sorted(n[:-4].lower() for n in dir(T) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same(getattr(T, name)(spark, folder), getattr(T, name.upper() + "_SQL"), folder)


def test_task_duration_percentiles_within_rank_error(spark):
    import math
    from collections import defaultdict

    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/task_ends.parquet").select("app_id", "executor_id", "duration_ms").collect()
    groups = defaultdict(list)
    for r in raw:
        groups[(r[0], r[1])].append(r[2])
    rows = T.task_duration_percentiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r["app_id"], r["executor_id"])])
        assert r["tasks"] == len(vals) and r["max_ms"] == vals[-1]
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = max(1, math.ceil(q * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(target - k) for k in ranks) <= 0.001 * len(vals)


def test_executor_running_counts_on_built_rows(spark):
    # Made-up executor events: a removal without an add, a tie in time
    # broken by position, and a repeated row.
    rows = [
        ("app", "a", "1", "h1", 100, 1, 4, 1),
        ("app", "a", "2", "h2", 100, 1, None, 2),
        ("app", "a", "9", None, 150, -1, None, 3),
        ("app", "a", "1", None, 200, -1, None, 4),
        ("app", "a", "1", None, 200, -1, None, 4),
    ]
    df = spark.createDataFrame(
        rows, "app_id string, app_name string, executor_id string, host string, time_ms long, delta int, cores int, seq long"
    )
    live = sorted((r["seq"], r["live"]) for r in tm.running_live(df).collect())
    assert live == [(1, 1), (2, 2), (3, 1), (4, 0)]
    cores = sorted((r["seq"], r["cores_held"]) for r in tm.running_cores(df).collect())
    assert cores == [(1, 4), (2, 4), (3, 4), (4, 0)]


def test_run_status_on_built_rows(spark):
    # Made-up lifecycle events of three runs of one query.
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("q", "r1", "s", "started", None, t, None),
        ("q", "r1", "s", "progress", 0, t, None),
        ("q", "r1", "s", "progress", 3, t, None),
        ("q", "r1", "s", "terminated", None, t + dt.timedelta(seconds=5), "java.lang.IllegalStateException: boom\n\tat x"),
        ("q", "r2", "s", "started", None, t + dt.timedelta(seconds=65), None),
        ("q", "r2", "s", "progress", 3, t + dt.timedelta(seconds=66), None),
        ("q", "r2", "s", "terminated", None, t + dt.timedelta(seconds=70), None),
        ("q", "r3", "s", "started", None, t + dt.timedelta(seconds=80), None),
    ]
    df = spark.createDataFrame(
        [("app", "name") + r for r in rows],
        "app_id string, app_name string, query_id string, run_id string, stream_name string, phase string, "
        "batch_id long, event_time timestamp, exception string",
    )
    runs = {r["run_id"]: r for r in tm.run_status(df).collect()}
    assert [runs[k]["status"] for k in ("r1", "r2", "r3")] == ["failed", "stopped", "running"]
    assert runs["r1"]["last_batch"] == 3 and runs["r1"]["batches"] == 2
    cls = df.select(tm.exception_class()).where("exception is not null").first()[0]
    assert cls == "java.lang.IllegalStateException"


def test_running_sum_across_buckets(spark):
    import random

    rng = random.Random(3)
    rows = [("a" if i % 3 else "b", rng.randint(0, 5000), i, rng.choice([1, -1, 2])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, time_ms long, seq long, v long")
    got = {r["seq"]: r["run"] for r in tm.running_sum(df, ["k"], "v", "run", bucket_ms=250).collect()}
    want, totals = {}, {}
    for k, t, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        totals[k] = totals.get(k, 0) + v
        want[seq] = totals[k]
    assert got == want


def test_query_shape_keeps_all_but_literals(spark):
    # Made-up query texts: a quote without a partner, a quoted line break, digits within names.
    texts = ["SELECT  'a\n1' ,\t12.5 FROM t1 ", "it's 7", "''", "É '", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(tm.query_shape(F.col("t"))).collect()
    assert [r[0] for r in got] == ["SELECT ? , ?.? FROM t?", "it's ?", "?", "É '", "", None]


def test_source_breaks_across_hours_and_restarts(spark):
    # Made-up reports: a batch read again after a restart an hour later, a skipped part, and a null source.
    t = dt.datetime(2024, 1, 1, 0, 59)
    reports = [
        ("r1", 0, t, [("0", "5", 5), None]),
        ("r2", 0, t + dt.timedelta(hours=3), [("0", "5", 5), (None, "1", 1)]),
        ("r2", 1, t + dt.timedelta(hours=3, seconds=1), [("5", "9", 4), ("1", "2", 1)]),
        ("r2", 2, t + dt.timedelta(hours=3, minutes=2), [("10", "12", 2), ("2", "3", 1)]),
    ]
    schema = "query_id string, run_id string, batch_id long, reported_at timestamp, sources array<struct<start_offset: string, end_offset: string, input_rows: long>>"
    df = spark.createDataFrame([("q", *r) for r in reports + reports[:1]], schema)
    got = sorted(tuple(r)[1:] for r in tm.source_breaks(df).collect())
    assert got == [(0, "r2", 0, "repeated", "0", "5", 5, True), (0, "r2", 2, "jump", "10", "9", 2, False)]


def test_next_start_is_of_another_run(spark):
    # Made-up runs: a fails at once, at the time of its own start; b starts twice, and nothing follows c.
    t = [dt.datetime(2024, 1, 1, 0, 0, s) for s in range(10)]
    starts = [("q", "a", t[1]), ("q", "a", t[2]), ("q", "b", t[3]), ("q", "b", t[4]), ("q", "c", t[5])]
    events = spark.createDataFrame([(*s, "started") for s in starts], "query_id string, run_id string, event_time timestamp, phase string")
    failures = spark.createDataFrame([("q", "a", t[1]), ("q", "b", t[4]), ("q", "c", t[6])], "query_id string, run_id string, failed_at timestamp")
    got = {r["run_id"]: r["restarted_at"] for r in tm.next_starts(failures, events).collect()}
    assert got == {"a": t[3], "b": t[5], "c": None}
