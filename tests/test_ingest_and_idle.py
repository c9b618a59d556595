"""Odd log lines, repeated ingests, and executor idle time on built rows."""

import datetime as dt
import json

import pytest

from callscope.functions import rate_to_long
from callscope.functions.sketch import lg_k_for
from callscope.operators.lateness import _seconds
from callscope.operators.telemetry import exception_class, executor_idle_seconds
from callscope.sources.rollup_store import read_partitioned_rollup, write_partitioned_rollup

LINES = "log_path string, line_no long, line string"
#: Lines made up for the test, damaged ones included, and how they are judged.
ODD_LINES = {
    '{"Event":"x"}': None,
    '{"Event":"x"}\t': None,
    ' {"Event":"x","Stage ID":1}\r': None,
    '{"Event":"SparkListenerTaskEnd","Stage ID":"one"}': None,
    "{}": None,
    '{"Event":"x"}{"Event":"y"}': "unparsable",
    '{"Event":"x"},{"Event":"y"}': "unparsable",
    '{"Event":"x"} trailing}': "unparsable",
    "{'Event':'x'}": "unparsable",
    '{"Event":"x"': "unparsable",
    "[1]": "unparsable",
    "17": "unparsable",
    " \t": "blank",
    "": "blank",
}


def log(spark, path, app, tasks):
    """A log made up for the test: its application line, if any, and task ends."""
    events = [{"Event": "SparkListenerApplicationStart", "App ID": app, "App Name": "n", "Timestamp": 1}] if app else []
    events += [{"Event": "SparkListenerTaskEnd", "Task Info": {"Task ID": t}} for t in tasks]
    return spark.createDataFrame([(path, i, json.dumps(e)) for i, e in enumerate(events)], LINES)


def test_idle_time(spark):
    changes = [
        ("a", "n", 1, "1", 0, 1), ("a", "n", 1, "1", 0, 1), ("a", "n", 2, "1", 10_000, -1),
        ("a", "n", 3, "2", 5_000, 1), ("b", "m", 1, "1", 7, -1),
    ]
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    tasks = [
        ("a", "1", at(4), 3_000), ("a", "1", at(5), 3_000), ("a", "1", at(12), 3_000),
        ("a", "driver", at(9), 9_000), ("a", "2", at(20), 5_000), ("a", "2", None, None),
    ]
    got = executor_idle_seconds(
        spark.createDataFrame(changes, "app_id string, app_name string, seq long, executor_id string, time_ms long, delta int"),
        spark.createDataFrame(tasks, "app_id string, executor_id string, finished_at timestamp, duration_ms long"),
    ).collect()
    # executor 1: held 0 to 10, busy 1 to 5 and 9 to 10; executor 2, never removed: held 5 to 20, busy 15 to 20
    assert sorted(map(tuple, got)) == [("a", "n", 25.0, 15.0, 0.6), ("b", "m", 0.0, 0.0, None)]


def test_rates_beyond_a_long(spark):
    rates = spark.createDataFrame([(1e19,), (-1e19,), (2.5,), (float("nan"),), (None,)], "r double")
    assert [r[0] for r in rates.select(rate_to_long("r")).collect()] == [2**63 - 1, -(2**63), 2, 0, None]


def test_exception_class_has_no_white_space_around_it(spark):
    # an error text made up for the test
    df = spark.createDataFrame([("\tjava.lang.Error \r\nmore",), (" a.B\t: text",)], "exception string")
    assert [r[0] for r in df.select(exception_class()).collect()] == ["java.lang.Error", "a.B"]


def test_empty_and_null_metrics_stay_apart(spark, tmp_path):
    day = dt.datetime(2026, 3, 2)
    rows = [(m, "DE", day, day, day.date(), 1.0, 1.0, 1.0, 1) for m in ("", None, "mos")]
    schema = "metric string, countryCode string, window_start timestamp, window_end timestamp, window_date date, min double, mean double, max double, total long"
    write_partitioned_rollup(spark.createDataFrame(rows, schema), str(tmp_path / "r"))
    held = read_partitioned_rollup(spark, str(tmp_path / "r"))
    assert {r["metric"] for r in held.collect()} == {"", None, "mos"}


def test_durations_and_sketch_limits():
    assert _seconds("1 hour 30 minutes") == 5400 and _seconds("interval 2 days") == 172_800
    with pytest.raises(ValueError):
        lg_k_for(0.0001)
