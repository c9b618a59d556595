"""Loads into the metric history: any split and order gives the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from _support import assert_same, data_dir, spark_rows
from pyspark.sql import functions as F

from callscope.plans import history
from callscope.sources import generations
from callscope.sources.tables import read_table


def tables(spark, path):
    return spark_rows(history.read_history(spark, f"{path}/history")), spark_rows(history.read_quarantine(spark, f"{path}/quarantine"))


def load(rows, path):
    history.load_metrics(rows, f"{path}/history", f"{path}/quarantine")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_is_every_good_row_once(spark, scale):
    assert_same(history.metric_history_load(spark, data_dir(scale)), history.METRIC_HISTORY_SQL, data_dir(scale))


def test_loads_in_any_split_and_order(spark, tmp_path):
    rows = read_table(spark, data_dir("odd"), "call_metrics")
    load(rows, tmp_path / "whole")
    whole = tables(spark, tmp_path / "whole")
    assert whole[0] and whole[1]
    parts = [rows.where(F.pmod(F.xxhash64("uuid", "received_at"), F.lit(3)) == i) for i in (2, 0, 1)]
    for part in [*parts, parts[0], rows]:  # all again at the end
        load(part.unionByName(part.limit(20)), tmp_path / "parts")
    assert tables(spark, tmp_path / "parts") == whole


def row(day, **changed):
    at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    return {"timestamp": at, "uuid": "a", "metric": "mos", "value": 1.0, "countryCode": None, "callDirection": "", "received_at": at, **changed}


def test_newest_folders_replace_older_ones(spark, tmp_path):
    schema = "n int, key string"
    for rows in ([(1, "a"), (2, "b"), (3, None)], [(4, "a")], [(5, None), (6, "c d")]):
        generations.add_generation(spark.createDataFrame(rows, schema), str(tmp_path), ["key"])
    read = generations.read_newest(spark, str(tmp_path), ["key"], spark.createDataFrame([], schema).schema)
    assert spark_rows(read) == spark_rows(spark.createDataFrame([(4, "a"), (2, "b"), (5, None), (6, "c d")], schema))
    assert len(generations.superseded_folders(spark, str(tmp_path), ["key"])) == 2
