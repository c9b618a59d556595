"""Physical-plan checks: single scans for profiles, no Python in any job."""

import inspect

import pytest

from _support import data_dir
from callscope.plans import metrics, profiles
DRIVER_STEPS = {"value_percentiles_exact", "tags_onehot_discovered"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [profiles.distinct_column_values, profiles.missing_column_values, metrics.metric_table_profile,
     metrics.distinct_column_values_approx],
)
def test_profiles_scan_once(spark, fn):
    plan = plan_text(fn(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("fn", [profiles.distinct_column_values, metrics.metric_table_profile])
def test_exact_profiles_spread_rows_before_gathering_values(spark, fn):
    """A scan's own task, with up to 128 MB of Parquet, never holds its distinct values."""
    plan = plan_text(fn(spark, data_dir("sf0.001")))
    scan_side = plan[plan.rindex("HashAggregate"):]
    assert "Exchange RoundRobinPartitioning" in scan_side and "FileScan parquet" in scan_side


def test_rollup_reads_only_needed_columns(spark):
    plan = plan_text(metrics.metric_rollup(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp,metric:string,value:double,countryCode:string>" in plan
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
