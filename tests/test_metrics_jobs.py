"""Metric-table jobs against DuckDB reference SQL and error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from _support import assert_same, data_dir, duckdb_rows
from callscope.plans import metrics as M

EXACT = [
    (M.metric_rollup, M.METRIC_ROLLUP_SQL),
    (M.rollup_summary, M.ROLLUP_SUMMARY_SQL),
    (M.rollup_weighted_summary, M.ROLLUP_WEIGHTED_SUMMARY_SQL),
    (M.metric_rollup_by_direction, M.METRIC_ROLLUP_BY_DIRECTION_SQL),
    (M.metric_daily_rollup, M.METRIC_DAILY_ROLLUP_SQL),
    (M.metric_rollup_partitioned_write, M.METRIC_ROLLUP_PARTITIONED_WRITE_SQL),
    (M.value_percentiles_exact, M.VALUE_PERCENTILES_EXACT_SQL),
    (M.metric_table_profile, M.METRIC_TABLE_PROFILE_SQL),
    (M.call_records, M.CALL_RECORDS_SQL),
    (M.metric_late_rows, M.METRIC_LATE_ROWS_SQL),
    (M.metric_input_checks, M.METRIC_INPUT_CHECKS_SQL),
    (M.metric_window_health, M.METRIC_WINDOW_HEALTH_SQL),
    (M.metric_rollup_backfill, M.METRIC_ROLLUP_BACKFILL_SQL),
    (M.metric_recent_context, M.METRIC_RECENT_CONTEXT_SQL),
    (M.watermark_delay_report, M.WATERMARK_DELAY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def _values(spark, folder, where="true"):
    rows = spark.read.parquet(f"{folder}/call_metrics.parquet").where(where)
    return rows


def _rank_ok(sorted_values, answer, q, tolerance):
    """``answer`` is a data value whose rank (any rank of equal values) lies
    within ``tolerance`` of ceil(q * n)."""
    n = len(sorted_values)
    target = max(1, math.ceil(q * n))
    import bisect

    lo = bisect.bisect_left(sorted_values, answer) + 1
    hi = bisect.bisect_right(sorted_values, answer)
    assert lo <= hi, f"{answer} is not a data value"
    return lo - tolerance <= target <= hi + tolerance


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_percentiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    vals = sorted(
        r[0]
        for r in duckdb_rows(
            "SELECT value FROM call_metrics WHERE metric = 'connect_duration'", folder
        )
        if r[0] is not None and not math.isnan(r[0])
    )
    got = {r["percentile"]: r["value"] for r in M.value_percentiles(spark, folder).collect()}
    assert set(got) == {"p25", "p50", "p75"}
    for label, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert _rank_ok(vals, got[label], q, 0.0001 * len(vals))


def _groups(folder, key_sql, where="true"):
    groups = {}
    for row in duckdb_rows(f"SELECT {key_sql}, value FROM call_metrics WHERE {where}", folder):
        *key, v = row
        groups.setdefault(tuple(key), [])
        if v is not None and not math.isnan(v):
            groups[tuple(key)].append(v)
    return {k: sorted(v) for k, v in groups.items()}


def test_percentiles_by_country_within_rank_error(spark):
    folder = data_dir("sf0.01")
    groups = _groups(folder, "metric, countryCode")
    rows = M.metric_percentiles_by_country(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r["metric"], r["countryCode"])]
        assert r["n"] == len(vals)
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            if not vals:
                assert r[col] is None
            else:
                assert _rank_ok(vals, r[col], q, 0.001 * len(vals)), (r, col)


def test_window_percentiles_within_rank_error(spark):
    folder = data_dir("odd")
    groups = _groups(
        folder, "metric, to_timestamp((epoch_ms(\"timestamp\") // 600000) * 600) AS ws", '"timestamp" IS NOT NULL'
    )
    rows = M.window_percentiles(spark, folder).collect()
    assert len(rows) == len(groups)
    import datetime as dt

    for r in rows:
        key = (r["metric"], r["window_start"].replace(tzinfo=dt.timezone.utc))
        vals = groups[key]
        assert r["n"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            if vals:
                assert _rank_ok(vals, r[col], q, 0.001 * len(vals))
            else:
                assert r[col] is None


def test_approx_distinct_within_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = {r["name"]: r["distinct"] for r in M.metric_table_profile(spark, folder).collect()}
    approx = M.distinct_column_values_approx(spark, folder).collect()
    assert [r["name"] for r in approx] == list(exact)
    for r in approx:
        assert abs(r["distinct"] - exact[r["name"]]) <= max(0.05 * exact[r["name"]], 2)


def test_window_distinct_calls_within_tolerance(spark):
    folder = data_dir("odd")
    exact = {
        (c, w): (n, d)
        for c, w, n, d in duckdb_rows(
            "SELECT countryCode, epoch_ms(\"timestamp\") // 600000, count(*), count(DISTINCT uuid) "
            "FROM call_metrics WHERE \"timestamp\" IS NOT NULL GROUP BY ALL",
            folder,
        )
    }
    rows = M.window_distinct_calls_approx(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        key = (r["countryCode"], int(r["window_start"].timestamp() * 1000) // 600000)
        n, d = exact[key]
        assert r["rows"] == n
        assert abs(r["calls"] - d) <= max(0.05 * d, 2)


def test_daily_rollup_folders(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "daily")
    M.metric_daily_rollup(spark, folder, out).count()
    years = [p.name for p in (tmp_path / "daily").iterdir() if p.is_dir()]
    assert years == ["year=2026"]
    months = sorted(p.name for p in (tmp_path / "daily" / "year=2026").iterdir())
    assert months == ["month=3"]
    days = {p.name for p in (tmp_path / "daily" / "year=2026" / "month=3").iterdir()}
    assert "day=2" in days and "day=02" not in days


def test_partitioned_read_prunes(spark, tmp_path):
    folder = data_dir("sf0.01")
    df = M.metric_rollup_partitioned_write(spark, folder, str(tmp_path / "r"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "window_date" in plan
    assert df.where(F.col("metric") != "loss_percentage").count() == 0


def test_input_checks_quarantine(spark, tmp_path):
    folder = data_dir("odd")
    q = str(tmp_path / "quarantine")
    counts = {r["problem"]: r["rows"] for r in M.metric_input_checks(spark, folder, q).collect()}
    stored = spark.read.parquet(q).groupBy("problem").count().collect()
    stored = {r["problem"]: r["count"] for r in stored}
    for p in ("null_timestamp", "null_value", "nan_value"):
        assert stored.get(p, 0) == counts[p]
    assert set(counts) == set(M.INPUT_PROBLEMS)
