"""Jobs over the call-metric table: rollups, summaries, percentiles, checks.

All jobs read ``call_metrics`` (one row per measurement of a call) and group
by exact text: case and white space in ``metric`` and ``countryCode`` matter
and a null key is its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.sketch import approx_distinct
from callscope.operators import lateness, profile, quantiles, recent, rollup
from callscope.sources.metrics import CALL_MEASUREMENTS, METRIC_COLUMNS
from callscope.sources.rollup_store import (
    PARTITIONED_ROLLUP_COLUMNS,
    PARTITIONED_ROLLUP_SCHEMA,
    read_partitioned_rollup,
    write_partitioned_rollup,
)
from callscope.sources.tables import read_table
from callscope.workspace import run_dir

TABLE = "call_metrics"
ROLLUP_COLUMNS = ["metric", "countryCode", "window_start", "window_end", "min", "mean", "max", "total"]


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


# Reference SQL (DuckDB, tables as views) for the 10-minute batch rollup.
METRIC_ROLLUP_SQL = """
SELECT metric, countryCode,
       to_timestamp((epoch_ms("timestamp") // 600000) * 600) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 600000) * 600 + 600) AS window_end,
       min(value) AS "min", avg(value) AS mean, max(value) AS "max", count(*) AS total
FROM call_metrics
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def metric_rollup(spark: SparkSession, data_dir: str, window: str = "10 minutes") -> DataFrame:
    """Min, mean, max and row count per metric, country and tumbling window
    over the whole table, with no lateness rule."""
    return rollup.window_rollup(_metrics(spark, data_dir), window=window)


# Reference SQL for the per-key summary of the 10-minute rollup.
ROLLUP_SUMMARY_SQL = f"""
SELECT metric, countryCode, sum(total)::BIGINT AS total, avg(mean) AS mean, count(*) AS windows
FROM ({METRIC_ROLLUP_SQL}) r
GROUP BY ALL
"""


def rollup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the unweighted average of window means per metric and country."""
    return rollup.rollup_summary(rollup.window_rollup(_metrics(spark, data_dir)))


# Reference SQL for the summary with the row-weighted mean beside it.
ROLLUP_WEIGHTED_SUMMARY_SQL = f"""
SELECT metric, countryCode, sum(total)::BIGINT AS total, avg(mean) AS mean,
       sum(s) / sum(total) AS weighted_mean, count(*) AS windows
FROM (SELECT metric, countryCode, epoch_ms("timestamp") // 600000 AS w,
             avg(value) AS mean, sum(value) AS s, count(*) AS total
      FROM call_metrics WHERE "timestamp" IS NOT NULL GROUP BY ALL) r
GROUP BY ALL
"""


def rollup_weighted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary with both the plain mean of window means and the row-weighted
    mean, which is the true mean of the rows."""
    windows = rollup.window_rollup(_metrics(spark, data_dir), with_sum=True)
    return rollup.rollup_summary(windows, weighted=True).select(
        "metric", "countryCode", "total", "mean", "weighted_mean", "windows"
    )


# Reference SQL for the hourly rollup by call direction.
METRIC_ROLLUP_BY_DIRECTION_SQL = """
SELECT metric, countryCode, callDirection,
       to_timestamp((epoch_ms("timestamp") // 3600000) * 3600) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 3600000) * 3600 + 3600) AS window_end,
       min(value) AS "min", avg(value) AS mean, max(value) AS "max", count(*) AS total
FROM call_metrics
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def metric_rollup_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup per metric, country and call direction."""
    return rollup.window_rollup(
        _metrics(spark, data_dir), keys=("metric", "countryCode", "callDirection"), window="1 hour"
    )


# Reference SQL for the daily rollup.
METRIC_DAILY_ROLLUP_SQL = """
SELECT metric, countryCode, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       min(value) AS "min", avg(value) AS mean, max(value) AS "max", count(*) AS total
FROM call_metrics
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

DAILY_STORED_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("total", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def write_daily_rollup(daily: DataFrame, path: str) -> None:
    """Store a daily rollup as Parquet under ``year=YYYY/month=M/day=D``."""
    stored = daily.select(
        "metric",
        "countryCode",
        "min",
        "mean",
        "max",
        "total",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day"),
    )
    stored.repartition("year", "month", "day").write.mode("errorifexists").partitionBy("year", "month", "day").parquet(path)


def read_daily_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored daily rollup back with ``day`` as a date."""
    stored = spark.read.schema(DAILY_STORED_SCHEMA).parquet(path)
    return stored.select(
        "metric",
        "countryCode",
        F.make_date("year", "month", "day").alias("day"),
        "min",
        "mean",
        "max",
        "total",
    )


def metric_daily_rollup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily rollup per metric and country, written as Parquet partitioned by
    year, month and day; returns the stored table read back."""
    path = output_dir or run_dir(spark, "metric_daily_rollup")
    write_daily_rollup(rollup.daily_rollup(_metrics(spark, data_dir)), path)
    return read_daily_rollup(spark, path)


# Reference SQL for the partition read back of one day and metric.
METRIC_ROLLUP_PARTITIONED_WRITE_SQL = """
SELECT metric, countryCode,
       to_timestamp(w * 600) AS window_start, to_timestamp(w * 600 + 600) AS window_end,
       CAST(timezone('UTC', to_timestamp(w * 600)) AS DATE) AS window_date,
       min(value) AS "min", avg(value) AS mean, max(value) AS "max", count(*) AS total
FROM (SELECT *, epoch_ms("timestamp") // 600000 AS w FROM call_metrics
      WHERE "timestamp" IS NOT NULL AND metric = 'loss_percentage') m
WHERE CAST(timezone('UTC', to_timestamp(w * 600)) AS DATE) = DATE '2026-03-09'
GROUP BY metric, countryCode, w
"""


def metric_rollup_partitioned_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = "2026-03-09",
    metric: str = "loss_percentage",
) -> DataFrame:
    """Write the 10-minute rollup partitioned by window date and metric, then
    read back one day and metric; the filter prunes every other folder."""
    path = output_dir or run_dir(spark, "metric_rollup_partitioned")
    write_partitioned_rollup(rollup.window_rollup(_metrics(spark, data_dir), with_date=True), path)
    one = (F.col("window_date") == F.lit(day).cast("date")) & (F.col("metric") == F.lit(metric))
    return read_partitioned_rollup(spark, path, folders=one)


def value_percentiles(
    spark: SparkSession,
    data_dir: str,
    metric: str = "connect_duration",
    probabilities=(0.25, 0.5, 0.75),
    relative_error: float = 1e-4,
) -> DataFrame:
    """Approximate quartiles of one metric's values as labelled rows."""
    values = _metrics(spark, data_dir).where(F.col("metric") == F.lit(metric))
    return quantiles.percentiles(values, "value", probabilities, relative_error)


# Reference SQL for exact quartiles: the value at 1-based rank ceil(q * n).
# NaN sorts after every number, so ranking all values leaves the ranks of
# the numbers unchanged; n counts only the numbers.
VALUE_PERCENTILES_EXACT_SQL = """
WITH r AS (
  SELECT value AS v, row_number() OVER (ORDER BY value NULLS LAST) AS r,
         count(*) FILTER (WHERE NOT isnan(value)) OVER () AS n
  FROM call_metrics WHERE metric = 'connect_duration')
SELECT 'p25' AS percentile, v AS value FROM r WHERE n > 0 AND r = greatest(1, ceil(0.25 * n))
UNION ALL SELECT 'p50', v FROM r WHERE n > 0 AND r = greatest(1, ceil(0.5 * n))
UNION ALL SELECT 'p75', v FROM r WHERE n > 0 AND r = greatest(1, ceil(0.75 * n))
"""


def value_percentiles_exact(
    spark: SparkSession, data_dir: str, metric: str = "connect_duration", probabilities=(0.25, 0.5, 0.75)
) -> DataFrame:
    """Exact quartiles of one metric's values (relative error zero)."""
    values = _metrics(spark, data_dir).where(F.col("metric") == F.lit(metric))
    return quantiles.percentiles(values, "value", probabilities, 0)


def metric_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile per metric and country."""
    return quantiles.grouped_approx_quantiles(
        _metrics(spark, data_dir),
        ["metric", "countryCode"],
        "value",
        [0.5, 0.95, 0.99],
        ["p50", "p95", "p99"],
        relative_error=1e-3,
    )


def window_percentiles(spark: SparkSession, data_dir: str, window: str = "10 minutes") -> DataFrame:
    """Approximate median and 90th percentile per metric and window."""
    df = _metrics(spark, data_dir).where(F.col("timestamp").isNotNull())
    df = df.withColumn("window_start", F.window("timestamp", window).start)
    return quantiles.grouped_approx_quantiles(
        df, ["metric", "window_start"], "value", [0.5, 0.9], ["p50", "p90"], relative_error=1e-3
    )


def window_distinct_calls_approx(spark: SparkSession, data_dir: str, window: str = "10 minutes", rsd: float = 0.008) -> DataFrame:
    """Rows (exact) and approximate distinct calls per country and window,
    from one mergeable sketch per group."""
    df = _metrics(spark, data_dir).where(F.col("timestamp").isNotNull())
    return df.groupBy("countryCode", F.window("timestamp", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct(F.col("uuid"), T.StringType(), rsd).alias("calls")
    )


# Reference SQL for the one-pass profile of the metric table.
METRIC_TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('timestamp', (SELECT count(DISTINCT "timestamp") FROM call_metrics), (SELECT count(*) FILTER ("timestamp" IS NULL) FROM call_metrics)),
  ('uuid', (SELECT count(DISTINCT uuid) FROM call_metrics), (SELECT count(*) FILTER (uuid IS NULL OR uuid = '') FROM call_metrics)),
  ('metric', (SELECT count(DISTINCT metric) FROM call_metrics), (SELECT count(*) FILTER (metric IS NULL OR metric = '') FROM call_metrics)),
  ('value', (SELECT count(DISTINCT value) FROM call_metrics), (SELECT count(*) FILTER (value IS NULL) FROM call_metrics)),
  ('countryCode', (SELECT count(DISTINCT countryCode) FROM call_metrics), (SELECT count(*) FILTER (countryCode IS NULL OR countryCode = '') FROM call_metrics)),
  ('callDirection', (SELECT count(DISTINCT callDirection) FROM call_metrics), (SELECT count(*) FILTER (callDirection IS NULL OR callDirection = '') FROM call_metrics)),
  ('received_at', (SELECT count(DISTINCT received_at) FROM call_metrics), (SELECT count(*) FILTER (received_at IS NULL) FROM call_metrics))
) t(name, "distinct", missing)
"""


def metric_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and missing counts for every metric column in one pass."""
    return profile.column_profile(_metrics(spark, data_dir))


def distinct_column_values_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts for every metric column in one pass."""
    return profile.approx_distinct_column_values(_metrics(spark, data_dir), rsd)


# Reference SQL for rows dropped as late, per metric and arrival hour.
METRIC_LATE_ROWS_SQL = """
WITH b AS (
  SELECT *, to_timestamp((epoch_ms(received_at) // 3600000) * 3600) AS received_hour FROM call_metrics),
h AS (
  SELECT received_hour, max("timestamp") AS mx FROM b GROUP BY 1),
w AS (
  SELECT received_hour,
         max(mx) OVER (ORDER BY received_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS wm
  FROM h),
m AS (
  SELECT b.*, ("timestamp" IS NOT NULL AND
               to_timestamp((epoch_ms("timestamp") // 600000) * 600 + 600) <= w.wm) AS late
  FROM b JOIN w USING (received_hour))
SELECT metric, received_hour,
       count(*) FILTER (late) AS late_rows,
       count(*) AS batch_rows,
       max(epoch_ms(received_at) - epoch_ms("timestamp")) FILTER (late) AS max_delay_ms
FROM m
GROUP BY ALL
HAVING count(*) FILTER (late) > 0
"""


def metric_late_rows(spark: SparkSession, data_dir: str, window: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """Rows an hourly-batched rollup stream drops as too late, per metric and
    arrival hour, with the batch's row count and the largest delay."""
    marked = lateness.mark_late_rows(_metrics(spark, data_dir), window=window, delay=delay)
    delay_ms = F.unix_millis("received_at") - F.unix_millis("timestamp")
    agg = marked.groupBy("metric", F.col("batch_start").alias("received_hour")).agg(
        F.count_if("late").alias("late_rows"),
        F.count(F.lit(1)).alias("batch_rows"),
        F.max(F.when(F.col("late"), delay_ms)).alias("max_delay_ms"),
    )
    return agg.where(F.col("late_rows") > 0)


INPUT_PROBLEMS = ["null_timestamp", "null_value", "nan_value", "repeated_row", "late_row"]

# Reference SQL for the input checks.
METRIC_INPUT_CHECKS_SQL = """
WITH b AS (
  SELECT *, epoch_ms(received_at) // 3600000 AS hour_no FROM call_metrics),
h AS (
  SELECT hour_no, max("timestamp") AS mx FROM b GROUP BY 1),
w AS (
  SELECT hour_no,
         max(mx) OVER (ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS wm
  FROM h),
late AS (
  SELECT count(*) AS n FROM b JOIN w USING (hour_no)
  WHERE "timestamp" IS NOT NULL AND to_timestamp((epoch_ms("timestamp") // 600000) * 600 + 600) <= w.wm)
SELECT * FROM (VALUES
  ('null_timestamp', (SELECT count(*) FILTER (WHERE "timestamp" IS NULL) FROM call_metrics)),
  ('null_value', (SELECT count(*) FILTER (WHERE value IS NULL) FROM call_metrics)),
  ('nan_value', (SELECT count(*) FILTER (WHERE isnan(value)) FROM call_metrics)),
  ('repeated_row', (SELECT coalesce(sum(c - 1), 0)::BIGINT FROM (
      SELECT count(*) AS c FROM call_metrics
      GROUP BY "timestamp", uuid, metric, value, countryCode, callDirection, received_at))),
  ('late_row', (SELECT n FROM late))
) t(problem, "rows")
"""


def metric_input_checks(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Count rows by problem and quarantine the unusable ones.

    Rows with a null timestamp, a null value or a NaN value are written,
    with their problem, to a Parquet quarantine table.  Returned: one row
    per problem (all five always present) with its row count.
    """
    df = _metrics(spark, data_dir)
    cols = df.columns
    marked = lateness.mark_late_rows(df)
    problem_flags = F.array_compact(
        F.array(
            F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
            F.when(F.col("value").isNull(), F.lit("null_value")),
            F.when(F.isnan("value"), F.lit("nan_value")),
        )
    )
    path = quarantine_dir or run_dir(spark, "metric_quarantine")
    (
        df.select(*cols, F.explode(problem_flags).alias("problem"))
        .write.mode("errorifexists")
        .parquet(path)
    )
    # One grouped pass gives every count: copies of a row fall in one group
    # (its late flag derives from the row), so repeats are count - 1 there.
    grouped = marked.groupBy(*cols, "late").agg(F.count(F.lit(1)).alias("c"))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("long")

    counts = grouped.agg(
        rows_where(F.col("timestamp").isNull()).alias("null_timestamp"),
        rows_where(F.col("value").isNull()).alias("null_value"),
        rows_where(F.isnan("value")).alias("nan_value"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("repeated_row"),
        rows_where(F.col("late")).alias("late_row"),
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(p).alias("problem"), F.col(p).alias("rows")) for p in INPUT_PROBLEMS]))
    )


def metric_window_health(spark: SparkSession, data_dir: str, window: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """Per metric and window, the rows that distort or miss the rollup:
    NaN values, the collectors' -1 sentinel, rows without a country, and
    rows an hourly-batched stream drops as late, beside the row count.
    Rows without an event time belong to no window and are left out."""
    marked = lateness.mark_late_rows(_metrics(spark, data_dir), window=window, delay=delay)
    marked = marked.where(F.col("timestamp").isNotNull())
    return marked.groupBy("metric", F.window("timestamp", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.isnan("value")).alias("nan_rows"),
        F.count_if(F.col("value") == F.lit(-1.0)).alias("sentinel_rows"),
        F.count_if(F.col("countryCode").isNull() | (F.col("countryCode") == F.lit(""))).alias("no_country_rows"),
        F.count_if("late").alias("late_rows"),
    )


# Reference SQL for window health.
METRIC_WINDOW_HEALTH_SQL = """
WITH b AS (
  SELECT *, epoch_ms(received_at) // 3600000 AS hour_no FROM call_metrics),
h AS (SELECT hour_no, max("timestamp") AS mx FROM b GROUP BY 1),
w AS (
  SELECT hour_no,
         max(mx) OVER (ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS wm
  FROM h)
SELECT metric, to_timestamp((epoch_ms("timestamp") // 600000) * 600) AS window_start, count(*) AS "rows",
       count(*) FILTER (WHERE isnan(value)) AS nan_rows,
       count(*) FILTER (WHERE value = -1.0) AS sentinel_rows,
       count(*) FILTER (WHERE countryCode IS NULL OR countryCode = '') AS no_country_rows,
       count(*) FILTER (WHERE to_timestamp((epoch_ms("timestamp") // 600000) * 600 + 600) <= w.wm) AS late_rows
FROM b JOIN w USING (hour_no)
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def metric_rollup_backfill(spark: SparkSession, data_dir: str, window: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """The windows the hourly-batched rollup stream emits for the whole
    table, computed as one batch job: for rebuilding history without
    replaying every arrival hour through the stream."""
    return lateness.rollup_as_streamed(_metrics(spark, data_dir), window=window, delay=delay).select(
        *PARTITIONED_ROLLUP_COLUMNS
    )


# Reference SQL for the backfill: rows not late for their arrival hour,
# windows closed by the final watermark.
METRIC_ROLLUP_BACKFILL_SQL = """
WITH b AS (
  SELECT *, epoch_ms(received_at) // 3600000 AS hour_no FROM call_metrics),
h AS (SELECT hour_no, max("timestamp") AS mx FROM b GROUP BY 1),
w AS (
  SELECT hour_no,
         max(mx) OVER (ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS wm
  FROM h),
k AS (
  SELECT b.*, epoch_ms("timestamp") // 600000 AS win FROM b JOIN w USING (hour_no)
  WHERE "timestamp" IS NOT NULL
    AND (w.wm IS NULL OR to_timestamp((epoch_ms("timestamp") // 600000) * 600 + 600) > w.wm)),
f AS (SELECT max("timestamp") - INTERVAL 30 MINUTES AS fw FROM call_metrics)
SELECT metric, countryCode, to_timestamp(win * 600) AS window_start, to_timestamp(win * 600 + 600) AS window_end,
       CAST(timezone('UTC', to_timestamp(win * 600)) AS DATE) AS window_date,
       min(value) AS "min", avg(value) AS mean, max(value) AS "max", count(*) AS total
FROM k, f
WHERE to_timestamp(win * 600 + 600) <= f.fw
GROUP BY metric, countryCode, win
"""


def metric_recent_context(spark: SparkSession, data_dir: str, window: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """Every measurement beside the latest rollup window that its metric and
    country had published by then, to judge calls without looking ahead."""
    rows = _metrics(spark, data_dir).select(*METRIC_COLUMNS)
    windows = lateness.rollup_as_streamed(rows, window=window, delay=delay)
    return recent.with_recent_window(rows, windows, window=window, delay=delay)


# Reference SQL for the recent context.  Keys are compared as text that tells
# null from ''.
METRIC_RECENT_CONTEXT_SQL = f"""
WITH r AS (SELECT *, coalesce('=' || metric, '') AS m, coalesce('=' || countryCode, '') AS c
           FROM ({METRIC_ROLLUP_BACKFILL_SQL})),
q AS (SELECT *, "timestamp" - INTERVAL 30 MINUTES AS known, coalesce('=' || metric, '') AS m, coalesce('=' || countryCode, '') AS c
      FROM call_metrics)
SELECT q."timestamp", q.uuid, q.metric, q.value, q.countryCode, q.callDirection, q.received_at,
       r.window_end AS recent_window_end, r."min" AS recent_min, r.mean AS recent_mean, r."max" AS recent_max,
       r.total AS recent_total
FROM q ASOF LEFT JOIN r ON q.m = r.m AND q.c = r.c AND q.known >= r.window_end
"""


#: Watermark delays, in minutes, that the delay report compares.
COMPARED_DELAYS = (10, 30, 60, 120, 240, 480)


def watermark_delay_report(spark: SparkSession, data_dir: str, delays: Sequence[int] = COMPARED_DELAYS) -> DataFrame:
    """Per watermark delay: rows the rollup stream would lose, windows they
    would damage, and the most windows it would hold open."""
    return lateness.watermark_delay_costs(_metrics(spark, data_dir), delays)


# Reference SQL for the delay report.
WATERMARK_DELAY_REPORT_SQL = f"""
WITH d AS (SELECT unnest([{", ".join(map(str, COMPARED_DELAYS))}])::INTEGER AS delay_minutes),
b AS (SELECT *, epoch_ms(received_at) // 3600000 AS hour_no, epoch_ms("timestamp") // 600000 * 600000 + 600000 AS window_end
      FROM call_metrics),
h AS (SELECT hour_no, epoch_ms(max("timestamp")) AS mx FROM b GROUP BY 1),
w AS (SELECT hour_no, max(mx) OVER (ORDER BY hour_no) AS seen,
             max(mx) OVER (ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
      FROM h),
g AS (SELECT delay_minutes, metric, countryCode, window_end, count(*) AS n,
             count(*) FILTER (window_end <= seen_before - delay_minutes * 60000) AS late,
             min(hour_no) FILTER (seen_before IS NULL OR window_end > seen_before - delay_minutes * 60000) AS opened
      FROM b JOIN w USING (hour_no), d WHERE "timestamp" IS NOT NULL GROUP BY ALL),
o AS (SELECT delay_minutes, w.hour_no, count(*) AS n
      FROM g JOIN w ON g.opened <= w.hour_no AND g.window_end > w.seen - delay_minutes * 60000 GROUP BY ALL)
SELECT delay_minutes, coalesce(sum(late), 0)::BIGINT AS late_rows, 100.0::DOUBLE * sum(late) / sum(n) AS loss_percentage,
       count(*) FILTER (late > 0) AS damaged_windows,
       coalesce((SELECT max(o.n) FROM o WHERE o.delay_minutes = d.delay_minutes), 0) AS peak_open_windows
FROM d LEFT JOIN g USING (delay_minutes) GROUP BY delay_minutes
"""


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call: its time span, commonest country and direction, and its
    latest value of each quality measurement.  Redelivered rows count once."""
    # Dealt by call first, so that equal rows and then calls meet without another shuffle.
    rows = _metrics(spark, data_dir).where(F.col("uuid").isNotNull()).repartition("uuid").distinct()

    def latest(metric: str):
        held = F.when(F.col("metric") == metric, F.struct("received_at", "value"))
        return F.max(held)["value"].alias(metric)

    def commonest(column: str):
        return F.mode(F.nullif(F.col(column), F.lit("")), True).alias(column)

    return rows.groupBy("uuid").agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        commonest("countryCode"),
        commonest("callDirection"),
        F.count(F.lit(1)).alias("measurements"),
        *map(latest, CALL_MEASUREMENTS),
    )


# Reference SQL for call records.
CALL_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM call_metrics WHERE uuid IS NOT NULL),
c AS (SELECT uuid, first(t ORDER BY n DESC, t) AS t
      FROM (SELECT uuid, countryCode AS t, count(*) AS n FROM r WHERE countryCode <> '' GROUP BY ALL) GROUP BY uuid),
d AS (SELECT uuid, first(t ORDER BY n DESC, t) AS t
      FROM (SELECT uuid, callDirection AS t, count(*) AS n FROM r WHERE callDirection <> '' GROUP BY ALL) GROUP BY uuid)
SELECT r.uuid, min("timestamp") AS first_at, max("timestamp") AS last_at, any_value(c.t) AS countryCode,
       any_value(d.t) AS callDirection, count(*) AS measurements,
       {", ".join(f"first(value ORDER BY received_at DESC, value DESC) FILTER (WHERE metric = '{m}') AS {m}" for m in CALL_MEASUREMENTS)}
FROM r LEFT JOIN c ON c.uuid = r.uuid LEFT JOIN d ON d.uuid = r.uuid GROUP BY r.uuid
"""
