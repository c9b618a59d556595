"""Jobs over Spark run telemetry: tasks, executors, SQL executions, streams.

Inputs are the flat telemetry tables ``task_ends``, ``executor_changes``,
``sql_executions``, ``query_progress``, ``query_state`` and ``query_events``.  Executor,
stage, task and execution ids are unique only within one application, so
every job keys by ``app_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.time import iso_instant, utc_floor
from callscope.operators import quantiles, telemetry as tm
from callscope.sources.tables import read_table
from callscope.workspace import written


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- tasks


def task_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, mean, max and sum of every task measure per application
    and executor, over the tasks that report it."""
    return tm.measure_stats(_t(spark, data_dir, "task_ends"), ["app_id", "app_name", "executor_id"], tm.TASK_MEASURES)


def _measure_sql(table: str, keys: str, measures: list[str]) -> str:
    parts = [
        f"SELECT {keys}, '{m}' AS measure, count({m}) AS tasks, min({m}) AS \"min\", "
        f"sum({m}) / count({m}) AS mean, max({m}) AS \"max\", sum({m})::BIGINT AS \"sum\" "
        f"FROM {table} GROUP BY ALL HAVING count({m}) > 0"
        for m in measures
    ]
    return "\nUNION ALL\n".join(parts)


# Reference SQL for per-executor task measure statistics.
TASK_METRIC_STATS_SQL = _measure_sql("task_ends", "app_id, app_name, executor_id", tm.TASK_MEASURES)


def task_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and completed task counts per application, executor and end
    reason; the outcome follows the failed flag alone."""
    tasks = _t(spark, data_dir, "task_ends")
    return tasks.groupBy("app_id", "app_name", "executor_id", tm.task_outcome().alias("outcome"), "reason").agg(
        F.count(F.lit(1)).alias("tasks")
    )


# Reference SQL for task outcomes.
TASK_OUTCOMES_SQL = """
SELECT app_id, app_name, executor_id, CASE WHEN failed THEN 'failed' ELSE 'completed' END AS outcome,
       reason, count(*) AS tasks
FROM task_ends GROUP BY ALL
"""


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of task duration per
    application and executor, with the exact maximum."""
    tasks = _t(spark, data_dir, "task_ends")
    acc = quantiles.accuracy_for(1e-3)
    agg = tasks.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], acc).alias("_q"),
        F.max("duration_ms").alias("max_ms"),
    )
    return agg.select(
        "app_id",
        "executor_id",
        "tasks",
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p95", "p99"])],
        "max_ms",
    )


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and stage attempt: task count, exact median and
    longest duration, and their ratio (null when the median is 0)."""
    tasks = _t(spark, data_dir, "task_ends")
    stats = quantiles.grouped_exact_stats(tasks, ["app_id", "stage_id", "stage_attempt"], "duration_ms", 0.5, "median_ms")
    return stats.select(
        "app_id",
        "stage_id",
        "stage_attempt",
        F.col("n").alias("tasks"),
        "median_ms",
        F.col("max").alias("max_ms"),
        F.when(F.col("median_ms") != 0, F.col("max") / F.col("median_ms")).cast("double").alias("skew"),
    )


# Reference SQL for straggler stages.
STAGE_TASK_SKEW_SQL = """
WITH r AS (
  SELECT app_id, stage_id, stage_attempt, duration_ms,
         row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt ORDER BY duration_ms) AS r,
         count(*) OVER (PARTITION BY app_id, stage_id, stage_attempt) AS n
  FROM task_ends)
SELECT app_id, stage_id, stage_attempt, any_value(n) AS tasks,
       max(duration_ms) FILTER (WHERE r = greatest(1, ceil(n / 2))) AS median_ms,
       max(duration_ms) AS max_ms,
       CASE WHEN max(duration_ms) FILTER (WHERE r = greatest(1, ceil(n / 2))) = 0 THEN NULL
            ELSE max(duration_ms) / max(duration_ms) FILTER (WHERE r = greatest(1, ceil(n / 2))) END AS skew
FROM r GROUP BY ALL
"""


def spill_top_executors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` executors that spilled most bytes to disk across all
    applications, with memory spill and the number of spilling tasks."""
    tasks = _t(spark, data_dir, "task_ends")
    per_exec = tasks.groupBy("app_id", "executor_id").agg(
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.count_if(F.col("disk_spill_bytes") > 0).alias("spill_tasks"),
    )
    ranked = tm.top_k(
        per_exec.where(F.col("disk_spill_bytes") > 0),
        k,
        [F.col("disk_spill_bytes").desc(), F.col("app_id").asc(), F.col("executor_id").asc()],
    )
    return ranked.select("rank", "app_id", "executor_id", "disk_spill_bytes", "memory_spill_bytes", "spill_tasks")


# Reference SQL for the top disk-spilling executors.
SPILL_TOP_EXECUTORS_SQL = """
SELECT (row_number() OVER (ORDER BY d DESC, app_id, executor_id))::INTEGER AS rank,
       app_id, executor_id, d AS disk_spill_bytes, m AS memory_spill_bytes, t AS spill_tasks
FROM (SELECT app_id, executor_id, sum(disk_spill_bytes)::BIGINT AS d, sum(memory_spill_bytes)::BIGINT AS m,
             count(*) FILTER (WHERE disk_spill_bytes > 0) AS t
      FROM task_ends GROUP BY ALL HAVING sum(disk_spill_bytes) > 0)
ORDER BY d DESC, app_id, executor_id LIMIT 10
"""


def stage_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and stage: task attempts, failures, failure share
    and the most common failure reason (smallest text on a tie)."""
    tasks = _t(spark, data_dir, "task_ends")
    per_reason = tasks.groupBy("app_id", "stage_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("failed").alias("failed")
    )
    top_order = F.when(F.col("failed") > 0, F.struct((-F.col("failed")).alias("f"), F.col("reason").alias("r")))
    agg = per_reason.groupBy("app_id", "stage_id").agg(
        F.sum("rows").alias("tasks"),
        F.sum("failed").alias("failed_tasks"),
        F.min_by("reason", top_order).alias("top_reason"),
    )
    return agg.select(
        "app_id",
        "stage_id",
        F.col("tasks").cast("long").alias("tasks"),
        F.col("failed_tasks").cast("long").alias("failed_tasks"),
        (F.col("failed_tasks") / F.col("tasks")).cast("double").alias("failure_rate"),
        "top_reason",
    )


# Reference SQL for stage failure rates.
STAGE_FAILURE_RATE_SQL = """
WITH r AS (
  SELECT app_id, stage_id, reason, count(*) AS n, count(*) FILTER (WHERE failed) AS f
  FROM task_ends GROUP BY ALL)
SELECT app_id, stage_id, sum(n)::BIGINT AS tasks, sum(f)::BIGINT AS failed_tasks,
       sum(f) / sum(n) AS failure_rate,
       arg_min(reason, (-f, reason)) FILTER (WHERE f > 0) AS top_reason
FROM r GROUP BY ALL
"""


# ------------------------------------------------------------- executors


def executor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: distinct events, executors live after the last
    event, and the least and greatest live count reached."""
    live = tm.running_live(_t(spark, data_dir, "executor_changes"))
    order = F.struct("time_ms", "seq")
    return live.groupBy("app_id", "app_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.max_by("live", order).alias("live"),
        F.min("live").alias("min_live"),
        F.max("live").alias("max_live"),
    )


_LIVE_CTES = """
d AS (SELECT DISTINCT * FROM executor_changes),
l AS (SELECT *, sum(delta) OVER (PARTITION BY app_id ORDER BY time_ms, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS live FROM d)
"""
_LIVE_SQL = "WITH " + _LIVE_CTES

# Reference SQL for live executor counts.
EXECUTOR_COUNTS_SQL = _LIVE_SQL + """
SELECT app_id, app_name, count(*) AS events, arg_max(live, (time_ms, seq))::BIGINT AS live,
       min(live)::BIGINT AS min_live, max(live)::BIGINT AS max_live
FROM l GROUP BY ALL
"""


def executor_live_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of live executors after every add or removal event."""
    live = tm.running_live(_t(spark, data_dir, "executor_changes"))
    return live.select("app_id", "seq", "time_ms", "executor_id", "delta", "live")


# Reference SQL for the live executor timeline.
EXECUTOR_LIVE_TIMELINE_SQL = _LIVE_SQL + """
SELECT app_id, seq, time_ms, executor_id, delta, live::BIGINT AS live FROM l
"""


def executor_cores_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the greatest number of executor cores held at once,
    the cores held after the last event, and the distinct hosts."""
    held = tm.running_cores(_t(spark, data_dir, "executor_changes"))
    return held.groupBy("app_id", "app_name").agg(
        F.max("cores_held").alias("peak_cores"),
        F.max_by("cores_held", F.struct("time_ms", "seq")).alias("final_cores"),
        F.count_distinct("host").alias("hosts"),
    )


# Reference SQL for peak executor cores.
EXECUTOR_CORES_PEAK_SQL = """
WITH d AS (SELECT DISTINCT * FROM executor_changes),
a AS (
  SELECT *, last_value(CASE WHEN delta > 0 THEN coalesce(cores, 0) END IGNORE NULLS)
              OVER (PARTITION BY app_id, executor_id ORDER BY time_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_add
  FROM d),
c AS (
  SELECT *, sum(CASE WHEN delta > 0 THEN coalesce(cores, 0) ELSE -coalesce(last_add, 0) END)
              OVER (PARTITION BY app_id ORDER BY time_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held
  FROM a)
SELECT app_id, app_name, max(held)::BIGINT AS peak_cores, arg_max(held, (time_ms, seq))::BIGINT AS final_cores,
       count(DISTINCT host) AS hosts
FROM c GROUP BY ALL
"""


# ---------------------------------------------------------- SQL executions


def _executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.sql_executions_paired(_t(spark, data_dir, "sql_executions"))


def sql_execution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, count, min, exact median, mean, max and sum of the
    durations (end minus start) of finished SQL executions."""
    ex = _executions(spark, data_dir).where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())
    ex = ex.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
    stats = quantiles.grouped_exact_stats(ex, ["app_id", "app_name"], "duration_ms", 0.5, "median_ms")
    return stats.select(
        "app_id",
        "app_name",
        F.col("n").alias("executions"),
        F.col("min").alias("min_ms"),
        "median_ms",
        (F.col("sum") / F.col("n")).cast("double").alias("mean_ms"),
        F.col("max").alias("max_ms"),
        F.col("sum").cast("long").alias("sum_ms"),
    )


_PAIRED_SQL = """
WITH e AS (
  SELECT app_id, app_name, execution_id,
         min(time_ms) FILTER (WHERE phase = 'start') AS s,
         max(time_ms) FILTER (WHERE phase = 'end') AS e,
         arg_min(description, (time_ms, description)) FILTER (WHERE phase = 'start') AS description
  FROM sql_executions GROUP BY ALL)
"""

# Reference SQL for SQL execution durations.
SQL_EXECUTION_TIMES_SQL = _PAIRED_SQL + """,
d AS (SELECT app_id, app_name, e - s AS dur FROM e WHERE s IS NOT NULL AND e IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY dur) AS r,
             count(*) OVER (PARTITION BY app_id) AS n FROM d)
SELECT app_id, app_name, count(*) AS executions, min(dur) AS min_ms,
       max(dur) FILTER (WHERE r = greatest(1, ceil(n / 2))) AS median_ms,
       avg(dur) AS mean_ms, max(dur) AS max_ms, sum(dur)::BIGINT AS sum_ms
FROM r GROUP BY ALL
"""


def sql_unfinished_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL executions that started and never ended, with how long each had
    been open when its application's log stops."""
    raw = _t(spark, data_dir, "sql_executions")
    last = raw.groupBy("app_id").agg(F.max("time_ms").alias("_last_ms"))
    open_ex = tm.sql_executions_paired(raw).where(F.col("start_ms").isNotNull() & F.col("end_ms").isNull())
    return open_ex.join(last, "app_id").select(
        "app_id",
        "execution_id",
        F.col("start_ms").alias("started_ms"),
        (F.col("_last_ms") - F.col("start_ms")).alias("open_ms"),
        "description",
    )


# Reference SQL for unfinished SQL executions.
SQL_UNFINISHED_EXECUTIONS_SQL = _PAIRED_SQL + """
SELECT e.app_id, execution_id, s AS started_ms, l.last - s AS open_ms, description
FROM e JOIN (SELECT app_id, max(time_ms) AS last FROM sql_executions GROUP BY 1) l USING (app_id)
WHERE s IS NOT NULL AND e IS NULL
"""


def slowest_sql_executions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` longest finished SQL executions across all applications,
    with their query text."""
    ex = _executions(spark, data_dir).where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())
    ex = ex.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
    ranked = tm.top_k(ex, k, [F.col("duration_ms").desc(), F.col("app_id").asc(), F.col("execution_id").asc()])
    return ranked.select("rank", "app_id", "execution_id", "duration_ms", "description")


# Reference SQL for the slowest SQL executions.
SLOWEST_SQL_EXECUTIONS_SQL = _PAIRED_SQL + """
SELECT (row_number() OVER (ORDER BY e - s DESC, app_id, execution_id))::INTEGER AS rank,
       app_id, execution_id, e - s AS duration_ms, description
FROM e WHERE s IS NOT NULL AND e IS NOT NULL
ORDER BY e - s DESC, app_id, execution_id LIMIT 20
"""


# ---------------------------------------------------------- stream progress


def progress_rate_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct progress report's rates as whole rows per second."""
    rates = tm.progress_rates(_t(spark, data_dir, "query_progress"))
    return rates.select("run_id", "batch_id", "input_rate", "processed_rate", "input_rps", "processed_rps")


def _rps_sql(col: str) -> str:
    # DuckDB folds isnan() from Parquet statistics, which leave NaN out, so
    # non-finite values are recognised by their text form instead.
    non_finite = f"lower({col}::VARCHAR) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity')"
    return f"round_even(CASE WHEN {non_finite} THEN 0 ELSE {col} END, 0)::BIGINT"


_PROGRESS_SQL = "WITH p AS (SELECT DISTINCT ON (run_id, batch_id) * FROM query_progress)\n"

# Reference SQL for the rate conversion.
PROGRESS_RATE_TO_LONG_SQL = _PROGRESS_SQL + f"""
SELECT run_id, batch_id, input_rate, processed_rate,
       {_rps_sql('input_rate')} AS input_rps, {_rps_sql('processed_rate')} AS processed_rps
FROM p
"""


def stream_progress_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, stream and rate kind (input or processed): batches
    and min, mean, max and sum of the whole-number rates."""
    rates = tm.progress_rates(_t(spark, data_dir, "query_progress"))
    agg = rates.groupBy("app_name", "stream_name").agg(
        F.count(F.lit(1)).alias("batches"),
        *[
            f(c).alias(f"{n}_{c}")
            for c in ("input_rps", "processed_rps")
            for n, f in (("min", F.min), ("max", F.max), ("sum", F.sum))
        ],
    )
    structs = [
        F.struct(
            F.lit(kind).alias("rate"),
            F.col("batches"),
            F.col(f"min_{c}").alias("min"),
            (F.col(f"sum_{c}") / F.col("batches")).cast("double").alias("mean"),
            F.col(f"max_{c}").alias("max"),
            F.col(f"sum_{c}").alias("sum"),
        )
        for kind, c in (("input", "input_rps"), ("processed", "processed_rps"))
    ]
    return agg.select("app_name", "stream_name", F.inline(F.array(*structs)))


# Reference SQL for progress rate statistics.
STREAM_PROGRESS_STATS_SQL = _PROGRESS_SQL + f"""
, r AS (SELECT app_name, stream_name, 'input' AS rate, {_rps_sql('input_rate')} AS v FROM p
        UNION ALL
        SELECT app_name, stream_name, 'processed', {_rps_sql('processed_rate')} FROM p)
SELECT app_name, stream_name, rate, count(*) AS batches, min(v) AS "min", sum(v) / count(*) AS mean,
       max(v) AS "max", sum(v)::BIGINT AS "sum"
FROM r GROUP BY ALL
"""


def stream_progress_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source of every distinct progress report, with its
    position, offsets and input rows."""
    batches = tm.progress_batches(_t(spark, data_dir, "query_progress"))
    exploded = batches.select("run_id", "batch_id", F.posexplode("sources").alias("source_index", "s"))
    return exploded.select(
        "run_id",
        "batch_id",
        F.col("source_index").cast("int").alias("source_index"),
        F.col("s.description").alias("description"),
        F.col("s.start_offset").alias("start_offset"),
        F.col("s.end_offset").alias("end_offset"),
        F.col("s.input_rows").alias("input_rows"),
    )


# Reference SQL for per-source progress detail.
STREAM_PROGRESS_SOURCES_SQL = _PROGRESS_SQL + """
SELECT run_id, batch_id, (i - 1)::INTEGER AS source_index, s.description, s.start_offset, s.end_offset,
       s.input_rows
FROM (SELECT run_id, batch_id, unnest(sources) AS s, generate_subscripts(sources, 1) AS i FROM p)
"""


def stream_event_time_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct batch: the reported event-time minimum, average,
    maximum and watermark as instants, and the report's lag behind the
    maximum in milliseconds."""
    batches = tm.progress_batches(_t(spark, data_dir, "query_progress"))
    et = F.col("event_time")
    detail = batches.select(
        "run_id",
        "batch_id",
        "reported_at",
        *[iso_instant(F.try_element_at(et, F.lit(k))).alias(n) for k, n in
          (("min", "event_min"), ("avg", "event_avg"), ("max", "event_max"), ("watermark", "watermark"))],
    )
    lag = F.unix_millis("reported_at") - F.unix_millis("event_max")
    return detail.select("run_id", "batch_id", "event_min", "event_avg", "event_max", "watermark", lag.alias("lag_ms"))


# Reference SQL for per-batch event-time detail.
STREAM_EVENT_TIME_DETAIL_SQL = _PROGRESS_SQL + """
SELECT run_id, batch_id, TRY_CAST(event_time['min'] AS TIMESTAMPTZ) AS event_min,
       TRY_CAST(event_time['avg'] AS TIMESTAMPTZ) AS event_avg,
       TRY_CAST(event_time['max'] AS TIMESTAMPTZ) AS event_max,
       TRY_CAST(event_time['watermark'] AS TIMESTAMPTZ) AS watermark,
       epoch_ms(reported_at) - epoch_ms(TRY_CAST(event_time['max'] AS TIMESTAMPTZ)) AS lag_ms
FROM p
"""


def stream_batch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and stream: batch trigger time distribution and the
    share of it spent adding the batch."""
    batches = tm.progress_batches(_t(spark, data_dir, "query_progress"))
    trig = F.try_element_at("duration_ms", F.lit("triggerExecution"))
    add = F.coalesce(F.try_element_at("duration_ms", F.lit("addBatch")), F.lit(0))
    timed = batches.where(F.map_contains_key("duration_ms", "triggerExecution")).select(
        "app_name", "stream_name", trig.alias("t"), add.alias("a")
    )
    agg = timed.groupBy("app_name", "stream_name").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("t").alias("min_ms"),
        F.avg("t").alias("mean_ms"),
        F.max("t").alias("max_ms"),
        F.sum("a").alias("_a"),
        F.sum("t").alias("_t"),
    )
    return agg.select(
        "app_name",
        "stream_name",
        "batches",
        "min_ms",
        "mean_ms",
        "max_ms",
        F.when(F.col("_t") != 0, F.col("_a") / F.col("_t")).cast("double").alias("add_batch_share"),
    )


# Reference SQL for batch durations.
STREAM_BATCH_DURATIONS_SQL = _PROGRESS_SQL + """
, t AS (SELECT app_name, stream_name, duration_ms['triggerExecution'] AS t,
               coalesce(duration_ms['addBatch'], 0) AS a
        FROM p WHERE map_contains(duration_ms, 'triggerExecution'))
SELECT app_name, stream_name, count(*) AS batches, min(t) AS min_ms, avg(t) AS mean_ms, max(t) AS max_ms,
       CASE WHEN sum(t) = 0 THEN NULL ELSE sum(a) / sum(t) END AS add_batch_share
FROM t GROUP BY ALL
"""


def stream_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, stream and UTC hour of the report: batches, input
    rows and empty batches."""
    batches = tm.progress_batches(_t(spark, data_dir, "query_progress"))
    return batches.groupBy("app_name", "stream_name", utc_floor("reported_at", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("num_input_rows").alias("input_rows"),
        F.count_if(F.col("num_input_rows") == 0).alias("empty_batches"),
    )


# Reference SQL for hourly stream throughput.
STREAM_THROUGHPUT_HOURLY_SQL = _PROGRESS_SQL + """
SELECT app_name, stream_name, to_timestamp((epoch_ms(reported_at) // 3600000) * 3600) AS hour,
       count(*) AS batches, sum(num_input_rows)::BIGINT AS input_rows,
       count(*) FILTER (WHERE num_input_rows = 0) AS empty_batches
FROM p GROUP BY ALL
"""


def stream_falling_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and stream: batches whose processing rate was below
    the arrival rate (both finite), and their share."""
    batches = tm.progress_batches(_t(spark, data_dir, "query_progress"))

    def finite(c):
        return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    behind = finite(F.col("input_rate")) & finite(F.col("processed_rate")) & (F.col("processed_rate") < F.col("input_rate"))
    agg = batches.groupBy("app_name", "stream_name").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(behind).alias("behind_batches")
    )
    return agg.withColumn("behind_share", (F.col("behind_batches") / F.col("batches")).cast("double"))


# Reference SQL for streams falling behind.
STREAM_FALLING_BEHIND_SQL = _PROGRESS_SQL + """
SELECT app_name, stream_name, count(*) AS batches,
       count(*) FILTER (WHERE NOT isnan(input_rate) AND NOT isinf(input_rate) AND NOT isnan(processed_rate)
                        AND NOT isinf(processed_rate) AND processed_rate < input_rate) AS behind_batches,
       count(*) FILTER (WHERE NOT isnan(input_rate) AND NOT isinf(input_rate) AND NOT isnan(processed_rate)
                        AND NOT isinf(processed_rate) AND processed_rate < input_rate) / count(*) AS behind_share
FROM p GROUP BY ALL
"""


# ------------------------------------------------------------- stream runs


def stream_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stream run: status (running, stopped or failed), its
    exception, start and end, last batch and number of batches."""
    runs = tm.run_status(_t(spark, data_dir, "query_events"))
    return runs.select(
        "run_id", "query_id", "app_id", "stream_name", "started_at", "ended_at", "status", "exception", "last_batch", "batches"
    )


_RUNS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM query_events),
runs AS (
  SELECT run_id, min(query_id) AS query_id, min(app_id) AS app_id, min(app_name) AS app_name,
         max(stream_name) AS stream_name,
         min(event_time) FILTER (WHERE phase = 'started') AS started_at,
         min(event_time) FILTER (WHERE phase = 'terminated') AS ended_at,
         count(*) FILTER (WHERE phase = 'terminated') AS terms,
         arg_min(exception, (event_time, exception)) FILTER (WHERE phase = 'terminated' AND exception IS NOT NULL) AS exception,
         max(event_time) FILTER (WHERE phase = 'terminated') AS last_terminated_at,
         min(batch_id) FILTER (WHERE phase = 'progress') AS first_batch,
         max(batch_id) FILTER (WHERE phase = 'progress') AS last_batch,
         count(DISTINCT batch_id) FILTER (WHERE phase = 'progress') AS batches
  FROM ev GROUP BY run_id),
st AS (SELECT *, CASE WHEN exception IS NOT NULL THEN 'failed' WHEN terms > 0 THEN 'stopped' ELSE 'running' END AS status
       FROM runs)
"""

# Reference SQL for stream run outcomes.
STREAM_RUN_OUTCOMES_SQL = _RUNS_SQL + """
SELECT run_id, query_id, app_id, stream_name, started_at, ended_at, status, exception, last_batch, batches FROM st
"""


def stream_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed stream runs per stream name and exception class, with the
    latest failure time."""
    runs = tm.run_status(_t(spark, data_dir, "query_events")).where(F.col("status") == F.lit("failed"))
    return runs.groupBy("stream_name", tm.exception_class().alias("exception_class")).agg(
        F.count(F.lit(1)).alias("failed_runs"), F.max("last_terminated_at").alias("last_failure_at")
    )


# Reference SQL for failure reasons.
STREAM_FAILURE_REASONS_SQL = _RUNS_SQL + """
SELECT stream_name, regexp_replace(split_part(split_part(exception, chr(10), 1), ':', 1), '^\\s+|\\s+$', '', 'g') AS exception_class,
       count(*) AS failed_runs, max(last_terminated_at) AS last_failure_at
FROM st WHERE status = 'failed' GROUP BY ALL
"""


def executor_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: executor-seconds held and those with no task running,
    to find applications that hold executors they do not use."""
    return tm.executor_idle_seconds(_t(spark, data_dir, "executor_changes"), _t(spark, data_dir, "task_ends"))


def stream_restart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream query: runs, failed runs, restarts, time down between a
    terminated run and the next start, and runs that repeated the last
    batch of the run before."""
    runs = tm.run_status(_t(spark, data_dir, "query_events")).where(F.col("started_at").isNotNull())
    order = Window.partitionBy("query_id").orderBy("started_at", "run_id")
    prev_end = F.lag("ended_at").over(order)
    prev_last = F.lag("last_batch").over(order)
    gap = F.when(prev_end.isNotNull(), F.unix_millis("started_at") - F.unix_millis(prev_end))
    repeated = F.coalesce((F.col("first_batch") == prev_last).cast("int"), F.lit(0))
    marked = runs.select("query_id", "status", gap.alias("gap_ms"), repeated.alias("repeated"))
    agg = marked.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == F.lit("failed")).alias("failed_runs"),
        F.coalesce(F.sum("gap_ms"), F.lit(0)).cast("long").alias("downtime_ms"),
        F.sum("repeated").cast("long").alias("repeated_batches"),
    )
    return agg.select("query_id", "runs", "failed_runs", (F.col("runs") - 1).alias("restarts"), "downtime_ms", "repeated_batches")


# Reference SQL for restart history.
STREAM_RESTART_HISTORY_SQL = _RUNS_SQL + """
, o AS (
  SELECT *, lag(ended_at) OVER w AS prev_end, lag(last_batch) OVER w AS prev_last
  FROM st WHERE started_at IS NOT NULL
  WINDOW w AS (PARTITION BY query_id ORDER BY started_at, run_id))
SELECT query_id, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       count(*) - 1 AS restarts,
       coalesce(sum(epoch_ms(started_at) - epoch_ms(prev_end)) FILTER (WHERE prev_end IS NOT NULL), 0)::BIGINT AS downtime_ms,
       count(*) FILTER (WHERE first_batch = prev_last) AS repeated_batches
FROM o GROUP BY ALL
"""


# ------------------------------------------------------------- app health


def app_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health row per application from its task, executor, SQL and
    stream telemetry.

    Each table is aggregated per application on its own and the partial
    rows are unioned and summed, so the report costs one small shuffle per
    table and no join.
    """
    cols = ["tasks", "failed_tasks", "task_ms", "disk_spill_bytes", "max_live_executors",
            "finished_sql", "unfinished_sql", "stream_runs", "failed_runs"]

    def part(df: DataFrame, **values) -> DataFrame:
        return df.select("app_id", "app_name", *[(values[c] if c in values else F.lit(None)).cast("long").alias(c) for c in cols])

    tasks = _t(spark, data_dir, "task_ends").groupBy("app_id", "app_name").agg(
        F.count(F.lit(1)).alias("t"), F.count_if("failed").alias("f"),
        F.sum("duration_ms").alias("d"), F.sum("disk_spill_bytes").alias("s"),
    )
    execs = tm.running_live(_t(spark, data_dir, "executor_changes")).groupBy("app_id", "app_name").agg(
        F.max("live").alias("m")
    )
    sql = _executions(spark, data_dir).groupBy("app_id", "app_name").agg(
        F.count_if(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()).alias("fin"),
        F.count_if(F.col("start_ms").isNotNull() & F.col("end_ms").isNull()).alias("unf"),
    )
    runs = tm.run_status(_t(spark, data_dir, "query_events"))
    runs_per_row = runs.select("app_id", "app_name", "run_id", "status")
    streams = runs_per_row.groupBy("app_id", "app_name").agg(
        F.count(F.lit(1)).alias("r"), F.count_if(F.col("status") == F.lit("failed")).alias("fr")
    )
    parts = (
        part(tasks, tasks=F.col("t"), failed_tasks=F.col("f"), task_ms=F.col("d"), disk_spill_bytes=F.col("s"))
        .unionByName(part(execs, max_live_executors=F.col("m")))
        .unionByName(part(sql, finished_sql=F.col("fin"), unfinished_sql=F.col("unf")))
        .unionByName(part(streams, stream_runs=F.col("r"), failed_runs=F.col("fr")))
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols if c != "max_live_executors"]
    agg = parts.groupBy("app_id").agg(
        F.min("app_name").alias("app_name"), F.max("max_live_executors").alias("max_live_executors"), *sums
    )
    return agg.select("app_id", "app_name", *cols)


# Reference SQL for the application health report.
APP_HEALTH_REPORT_SQL = _RUNS_SQL + "," + _LIVE_CTES + """,
ex AS (SELECT app_id, app_name, max(live)::BIGINT AS m FROM l GROUP BY ALL),
sq AS (
  SELECT app_id, app_name,
         count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL) AS fin,
         count(*) FILTER (WHERE s IS NOT NULL AND e IS NULL) AS unf
  FROM (SELECT app_id, app_name, execution_id,
               min(time_ms) FILTER (WHERE phase = 'start') AS s,
               max(time_ms) FILTER (WHERE phase = 'end') AS e
        FROM sql_executions GROUP BY ALL) GROUP BY ALL),
tk AS (
  SELECT app_id, app_name, count(*) AS t, count(*) FILTER (WHERE failed) AS f, sum(duration_ms) AS d,
         sum(disk_spill_bytes) AS s FROM task_ends GROUP BY ALL),
rn AS (SELECT app_id, app_name, count(*) AS r, count(*) FILTER (WHERE status = 'failed') AS fr FROM st GROUP BY ALL),
u AS (
  SELECT app_id, app_name, t, f, d, s, NULL AS m, NULL AS fin, NULL AS unf, NULL AS r, NULL AS fr FROM tk
  UNION ALL SELECT app_id, app_name, NULL, NULL, NULL, NULL, m, NULL, NULL, NULL, NULL FROM ex
  UNION ALL SELECT app_id, app_name, NULL, NULL, NULL, NULL, NULL, fin, unf, NULL, NULL FROM sq
  UNION ALL SELECT app_id, app_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, r, fr FROM rn)
SELECT app_id, min(app_name) AS app_name, coalesce(sum(t), 0)::BIGINT AS tasks, coalesce(sum(f), 0)::BIGINT AS failed_tasks,
       coalesce(sum(d), 0)::BIGINT AS task_ms, coalesce(sum(s), 0)::BIGINT AS disk_spill_bytes,
       max(m)::BIGINT AS max_live_executors, coalesce(sum(fin), 0)::BIGINT AS finished_sql,
       coalesce(sum(unf), 0)::BIGINT AS unfinished_sql, coalesce(sum(r), 0)::BIGINT AS stream_runs,
       coalesce(sum(fr), 0)::BIGINT AS failed_runs
FROM u GROUP BY app_id
"""


def stream_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream batch: state held, its growth, and input lost to the
    watermark, to find streams whose state never stops growing."""
    return tm.state_growth(_t(spark, data_dir, "query_state"))


# Reference SQL for the growth of streaming state.
STREAM_STATE_GROWTH_SQL = """
WITH b AS (SELECT DISTINCT ON (run_id, batch_id) * FROM query_state),
s AS (
  SELECT *, coalesce(list_sum([coalesce(o.num_rows_total, 0) FOR o IN state_operators]), 0)::BIGINT AS state_rows,
         coalesce(list_sum([coalesce(o.memory_used_bytes, 0) FOR o IN state_operators]), 0)::BIGINT AS memory_bytes,
         coalesce(list_sum([coalesce(o.num_rows_dropped_by_watermark, 0) FOR o IN state_operators]), 0)::BIGINT AS dropped_rows
  FROM b)
SELECT run_id, batch_id, query_id, app_name, stream_name, reported_at, num_input_rows AS input_rows,
       state_rows, state_rows - lag(state_rows) OVER w AS state_rows_change,
       memory_bytes, memory_bytes - lag(memory_bytes) OVER w AS memory_bytes_change,
       dropped_rows, CASE WHEN num_input_rows <> 0 THEN 100.0::DOUBLE * dropped_rows / num_input_rows END AS loss_percentage
FROM s WINDOW w AS (PARTITION BY run_id ORDER BY batch_id)
"""


def sql_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished SQL executions by query text without its literals: how often and
    in how many applications each ran, and the time it took in total."""
    ex = _executions(spark, data_dir).where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())
    duration = F.col("end_ms") - F.col("start_ms")
    return ex.groupBy(tm.query_shape(F.col("description")).alias("query_shape")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("app_id").alias("apps"),
        F.sum(duration).alias("total_ms"),
        F.avg(duration).alias("mean_ms"),
        F.max(duration).alias("max_ms"),
    )


# Reference SQL for query shapes.
SQL_QUERY_SHAPES_SQL = _PAIRED_SQL + r"""
SELECT trim(regexp_replace(regexp_replace(regexp_replace(description, '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g'),
                           '[ \t\r\n]+', ' ', 'g'), ' ') AS query_shape,
       count(*) AS executions, count(DISTINCT app_id) AS apps, sum(e - s)::BIGINT AS total_ms, avg(e - s) AS mean_ms,
       max(e - s) AS max_ms
FROM e WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY 1
"""


def stream_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that read a source again or skipped a part of it, also across
    restarts."""
    return tm.source_breaks(_t(spark, data_dir, "query_progress"))


# Reference SQL for the audit of stream input.
STREAM_INPUT_AUDIT_SQL = _PROGRESS_SQL + """
, r AS (SELECT query_id, run_id, batch_id, reported_at, (i - 1)::INTEGER AS source_index, s.start_offset AS b,
               s.end_offset AS e, s.input_rows AS input_rows
        FROM (SELECT *, unnest(sources) AS s, generate_subscripts(sources, 1) AS i FROM p) WHERE s IS NOT NULL),
c AS (SELECT *, lag(b) OVER w AS last_b, lag(e) OVER w AS last_e, lag(run_id) OVER w AS last_run, row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY query_id, source_index ORDER BY reported_at, batch_id, run_id))
SELECT query_id, source_index, run_id, batch_id,
       CASE WHEN b IS NOT DISTINCT FROM last_b THEN 'repeated' ELSE 'jump' END AS finding,
       b AS start_offset, last_e AS expected_offset, input_rows, run_id <> last_run AS after_restart
FROM c WHERE n > 1 AND b IS DISTINCT FROM last_e
"""


def stream_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incident row per failed stream run: where it stopped, the state it
    held, what its application lost in the hour before, and when it came back."""
    events = _t(spark, data_dir, "query_events")
    runs = tm.run_status(events).where(F.col("status") == F.lit("failed"))
    # written first: failures are few, so the tables they look things up in need no shuffle
    failures = written(
        runs.select(
            "run_id", "query_id", "app_id", F.col("ended_at").alias("failed_at"),
            tm.exception_class("least_exception").alias("exception_class"), "last_batch",
        ),
        "stream_failures",
    )
    last = failures.select("run_id", F.col("last_batch").alias("batch_id"))
    offset = F.get("sources", F.lit(0))["end_offset"].alias("last_offset")
    stopped = tm.progress_batches(_t(spark, data_dir, "query_progress").join(last, ["run_id", "batch_id"], "left_semi"))
    held = tm.state_growth(_t(spark, data_dir, "query_state").join(last, ["run_id", "batch_id"], "left_semi"))
    return (
        failures.join(stopped.select("run_id", offset), "run_id", "left")
        .join(held.select("run_id", "state_rows"), "run_id", "left")
        .join(tm.recent_losses(failures, _t(spark, data_dir, "task_ends"), _t(spark, data_dir, "executor_changes")), "run_id")
        .join(tm.next_starts(failures, events), "run_id")
        .select(*failures.columns, "last_offset", "state_rows", "tasks", "failed_tasks", "executors_removed", "restarted_at")
    )


# Reference SQL for failed stream runs.
STREAM_FAILURE_REPORT_SQL = _RUNS_SQL + """
, x AS (SELECT run_id, min(exception) AS exception FROM ev WHERE phase = 'terminated' GROUP BY 1),
f AS (SELECT st.run_id, query_id, app_id, ended_at AS failed_at, last_batch,
             regexp_replace(split_part(split_part(x.exception, chr(10), 1), ':', 1), '^\\s+|\\s+$', '', 'g') AS exception_class
      FROM st JOIN x USING (run_id) WHERE status = 'failed'),
p AS (SELECT DISTINCT ON (run_id, batch_id) run_id, batch_id, sources[1].end_offset AS last_offset FROM query_progress),
s AS (SELECT DISTINCT ON (run_id, batch_id) run_id, batch_id,
             coalesce(list_sum([coalesce(o.num_rows_total, 0) FOR o IN state_operators]), 0)::BIGINT AS state_rows
      FROM query_state),
c AS (SELECT DISTINCT ON (app_id, seq) * FROM executor_changes WHERE delta = -1)
SELECT f.run_id, query_id, app_id, failed_at, exception_class, last_batch, last_offset, state_rows,
       (SELECT count(*) FROM task_ends t WHERE t.app_id = f.app_id AND t.finished_at <= failed_at
          AND t.finished_at > failed_at - INTERVAL 1 HOUR) AS tasks,
       (SELECT count(*) FROM task_ends t WHERE t.app_id = f.app_id AND t.finished_at <= failed_at
          AND t.finished_at > failed_at - INTERVAL 1 HOUR AND failed) AS failed_tasks,
       (SELECT count(*) FROM c WHERE c.app_id = f.app_id AND c.time_ms <= epoch_ms(failed_at)
          AND c.time_ms > epoch_ms(failed_at) - 3600000) AS executors_removed,
       (SELECT min(event_time) FROM ev WHERE phase = 'started' AND ev.query_id = f.query_id AND ev.run_id <> f.run_id
          AND event_time >= failed_at) AS restarted_at
FROM f LEFT JOIN p ON p.run_id = f.run_id AND p.batch_id = f.last_batch
       LEFT JOIN s ON s.run_id = f.run_id AND s.batch_id = f.last_batch
"""
