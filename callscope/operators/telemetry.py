"""Building blocks for Spark run telemetry: tasks, executors, SQL
executions and streaming queries.

The inputs are flat telemetry tables (one row per task end, executor change,
SQL execution phase, progress report or stream lifecycle event), either
landed as tables or projected from event logs by
``callscope.sources.event_log``.  Every measure is a distributed aggregate:
algebraic aggregates are combined map-side, so an application holding a
large share of the rows costs one partial row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.numeric import rate_to_long

# Task measures, named by their columns in the task table.
TASK_MEASURES = [
    "duration_ms",
    "cpu_ns",
    "gc_ms",
    "run_ms",
    "disk_spill_bytes",
    "memory_spill_bytes",
    "peak_memory_bytes",
    "result_bytes",
    "records_read",
    "bytes_read",
    "records_written",
    "bytes_written",
    "deserialize_ms",
    "deserialize_cpu_ns",
    "result_serialize_ms",
]


def measure_stats(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], *, measure_name: str = "measure", count_name: str = "tasks"
) -> DataFrame:
    """One row per (keys, measure) with at least one non-null value:
    count, min, mean (sum / count as double), max and sum.

    All measures are aggregated in one pass per group and only the small
    aggregate is unpivoted, so no row is copied once per measure.
    """
    aggs = []
    for i, m in enumerate(measures):
        c = F.col(m)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.sum(c).alias(f"s{i}"),
        ]
    per_group = df.groupBy(*keys).agg(*aggs)
    structs = [
        F.struct(
            F.lit(m).alias(measure_name),
            F.col(f"n{i}").alias(count_name),
            F.col(f"lo{i}").alias("min"),
            (F.col(f"s{i}") / F.col(f"n{i}")).cast("double").alias("mean"),
            F.col(f"hi{i}").alias("max"),
            F.col(f"s{i}").alias("sum"),
        )
        for i, m in enumerate(measures)
    ]
    long = per_group.select(*keys, F.inline(F.array(*structs)))
    return long.where(F.col(count_name) > 0)


def task_outcome(failed_col: str = "failed"):
    """``'failed'`` when the failed flag is set, else ``'completed'``,
    whatever the end reason."""
    return F.when(F.col(failed_col), F.lit("failed")).otherwise(F.lit("completed"))


def event_order(app_col: str = "app_id") -> Window:
    """Events of one application in log order: time, then position."""
    return Window.partitionBy(app_col).orderBy("time_ms", "seq")


# Width of the time buckets that split an application's events for running
# sums: one hour of events per task.
BUCKET_MS = 3_600_000


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    *,
    time_col: str = "time_ms",
    tie_col: str = "seq",
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys``
    up to and including each row, in (time, tie) order.

    A two-level prefix sum, so no task holds a key's whole history: rows are
    cut into time buckets, bucket totals (one row per key and bucket) get a
    running offset, and each bucket's own running sum runs in its own task.
    A key with a large share of the rows is spread over its buckets.
    """
    bucket = F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("long")
    rows = df.withColumn("_bucket", bucket)
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_col, tie_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.sum(value).over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def running_live(changes: DataFrame) -> DataFrame:
    """Distinct executor changes with ``live``, the running sum of ``delta``
    over the application's events up to and including each one.

    Copies (same ``app_id`` and ``seq``) count once.
    """
    distinct = changes.dropDuplicates(["app_id", "seq"])
    return running_sum(distinct.withColumn("_delta", F.col("delta").cast("long")), ["app_id"], "_delta", "live").drop(
        "_delta"
    )


def running_cores(changes: DataFrame) -> DataFrame:
    """Distinct executor changes with ``cores_held``: an add brings its
    cores (0 if unknown), a removal takes away the cores of that executor's
    most recent earlier add (0 if none).  The lookup of the earlier add is a
    window per executor, bounded by that executor's few events."""
    distinct = changes.dropDuplicates(["app_id", "seq"])
    earlier_same_exec = (
        Window.partitionBy("app_id", "executor_id")
        .orderBy("time_ms", "seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added = F.when(F.col("delta") > 0, F.coalesce(F.col("cores"), F.lit(0)))
    last_add = F.last(added, ignorenulls=True).over(earlier_same_exec)
    change = F.when(F.col("delta") > 0, F.coalesce(F.col("cores"), F.lit(0))).otherwise(-F.coalesce(last_add, F.lit(0)))
    with_change = distinct.withColumn("core_change", change.cast("long"))
    return running_sum(with_change, ["app_id"], "core_change", "cores_held")


def sql_executions_paired(executions: DataFrame) -> DataFrame:
    """One row per (app_id, app_name, execution_id): ``start_ms`` (least
    start time), ``end_ms`` (greatest end time), ``description`` of the
    earliest start row (smallest text on a tie), and ``last_app_ms``-ready
    columns.  Copies change nothing: only min, max and min_by are used."""
    is_start = F.col("phase") == F.lit("start")
    is_end = F.col("phase") == F.lit("end")
    start_order = F.when(is_start, F.struct(F.col("time_ms"), F.col("description")))
    return executions.groupBy("app_id", "app_name", "execution_id").agg(
        F.min(F.when(is_start, F.col("time_ms"))).alias("start_ms"),
        F.max(F.when(is_end, F.col("time_ms"))).alias("end_ms"),
        F.min_by(F.col("description"), start_order).alias("description"),
    )


def progress_batches(progress: DataFrame) -> DataFrame:
    """Progress reports with copies (same ``run_id`` and ``batch_id``) removed."""
    return progress.dropDuplicates(["run_id", "batch_id"])


def progress_rates(progress: DataFrame) -> DataFrame:
    """Distinct batches with their rates as whole rows per second."""
    return progress_batches(progress).select(
        "app_name",
        "stream_name",
        "run_id",
        "batch_id",
        "input_rate",
        "processed_rate",
        rate_to_long("input_rate").alias("input_rps"),
        rate_to_long("processed_rate").alias("processed_rps"),
    )


def run_status(events: DataFrame) -> DataFrame:
    """One row per stream run (``run_id``) from its lifecycle events.

    status is ``failed`` when a terminated event carries an exception,
    ``stopped`` when it terminated without one, ``running`` otherwise.
    Copies of events change nothing (only min, max and distinct counts).
    """
    phase = F.col("phase")
    term = phase == F.lit("terminated")
    failed_term = term & F.col("exception").isNotNull()
    prog = phase == F.lit("progress")
    runs = events.groupBy("run_id").agg(
        F.min("query_id").alias("query_id"),
        F.min("app_id").alias("app_id"),
        F.min("app_name").alias("app_name"),
        F.max("stream_name").alias("stream_name"),
        F.min(F.when(phase == F.lit("started"), F.col("event_time"))).alias("started_at"),
        F.min(F.when(term, F.col("event_time"))).alias("ended_at"),
        F.max(F.when(term, F.col("event_time"))).alias("last_terminated_at"),
        F.max(term.cast("int")).alias("_term"),
        F.min_by(F.col("exception"), F.when(failed_term, F.struct(F.col("event_time"), F.col("exception")))).alias("exception"),
        F.min(F.when(failed_term, F.col("exception"))).alias("least_exception"),
        F.min(F.when(prog, F.col("batch_id"))).alias("first_batch"),
        F.max(F.when(prog, F.col("batch_id"))).alias("last_batch"),
        F.count_distinct(F.when(prog, F.col("batch_id"))).alias("batches"),
    )
    status = (
        F.when(F.col("exception").isNotNull(), F.lit("failed"))
        .when(F.col("_term") == 1, F.lit("stopped"))
        .otherwise(F.lit("running"))
    )
    return runs.withColumn("status", status).drop("_term")


def executor_idle_seconds(changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per application: ``app_name``, ``held_s`` (seconds that executors were
    held), ``idle_s`` (those in which no task ran on them) and ``idle_share``.

    An executor is held from an added event to the next removed one, or to the
    last thing its application's telemetry shows.  Starts and ends, of executors
    and tasks, are steps on one time line per executor; steps at the same time
    are added up first.
    """
    key = F.struct("app_id", "executor_id")
    distinct = changes.dropDuplicates(["app_id", "seq"])
    order = Window.partitionBy("app_id", "executor_id").orderBy("time_ms", "seq")
    state = (F.col("delta") > 0).cast("int")
    states = distinct.withColumn("held", state - F.coalesce(F.lag(state).over(order), F.lit(0))).withColumn("last", F.lead(state).over(order).isNull())
    finished = F.unix_millis("finished_at")
    none = F.lit(0)
    spans = tasks.where(F.col("finished_at").isNotNull() & (F.col("duration_ms") > 0))
    seen = changes.select("app_id", "time_ms").union(tasks.select("app_id", finished)).groupBy("app_id").agg(F.max("time_ms").alias("end_ms"))
    open_ = states.where(F.col("last") & (F.col("delta") > 0)).alias("o").join(seen.alias("s"), F.expr("o.app_id <=> s.app_id"))
    steps = (
        states.select(key.alias("k"), F.col("time_ms").alias("at"), F.col("held"), none.alias("running"))
        .union(open_.select(F.struct("o.app_id", "o.executor_id"), "end_ms", F.lit(-1), none))
        .union(spans.select(key, finished - F.col("duration_ms"), none, F.lit(1)))
        .union(spans.select(key, finished, none, F.lit(-1)))
    )
    timeline = Window.partitionBy("k").orderBy("at")
    level = steps.groupBy("k", "at").agg(F.sum("held").alias("held"), F.sum("running").alias("running"))
    lengths = level.select(
        "k",
        (F.lead("at").over(timeline) - F.col("at")).alias("ms"),
        F.sum("held").over(timeline).alias("held"),
        F.sum("running").over(timeline).alias("running"),
    )
    used = lengths.where("held > 0").groupBy(F.col("k.app_id").alias("app_id")).agg(
        (F.sum("ms") / 1000).alias("held_s"), (F.coalesce(F.sum(F.when(F.col("running") == 0, F.col("ms"))), none) / 1000).alias("idle_s")
    )
    apps = changes.groupBy("app_id").agg(F.min("app_name").alias("app_name"))
    joined = apps.alias("a").join(used.alias("u"), F.expr("a.app_id <=> u.app_id"), "left")
    held, idle = F.coalesce("held_s", F.lit(0.0)), F.coalesce("idle_s", F.lit(0.0))
    share = F.when(held > 0, idle / held)
    return joined.select("a.app_id", "app_name", held.alias("held_s"), idle.alias("idle_s"), share.alias("idle_share"))


def exception_class(exception_col: str = "exception"):
    """The part of an exception's first line before its first ``:``, without
    white space around it (the whole first line when it has no ``:``)."""
    first_line = F.substring_index(F.col(exception_col), "\n", 1)
    return F.regexp_replace(F.substring_index(first_line, ":", 1), r"^\s+|\s+$", "")


def top_k(df: DataFrame, k: int, order: Sequence, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of
    k rows per partition, so no full sort crosses the shuffle.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def state_growth(progress: DataFrame) -> DataFrame:
    """Per run and batch: state rows and memory over all stateful operators,
    their change since the run's batch before, and the share of the input that
    the watermark dropped.  Several operators may each drop a row, so the share
    can pass 100; it is null for a batch without input."""

    def total(field: str) -> Column:
        summed = F.aggregate("state_operators", F.lit(0).cast("long"), lambda n, op: n + F.coalesce(op[field], F.lit(0)))
        return F.coalesce(summed, F.lit(0))

    def change(name: str) -> Column:
        before = F.lag(name).over(Window.partitionBy("run_id").orderBy("batch_id"))
        return (F.col(name) - before).alias(f"{name}_change")

    batches = progress.dropDuplicates(["run_id", "batch_id"]).withColumns(
        {
            "state_rows": total("num_rows_total"),
            "memory_bytes": total("memory_used_bytes"),
            "dropped_rows": total("num_rows_dropped_by_watermark"),
        }
    )
    lost = F.when(F.col("num_input_rows") != 0, 100.0 * F.col("dropped_rows") / F.col("num_input_rows"))
    return batches.select(
        "run_id",
        "batch_id",
        "query_id",
        "app_name",
        "stream_name",
        "reported_at",
        F.col("num_input_rows").alias("input_rows"),
        "state_rows",
        change("state_rows"),
        "memory_bytes",
        change("memory_bytes"),
        "dropped_rows",
        lost.alias("loss_percentage"),
    )


def query_shape(description: Column) -> Column:
    """SQL text with its quoted strings and digits as ``?`` and its white space
    evened out, so that executions of one query with other literals agree."""
    no_text = F.regexp_replace(description, "'[^']*'", "?")
    no_digits = F.regexp_replace(no_text, "[0-9]+", "?")
    return F.trim(F.regexp_replace(no_digits, "[ \\t\\r\\n]+", " "))


def source_breaks(progress: DataFrame) -> DataFrame:
    """Batches that did not take up a source where the batch before had stopped.

    A source is a query's position in ``sources``.  ``finding`` is ``repeated``
    when the batch starts where the one before had started too, else ``jump``.

    The batches of a source are compared within each hour, and the first one of
    an hour with the last one before it.  So a query with a large share of all
    reports is spread over its hours.
    """
    source, hour = ["query_id", "source_index"], F.floor(F.unix_seconds("reported_at") / 3600)
    order = ["reported_at", "batch_id", "run_id"]
    reports = (
        progress_batches(progress)
        .select("query_id", *order, F.posexplode("sources").alias("source_index", "source"))
        .where(F.col("source").isNotNull())
        .withColumn("hour", hour)
    )
    report = F.struct("source.start_offset", "source.end_offset", "run_id")
    last = reports.groupBy(*source, "hour").agg(F.max_by(report, F.struct(*order)).alias("last"))
    earlier_hour = F.lag("last").over(Window.partitionBy(*source).orderBy("hour")).alias("earlier")
    same_hour = F.lag(report).over(Window.partitionBy(*source, "hour").orderBy(*order))
    compared = (
        reports.withColumn("within", same_hour)
        .join(last.select(*source, "hour", earlier_hour), [*source, "hour"])
        .withColumn("before", F.coalesce("within", "earlier"))
    )
    start = F.col("source.start_offset")
    broken = compared.where(F.col("before").isNotNull() & ~start.eqNullSafe(F.col("before.end_offset")))
    return broken.select(
        "query_id",
        F.col("source_index").cast("int").alias("source_index"),
        "run_id",
        "batch_id",
        F.when(start.eqNullSafe(F.col("before.start_offset")), "repeated").otherwise("jump").alias("finding"),
        start.alias("start_offset"),
        F.col("before.end_offset").alias("expected_offset"),
        F.col("source.input_rows").alias("input_rows"),
        (F.col("before.run_id") != F.col("run_id")).alias("after_restart"),
    )


def next_starts(failures: DataFrame, events: DataFrame) -> DataFrame:
    """``run_id`` and ``restarted_at`` of every failed run: the first start of
    another run of its query, at or after ``failed_at`` (null without one).

    Starts and failures of a query stand on one time line.  Starts of one run in
    a row form a stretch, so the start that follows a failure is the next one or,
    if that is the failed run's own, the first of the next stretch.
    """
    started = events.where(F.col("phase") == F.lit("started")).select("query_id", "run_id", F.col("event_time").alias("at")).distinct()
    in_order = Window.partitionBy("query_id").orderBy("at", "run_id")
    opens = F.when(F.coalesce(F.lag("run_id").over(in_order) != F.col("run_id"), F.lit(True)), F.col("at"))
    following = in_order.rowsBetween(1, Window.unboundedFollowing)
    starts = started.withColumn("opens", opens).withColumn("next_opens", F.min("opens").over(following))
    points = starts.select("query_id", "at", F.struct("at", "run_id", "next_opens").alias("start"), F.lit(None).cast("string").alias("failed_run"))
    ends = failures.select("query_id", F.col("failed_at").alias("at"), F.lit(None).cast(points.schema["start"].dataType), "run_id")
    from_here = Window.partitionBy("query_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    following_start = points.union(ends).withColumn("start", F.min("start").over(from_here)).where(F.col("failed_run").isNotNull())
    own = F.col("start.run_id") == F.col("failed_run")
    return following_start.select(
        F.col("failed_run").alias("run_id"), F.when(own, F.col("start.next_opens")).otherwise(F.col("start.at")).alias("restarted_at")
    )


def recent_losses(failures: DataFrame, tasks: DataFrame, changes: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """``run_id`` of every failed run with the ``tasks``, ``failed_tasks`` and
    ``executors_removed`` of its application in the ``span_seconds`` up to its
    failure.

    Each count is the difference of two running totals, at the failure and a
    span earlier.  So failures and tasks are never paired, however many of
    either an application has.
    """
    apps = failures.select("app_id").distinct()
    finished = F.unix_micros("finished_at").alias("at")
    removed = changes.where(F.col("delta") == -1).dropDuplicates(["app_id", "seq"])
    kinds = {
        "tasks": tasks.select("app_id", finished),
        "failed_tasks": tasks.where("failed").select("app_id", finished),
        "executors_removed": removed.select("app_id", (F.col("time_ms") * 1000).alias("at")),
    }
    failed_us = F.unix_micros("failed_at")
    edges = F.array(
        F.struct(failed_us.alias("at"), F.lit(1).alias("sign")),
        F.struct((failed_us - F.lit(span_seconds * 1_000_000)).alias("at"), F.lit(-1).alias("sign")),
    )
    line = failures.select("app_id", F.explode(F.array(*map(F.lit, kinds))).alias("kind"), "run_id", edges.alias("edges")).select(
        "app_id", "kind", "run_id", F.inline("edges"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_edge")
    )
    for kind, events in kinds.items():
        counts = events.join(apps, "app_id", "left_semi").groupBy("app_id", "at").agg(F.count(F.lit(1)).alias("n"))
        line = line.unionByName(counts.withColumns({"kind": F.lit(kind), "is_edge": F.lit(False)}), allowMissingColumns=True)
    totals = running_sum(line, ["app_id", "kind"], "n", "so_far", time_col="at", tie_col="is_edge", bucket_ms=BUCKET_MS * 1000)
    change = F.col("sign") * F.col("so_far")
    return totals.where("is_edge").groupBy("run_id").agg(*[F.sum(F.when(F.col("kind") == kind, change)).alias(kind) for kind in kinds])
