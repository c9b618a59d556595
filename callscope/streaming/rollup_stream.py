"""Stateful event-time rollup of the landing metric stream.

Metric files land in a folder; the stream reads them under the fixed metric
schema, a bounded number of files per micro-batch, and keeps one aggregate
per (metric, country, 10-minute window) in the state store.  The watermark
is the greatest event time seen in earlier batches minus the delay; a
window is emitted exactly once, in append mode, when its end is at or
before the watermark, and its state is then dropped.  Rows for windows that
have already closed are dropped as late.

The sink is Parquet partitioned by ``window_date`` and ``metric``; the
stream's checkpoint and the sink's commit log make a restart on the same
checkpoint and output folder resume where it stopped, without losing or
repeating a window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callscope.operators.rollup import METRIC_KEYS, flatten_window, window_aggregate
from callscope.sources.metrics import metric_file_stream
from callscope.sources.rollup_store import read_partitioned_rollup, with_exact_metric

DEFAULT_WINDOW = "10 minutes"
DEFAULT_WATERMARK = "30 minutes"
DEFAULT_TRIGGER = "5 minutes"
DEFAULT_QUERY_NAME = "metric-rollup"
SINK_PARTITIONS = ("window_date", "metric")


def _require(path: str | None, what: str) -> str:
    if path is None or not str(path).strip():
        raise ValueError(f"{what} path must not be empty")
    return str(path)


def rollup_stream_frame(
    metrics: DataFrame,
    *,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    keys: Sequence[str] = METRIC_KEYS,
    time_col: str = "timestamp",
) -> DataFrame:
    """The rollup of a (streaming or batch) metric frame under a watermark:
    keys, ``window_start``, ``window_end``, ``window_date``, ``min``,
    ``mean``, ``max``, ``total``."""
    watermarked = metrics.withWatermark(time_col, watermark)
    agg = window_aggregate(watermarked, keys, window=window, time_col=time_col)
    return flatten_window(agg, keys, with_date=True)


def _with_trigger(writer, *, available_now: bool, trigger_enabled: bool, trigger_interval: str):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger_enabled:
        return writer.trigger(processingTime=trigger_interval)
    return writer


# With a single stateful operator, Spark can decide late rows against the
# watermark of the current batch (the greatest event time of all earlier
# batches minus the delay), the same watermark that closes windows.  Its
# default, made for chains of stateful operators, decides them against the
# watermark of the batch before, which lets a row into a window that the
# current watermark has already passed.
_SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _start_with_conf(spark: SparkSession, state_partitions: int | None, start: Callable[[], StreamingQuery]):
    """Start a stateful query under the rollup's session settings.

    A stream copies the session's settings when it starts, so they are set
    only around the start.  The shuffle partition count of a stateful
    stream is also fixed in its checkpoint at the first start; later
    starts keep it whatever the session says.
    """
    settings = dict(_SINGLE_WATERMARK)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_metric_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    query_name: str = DEFAULT_QUERY_NAME,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    max_files_per_trigger: int = 1,
    trigger_enabled: bool = True,
    trigger_interval: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    state_partitions: int | None = None,
    partition_by: Sequence[str] = SINK_PARTITIONS,
) -> StreamingQuery:
    """Start the rollup stream from ``input_dir`` into partitioned Parquet.

    ``trigger_enabled`` runs micro-batches every ``trigger_interval``;
    disabled, they run back to back.  ``available_now`` processes every file
    present at the start (still ``max_files_per_trigger`` per batch), runs
    the final batch that closes windows the watermark has passed, and stops.
    Starting again with the same ``checkpoint_dir`` and ``output_dir``
    resumes the stream.
    """
    _require(input_dir, "input")
    _require(output_dir, "output")
    _require(checkpoint_dir, "checkpoint")
    source = metric_file_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    rolled = rollup_stream_frame(source, window=window, watermark=watermark)
    # The emitted windows are few; gathering each output folder's rows into
    # one task writes one file per folder per batch instead of one per state
    # partition.
    rolled = with_exact_metric(rolled.repartition(*partition_by))
    writer = (
        rolled.writeStream.format("parquet")
        .outputMode("append")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(*partition_by)
    )
    writer = _with_trigger(
        writer, available_now=available_now, trigger_enabled=trigger_enabled, trigger_interval=trigger_interval
    )
    return _start_with_conf(spark, state_partitions, lambda: writer.start(output_dir))


def rollup_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> DataFrame:
    """Process every file landed so far (still a bounded number per
    micro-batch), let the closing batch emit the windows the watermark
    passed, stop, and return the stored rollup.  Run again on the same
    folders it continues where it stopped."""
    query = start_metric_rollup(spark, input_dir, output_dir, checkpoint_dir, available_now=True, **options)
    query.awaitTermination()
    return read_partitioned_rollup(spark, output_dir)


def live_rollup_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    checkpoint_dir: str,
    *,
    path: str | None = None,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    max_files_per_trigger: int = 1,
    trigger_enabled: bool = False,
    trigger_interval: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append finished windows to the catalog table ``table_name``, which
    SQL can query while the stream runs (each committed batch is visible).
    With ``path`` the table's files live there (an external table);
    otherwise in the session's warehouse.  The query is named after the
    table."""
    _require(input_dir, "input")
    _require(checkpoint_dir, "checkpoint")
    source = metric_file_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    rolled = rollup_stream_frame(source, window=window, watermark=watermark)
    writer = (
        rolled.writeStream.outputMode("append")
        .format("parquet")
        .queryName(table_name)
        .option("checkpointLocation", checkpoint_dir)
    )
    if path:
        writer = writer.option("path", path)
    writer = _with_trigger(
        writer, available_now=available_now, trigger_enabled=trigger_enabled, trigger_interval=trigger_interval
    )
    return _start_with_conf(spark, state_partitions, lambda: writer.toTable(table_name))


def drain(query: StreamingQuery) -> None:
    """Stop a running query once it has processed every available file and
    the batch after it, which closes the windows its watermark passed.

    Queries started with ``available_now`` stop by themselves and need no
    draining.
    """
    query.processAllAvailable()
    query.stop()


def run_with_restarts(
    start: Callable[[], StreamingQuery],
    *,
    max_restarts: int = 3,
    on_failure: Callable[[StreamingQueryException, int], None] | None = None,
) -> StreamingQuery:
    """Run a stream to its end, restarting it after a failure.

    ``start`` must start the same query on the same checkpoint and output
    each time, so a restart resumes from the last committed batch.  Only
    this query is restarted; other streams of the session are untouched.
    A clean stop (or the end of an ``available_now`` run) is final.  After
    ``max_restarts`` restarts the last failure is raised.  ``on_failure``
    is told of every failure with the number of restarts so far.
    """
    restarts = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException as err:
            if on_failure is not None:
                on_failure(err, restarts)
            if restarts >= max_restarts:
                raise
            restarts += 1
