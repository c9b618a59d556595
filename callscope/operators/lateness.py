"""Watermark lateness of landed metric rows, computed in batch.

A stream that takes one micro-batch per arrival hour drops a row when its
window has already closed: the watermark before a batch is the greatest
event time of all earlier batches minus the delay, and a row is late when
its window ends at or before that watermark.  This module reproduces that
decision over a whole table so that the loss can be measured and
quarantined without running the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.time import utc_floor
from callscope.workspace import written

HOUR_SECONDS = 3600
MINUTE_US = 60_000_000


UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def _seconds(interval: str) -> int:
    """Length in seconds of a duration such as ``'1 hour 30 minutes'``."""
    words = interval.lower().removeprefix("interval").split()
    if not words or len(words) % 2:
        raise ValueError(f"not a duration: {interval!r}")
    return int(sum(float(n) * UNIT_SECONDS[unit.rstrip("s")] for n, unit in zip(words[::2], words[1::2])))


def hourly_watermarks(
    df: DataFrame,
    *,
    delay: str = "30 minutes",
    time_col: str = "timestamp",
    arrival_col: str = "received_at",
    batch_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """``(batch_start, watermark)`` for every arrival batch.

    The per-batch maxima are one row per batch (bounded by the time span,
    not the row count), so the running maximum over earlier batches is a
    small single-partition window.
    """
    per_batch = df.groupBy(utc_floor(F.col(arrival_col), batch_seconds).alias("batch_start")).agg(
        F.max(time_col).alias("_max_ts")
    )
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    delay_us = _seconds(delay) * 1_000_000
    return per_batch.select(
        "batch_start",
        F.timestamp_micros(F.unix_micros(F.max("_max_ts").over(earlier)) - F.lit(delay_us)).alias("watermark"),
    )


def mark_late_rows(
    df: DataFrame,
    *,
    window: str = "10 minutes",
    delay: str = "30 minutes",
    time_col: str = "timestamp",
    arrival_col: str = "received_at",
    batch_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Add ``batch_start``, ``watermark`` and boolean ``late`` to every row.

    ``late`` is true when the event time is not null and its window end is
    at or before the watermark of the row's arrival batch.
    """
    marks = hourly_watermarks(
        df, delay=delay, time_col=time_col, arrival_col=arrival_col, batch_seconds=batch_seconds
    )
    win_us = _seconds(window) * 1_000_000
    ts_us = F.unix_micros(F.col(time_col))
    window_end_us = ts_us - F.pmod(ts_us, F.lit(win_us)) + F.lit(win_us)
    rows = df.withColumn("batch_start", utc_floor(F.col(arrival_col), batch_seconds))
    # one row per batch, so its true size keeps the rows from being shuffled
    joined = rows.join(written(marks, "watermarks"), "batch_start", "left")
    late = F.coalesce(window_end_us <= F.unix_micros(F.col("watermark")), F.lit(False))
    return joined.withColumn("late", late)


def rollup_as_streamed(
    df: DataFrame,
    *,
    window: str = "10 minutes",
    delay: str = "30 minutes",
    time_col: str = "timestamp",
    arrival_col: str = "received_at",
    batch_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """The windows an arrival-batched rollup stream emits, computed in one
    batch job: rows late for their arrival batch are dropped, and only
    windows that the final watermark (greatest event time minus the delay)
    has closed are kept.  Columns as the stream's output, with
    ``window_date``.
    """
    from callscope.operators.rollup import window_rollup

    marked = mark_late_rows(
        df, window=window, delay=delay, time_col=time_col, arrival_col=arrival_col, batch_seconds=batch_seconds
    )
    kept = marked.where(F.col(time_col).isNotNull() & ~F.col("late"))
    rolled = window_rollup(kept, window=window, time_col=time_col, with_date=True)
    # The final watermark is one number: fetch it, then filter with it.
    max_us = df.agg(F.unix_micros(F.max(time_col)).alias("m")).first()["m"]
    if max_us is None:
        return rolled.where(F.lit(False))
    closing_us = max_us - _seconds(delay) * 1_000_000
    return rolled.where(F.unix_micros("window_end") <= F.lit(closing_us))


def watermark_delay_costs(
    df: DataFrame,
    delays: Sequence[int],
    *,
    keys: Sequence[str] = ("metric", "countryCode"),
    window: str = "10 minutes",
    time_col: str = "timestamp",
    arrival_col: str = "received_at",
    batch_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """What each watermark delay (in minutes) would cost an arrival-batched rollup.

    One row per delay, for an empty table too: ``late_rows``,
    ``loss_percentage`` of the rows with an event time (null without any),
    ``damaged_windows`` (groups of ``keys`` and window that lose a row) and
    ``peak_open_windows`` (most groups held open after any batch).

    The rows are read once for all delays.  What follows has one row per window
    and first arrival batch, so it grows with the time span alone.
    """
    win_us = _seconds(window) * 1_000_000
    so_far = Window.orderBy("batch_start")
    batches = written(
        df.groupBy(utc_floor(F.col(arrival_col), batch_seconds).alias("batch_start"))
        .agg(F.max(F.unix_micros(time_col)).alias("greatest"))
        .select(
            "batch_start",
            F.max("greatest").over(so_far).alias("seen"),
            F.max("greatest").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("seen_before"),
        ),
        "arrival_batches",
    )
    ts_us = F.unix_micros(time_col)
    rows = df.where(F.col(time_col).isNotNull()).select(
        *keys,
        (ts_us - F.pmod(ts_us, F.lit(win_us)) + F.lit(win_us)).alias("window_end"),
        utc_floor(F.col(arrival_col), batch_seconds).alias("batch_start"),
    )
    behind = F.col("seen_before") - F.col("window_end")
    groups = (
        rows.join(batches, "batch_start")
        .groupBy(*keys, "window_end")
        .agg(
            F.min("batch_start").alias("first_batch"),
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(behind >= delay * MINUTE_US).alias(f"late_{delay}") for delay in delays],
        )
    )
    spans = groups.groupBy("first_batch", "window_end").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("rows").alias("rows"),
        *[F.sum(f"late_{delay}").alias(f"late_{delay}") for delay in delays],
        *[F.count_if(F.col(f"late_{delay}") > 0).alias(f"damaged_{delay}") for delay in delays],
    )
    costs = [
        F.struct(F.lit(delay).alias("delay_minutes"), F.col(f"late_{delay}").alias("late"), F.col(f"damaged_{delay}").alias("damaged"))
        for delay in delays
    ]
    by_delay = written(spans.select("first_batch", "window_end", "groups", "rows", F.inline(F.array(*costs))), "delay_costs")
    totals = by_delay.groupBy("delay_minutes").agg(
        F.sum("late").alias("late_rows"), F.sum("rows").alias("rows"), F.sum("damaged").alias("damaged_windows")
    )
    all_delays = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, delays))).alias("delay_minutes"))
    return (
        all_delays.join(totals, "delay_minutes", "left")
        .join(_peak_open(by_delay, batches, delays), "delay_minutes", "left")
        .select(
            "delay_minutes",
            F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
            (100.0 * F.col("late_rows") / F.col("rows")).alias("loss_percentage"),
            F.coalesce("damaged_windows", F.lit(0)).cast("long").alias("damaged_windows"),
            F.coalesce("peak", F.lit(0)).cast("long").alias("peak_open_windows"),
        )
    )


def _peak_open(by_delay: DataFrame, batches: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Per delay, the most groups open after one batch.

    A group opens with its first batch and closes with the first batch that has
    seen an event time as late as its window's end plus the delay.  If that is
    no later batch, all its rows were late and it never opens.
    """
    closes_at = F.col("window_end") + F.col("delay_minutes").cast("long") * F.lit(MINUTE_US)
    ends = by_delay.select("delay_minutes", closes_at.alias("at"), "first_batch", "groups", F.lit(None).cast("timestamp").alias("batch_start"))
    seen = batches.where(F.col("seen").isNotNull()).withColumn("delay_minutes", F.explode(F.array(*map(F.lit, delays))))
    marks = seen.select("delay_minutes", F.col("seen").alias("at"), F.lit(None).cast("timestamp"), F.lit(None).cast("long"), "batch_start")
    from_here = Window.partitionBy("delay_minutes").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    spans = (
        ends.union(marks)
        .withColumn("closed", F.min("batch_start").over(from_here))
        .where(F.col("groups").isNotNull() & (F.col("closed").isNull() | (F.col("closed") > F.col("first_batch"))))
    )
    opened = F.struct(F.col("first_batch").alias("batch"), F.col("groups").alias("change"))
    closed = F.struct(F.col("closed").alias("batch"), (-F.col("groups")).alias("change"))
    steps = spans.select("delay_minutes", F.inline(F.array(opened, closed))).where(F.col("batch").isNotNull())
    level = F.sum("change").over(Window.partitionBy("delay_minutes").orderBy("batch"))
    changes = steps.groupBy("delay_minutes", "batch").agg(F.sum("change").alias("change"))
    return changes.select("delay_minutes", level.alias("open")).groupBy("delay_minutes").agg(F.max("open").alias("peak"))
