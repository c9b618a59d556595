"""The latest finished rollup window beside every measurement.

A measurement may only be judged by what was known before it, so its context is
the latest window of its own metric and country that had ended, and had been
published, by its event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.lateness import _seconds
from callscope.workspace import written

WINDOW_FIGURES = ("min", "mean", "max", "total")


def with_recent_window(
    rows: DataFrame,
    windows: DataFrame,
    *,
    keys: Sequence[str] = ("metric", "countryCode"),
    window: str = "10 minutes",
    delay: str = "30 minutes",
    time_col: str = "timestamp",
) -> DataFrame:
    """Add ``recent_window_end`` and ``recent_min``, ``recent_mean``,
    ``recent_max`` and ``recent_total`` to every row.

    They come from the latest of ``windows`` with the row's ``keys`` (null is a
    key like any other) that ends at least ``delay`` before the row's event
    time; all are null if there is none, or no event time.

    All rows of one key and window length share their answer.  So the search
    runs over these (key, slot) pairs, of which a key has no more than the time
    span has windows, and the rows then look theirs up by equality.  A key with
    a large share of the rows is spread over its slots.
    """
    win_us = _seconds(window) * 1_000_000
    known_us = F.unix_micros(time_col) - F.lit(_seconds(delay) * 1_000_000)
    slot = known_us - F.pmod(known_us, F.lit(win_us))
    asked = rows.where(F.col(time_col).isNotNull()).select(*keys, slot.alias("_slot")).distinct()
    figures = F.struct(F.col("window_end").alias("window_end"), *WINDOW_FIGURES)
    shown = windows.select(*keys, F.unix_micros("window_end").alias("_slot"), figures.alias("_recent"))
    points = shown.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    by_then = Window.partitionBy(*keys).orderBy("_slot").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = points.withColumn("_recent", F.max("_recent").over(by_then)).where(F.col("_asked") & F.col("_recent").isNotNull())
    found = written(latest.select(*keys, "_slot", "_recent"), "recent_windows")

    def same(name: str) -> Column:
        return F.col(f"r.{name}").eqNullSafe(F.col(f"f.{name}"))

    match = F.col("r._slot") == F.col("f._slot")
    for key in keys:
        match = match & same(key)
    return (
        rows.withColumn("_slot", slot)
        .alias("r")
        .join(found.alias("f"), match, "left")
        .select(
            *[F.col(f"r.`{name}`") for name in rows.columns],
            F.col("f._recent.window_end").alias("recent_window_end"),
            *[F.col(f"f._recent.{name}").alias(f"recent_{name}") for name in WINDOW_FIGURES],
        )
    )
