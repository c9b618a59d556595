"""Event-time rollups of the metric table.

The same aggregate serves batch tables and streams: ``window_rollup`` groups
by the metric keys and a tumbling ``window`` of the event time.  Windows are
``[start, start + length)`` and aligned to the Unix epoch.  ``min``, ``avg``,
``max`` and ``count`` are algebraic, so Spark combines them map-side and a
hot key (one country holding a large share of the rows) costs one partial row
per partition in the shuffle.

NaN follows Spark's ordering: it ranks above every number, so it makes
``max`` and ``mean`` NaN and ``min`` NaN only when every value is NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.time import utc_date
from callscope.operators.reshape import quote

METRIC_KEYS = ("metric", "countryCode")


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    *,
    window: str = "10 minutes",
    time_col: str = "timestamp",
    value_col: str = "value",
    with_sum: bool = False,
) -> DataFrame:
    """Grouped aggregate keeping Spark's ``window`` struct column.

    Streams need the struct itself as the grouping key so that the
    watermark can close windows; ``flatten_window`` turns it into columns.
    Rows with a null event time fall out of every window.
    """
    v = F.col(quote(value_col))
    aggs = [
        F.min(v).alias("min"),
        F.avg(v).alias("mean"),
        F.max(v).alias("max"),
        F.count(F.lit(1)).alias("total"),
    ]
    if with_sum:
        aggs.append(F.sum(v).alias("sum"))
    return df.groupBy(*[F.col(quote(k)) for k in keys], F.window(F.col(quote(time_col)), window)).agg(*aggs)


def flatten_window(df: DataFrame, keys: Sequence[str] = METRIC_KEYS, *, with_date: bool = False) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``
    (and ``window_date``, the UTC date of the start, when asked)."""
    cols = [F.col(quote(k)) for k in keys]
    cols += [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    if with_date:
        cols.append(utc_date(F.col("window.start")).alias("window_date"))
    rest = [c for c in df.columns if c not in set(keys) | {"window"}]
    return df.select(*cols, *[F.col(quote(c)) for c in rest])


def window_rollup(
    df: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    *,
    window: str = "10 minutes",
    time_col: str = "timestamp",
    value_col: str = "value",
    with_date: bool = False,
    with_sum: bool = False,
) -> DataFrame:
    """``min``, ``mean``, ``max`` and row count ``total`` per keys and window.

    Output: keys, ``window_start``, ``window_end`` [, ``window_date``],
    ``min``, ``mean``, ``max``, ``total`` [, ``sum``].
    """
    agg = window_aggregate(df, keys, window=window, time_col=time_col, value_col=value_col, with_sum=with_sum)
    return flatten_window(agg, keys, with_date=with_date)


def daily_rollup(
    df: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    *,
    time_col: str = "timestamp",
    value_col: str = "value",
) -> DataFrame:
    """Rollup per keys and UTC calendar ``day``; null event times are left out."""
    v = F.col(quote(value_col))
    day = utc_date(F.col(quote(time_col)))
    return (
        df.where(F.col(quote(time_col)).isNotNull())
        .groupBy(*[F.col(quote(k)) for k in keys], day.alias("day"))
        .agg(F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max"), F.count(F.lit(1)).alias("total"))
    )


def rollup_summary(rollup: DataFrame, keys: Sequence[str] = METRIC_KEYS, *, weighted: bool = False) -> DataFrame:
    """Collapse windows per key: ``total`` rows, ``mean`` = plain average of
    the window means (every window weighs the same) and ``windows``.

    With ``weighted=True`` it adds ``weighted_mean`` = sum(mean * total) /
    sum(total), the true mean of the rows; if the rollup carries per-window
    ``sum`` columns, those are used instead of mean * total.
    """
    aggs = [F.sum("total").cast("long").alias("total"), F.avg("mean").alias("mean")]
    if weighted:
        num = F.sum("sum") if "sum" in rollup.columns else F.sum(F.col("mean") * F.col("total"))
        aggs.append((num / F.sum("total")).alias("weighted_mean"))
    aggs.append(F.count(F.lit(1)).alias("windows"))
    return rollup.groupBy(*[F.col(quote(k)) for k in keys]).agg(*aggs)
