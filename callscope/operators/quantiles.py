"""Quantiles: approximate (mergeable sketch) and exact (rank selection).

``percentile_approx`` builds a Greenwald-Khanna summary per partition and
merges them, so it never holds a group's values in memory.  Exact quantiles
are found by rank in three scans: sketch quantiles bracket every requested
rank, the rows between them are counted, and only the values of the pieces that
hold a rank are compacted to (value, count) pairs and ranked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.labels import percentile_label
from callscope.operators.reshape import quote


def _probabilities(probabilities: Sequence[float]) -> list[float]:
    probs = sorted({float(p) for p in probabilities})
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} is outside [0, 1]")
    if not probs:
        raise ValueError("at least one probability is needed")
    return probs


# ``percentile_approx`` with accuracy 1/e was measured to miss the rank by
# more than e*n once partial sketches are merged (7 ranks where 6.5 were
# allowed), and to be off by one for inputs smaller than 1/e, where the
# bound asks for the exact value.  Sizing the sketch this many times tighter
# keeps the stated rank error, and keeps small inputs exact.
SKETCH_SAFETY = 8


def accuracy_for(relative_error: float) -> int:
    """``percentile_approx`` accuracy that keeps answers within
    ``relative_error * n`` ranks of the requested rank."""
    if relative_error <= 0:
        raise ValueError("relative_error must be positive for approximate quantiles")
    return int(math.ceil(SKETCH_SAFETY / relative_error))


def target_rank(probability: float, n: int) -> int:
    """1-based rank of the smallest value with at least ``probability * n``
    values at or below it; probability 0 gives rank 1."""
    k = (Decimal(repr(float(probability))) * n).to_integral_value(rounding=ROUND_CEILING)
    return max(1, int(k))


def _clean_values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(quote(column)).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def _labelled(values: Column, probs: list[float]) -> Column:
    labels = F.array(*[F.lit(percentile_label(p)) for p in probs])
    return F.arrays_zip(labels.alias("percentile"), values.alias("value"))


def percentiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    relative_error: float = 1e-4,
) -> DataFrame:
    """``(percentile, value)`` rows, labelled ``p25``, ``p50``, ...

    Values are data values of ``column`` (cast to double); null and NaN are
    ignored, and no value gives no rows.  A positive ``relative_error``
    uses the sketch; zero selects exact ranks (see ``exact_percentiles``).
    Probabilities may come in any order and are reported sorted.
    """
    probs = _probabilities(probabilities)
    if relative_error == 0:
        return exact_percentiles(df, column, probs)
    acc = accuracy_for(relative_error)
    values = _clean_values(df, column)
    q = F.percentile_approx("v", [float(p) for p in probs], acc)
    return values.agg(_labelled(q, probs).alias("z")).select(F.inline("z"))


def exact_percentiles(df: DataFrame, column: str, probabilities: Sequence[float], *, bracket: float = 1e-4) -> DataFrame:
    """Exact ``(percentile, value)``: the smallest value v with at least q*n
    values at or below it.

    The table is scanned three times, whatever its size and the number of
    probabilities.  About ``4 * bracket`` of the rows around each requested rank
    are ranked, in one task per piece.  Equal values collapse to one row before
    that, so a value repeated in a third of the rows costs one row.
    """
    probs = _probabilities(probabilities)
    spark = df.sparkSession
    values = _clean_values(df, column)
    around = sorted({min(1.0, max(0.0, p + side * bracket)) for p in probs for side in (-2, 2)})
    n, edges = values.agg(F.count("v"), F.percentile_approx("v", around, accuracy_for(bracket))).first()
    schema = "percentile string, value double"
    if not n:
        return spark.createDataFrame([], schema)
    # Piece i holds the values above edge i - 1, up to edge i.
    edges = sorted(set(edges))
    piece = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col("v")))
    counts = dict(values.groupBy(piece).count().collect())
    ends = list(accumulate(counts.get(i, 0) for i in range(len(edges) + 1)))
    ranks = {p: target_rank(p, n) for p in probs}
    wanted = {bisect_left(ends, k) for k in ranks.values()}

    def within(i: int) -> Column:
        above = F.col("v") > edges[i - 1] if i else F.lit(True)
        return above & (F.col("v") <= edges[i] if i < len(edges) else F.lit(True))

    inside = values.where(reduce(or_, map(within, sorted(wanted))))
    compact = inside.groupBy("v").agg(F.count(F.lit(1)).alias("c")).withColumn("piece", piece)
    running = Window.partitionBy("piece").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.array(*[F.lit(end - counts.get(i, 0)) for i, end in enumerate(ends)])
    ranked = compact.select("v", "c", (F.sum("c").over(running) + F.get(below, F.col("piece"))).alias("last"))
    holds = reduce(or_, [(F.col("last") >= k) & (F.col("last") - F.col("c") < k) for k in set(ranks.values())])
    found = ranked.where(holds).collect()
    rows = [(percentile_label(p), next(r.v for r in found if r.last >= k > r.last - r.c)) for p, k in ranks.items()]
    return spark.createDataFrame(rows, schema)


def grouped_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    *,
    relative_error: float = 1e-3,
    count_name: str = "n",
    value_type: str = "double",
) -> DataFrame:
    """Per group: count of usable values and one approximate quantile column
    per probability (named by ``names``), null when the group has no value.

    NaN and null values are left out of both the count and the sketch.
    """
    v = F.col(quote(value))
    usable = v.isNotNull() & ~F.isnan(v.cast("double"))
    acc = accuracy_for(relative_error)
    probs = [float(p) for p in probabilities]
    agg = df.groupBy(*[F.col(quote(k)) for k in keys]).agg(
        F.count_if(usable).alias(count_name),
        F.percentile_approx(F.when(usable, v), probs, acc).alias("_q"),
    )
    return agg.select(
        *[F.col(quote(k)) for k in keys],
        count_name,
        *[F.col("_q")[i].cast(value_type).alias(nm) for i, nm in enumerate(names)],
    )


def value_bucket(v: Column, per_doubling: int = 8) -> Column:
    """A bucket number that never decreases as ``v`` grows: about
    ``per_doubling`` buckets per doubling of the magnitude, mirrored for
    negative values, so heavy-tailed values spread over a few hundred
    buckets."""
    x = v.cast("double")
    return (F.signum(x) * F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(per_doubling))).cast("long")


def grouped_exact_stats(
    df: DataFrame, keys: Sequence[str], value: str, probability: float = 0.5, rank_name: str = "median"
) -> DataFrame:
    """Per group: ``n``, ``min``, ``max``, ``sum`` of a numeric column and the
    exact ``ceil(probability * n)``-th smallest value.

    Null values are left out.  Rows are compacted to (group, value, count)
    with a map-side combine first.  Ranks are a two-level prefix sum: the
    compacted values are cut into value buckets, bucket totals (one row per
    group and bucket) get running offsets, and each bucket is ranked in its
    own task, so a group with a large share of the rows is spread over its
    buckets.
    """
    kcols = [F.col(quote(k)) for k in keys]
    knames = list(keys)
    v = F.col(quote(value))
    compact = (
        df.where(v.isNotNull())
        .groupBy(*kcols, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", value_bucket(F.col("_v")))
    )
    totals = compact.groupBy(*kcols, "_b").agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*kcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*kcols)
    offsets = totals.select(
        *kcols,
        "_b",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(whole).alias("_n"),
    )
    within = Window.partitionBy(*kcols, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    q = Decimal(repr(float(probability)))
    ranked = (
        compact.join(offsets, [*knames, "_b"])
        .withColumn("_cum", F.col("_off") + F.sum("_c").over(within))
        .withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(q))))
    )
    at_rank = (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    return ranked.groupBy(*kcols).agg(
        F.sum("_c").alias("n"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.sum(F.col("_v") * F.col("_c")).alias("sum"),
        F.max(F.when(at_rank, F.col("_v"))).alias(rank_name),
    )
