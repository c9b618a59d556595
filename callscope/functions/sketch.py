"""Distinct-count sketches.

Spark's ``approx_count_distinct`` keeps its HyperLogLog++ registers as
hundreds of separate aggregation-buffer fields, which defeats code
generation at tight error bounds.  ``hll_sketch_agg`` (Apache DataSketches
HLL) keeps one compact binary sketch, merges across partitions the same way,
and is exact for small counts.  Values are reduced to a 64-bit hash first so
that every column type, nested ones included, can be counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lg_k_for(rsd: float) -> int:
    """Sketch size (log2 of registers) whose relative standard error,
    about 1.04 / sqrt(2^lg_k), is at most ``rsd``.  The largest sketch keeps
    about 0.0007; less raises."""
    if rsd <= 0:
        raise ValueError("rsd must be positive")
    lg_k = math.ceil(math.log2((1.04 / rsd) ** 2))
    if lg_k > 21:
        raise ValueError("rsd is too small for a sketch; count exactly instead")
    return max(lg_k, 4)


def distinct_key(col: Column, data_type: T.DataType) -> Column:
    """A 64-bit hash of a value, null for null.  For floating types NaN is
    one value and -0.0 equals 0.0, as in Spark's grouping."""
    value = col
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        value = F.when(F.isnan(col), F.lit(float("nan"))).when(col == 0, F.lit(0.0)).otherwise(col.cast("double"))
    return F.when(col.isNotNull(), F.xxhash64(value))


def approx_distinct(col: Column, data_type: T.DataType, rsd: float = 0.01) -> Column:
    """Aggregate: estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(distinct_key(col, data_type), lg_k_for(rsd)))
