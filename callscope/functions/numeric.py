"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_to_long(rate: Column | str) -> Column:
    """A rows-per-second rate as a whole number.

    NaN and +/-infinity give 0; every other value is rounded to the nearest
    integer with halves going to the even neighbour (2.5 -> 2, 3.5 -> 4,
    -2.5 -> -2).  A value beyond the range of a long gives the nearest long.
    Null stays null.
    """
    r = F.col(rate) if isinstance(rate, str) else rate
    finite = ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return (
        F.when(r.isNull(), F.lit(None).cast("long"))
        .when(~finite, F.lit(0))
        .when(r >= 2.0**63, F.lit(2**63 - 1))
        .when(r <= -(2.0**63), F.lit(-(2**63)))
        .otherwise(F.rint(r).cast("long"))
    )
