"""Column expressions shared by the operators."""

from callscope.functions.labels import percentile_label
from callscope.functions.numeric import rate_to_long
from callscope.functions.sketch import approx_distinct, distinct_key, lg_k_for
from callscope.functions.time import (
    epoch_millis_to_timestamp,
    iso_instant,
    utc_date,
    utc_floor,
)

__all__ = [
    "approx_distinct",
    "distinct_key",
    "epoch_millis_to_timestamp",
    "iso_instant",
    "lg_k_for",
    "percentile_label",
    "rate_to_long",
    "utc_date",
    "utc_floor",
]
