"""Labels for percentile rows."""

from __future__ import annotations

from decimal import Decimal


def percentile_label(probability: float) -> str:
    """``p`` followed by 100 x probability in plain decimal, no trailing zeros.

    0.25 -> ``p25``, 0.29 -> ``p29``, 0.999 -> ``p99.9``, 0.5 -> ``p50``.
    """
    pct = Decimal(repr(float(probability))) * 100
    text = format(pct, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "p" + text
