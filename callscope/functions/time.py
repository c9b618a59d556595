"""Time expressions that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
Calls, logs and partitions here are defined in UTC, so these helpers work on
the epoch value of the instant instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to the same instant as a timestamp.

    Negative values are instants before 1970 (-1 is 1969-12-31 23:59:59.999
    UTC); null stays null.
    """
    return F.timestamp_millis(_col(millis))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp down to a multiple of ``seconds`` since the epoch."""
    step = int(seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone designator (``2026-03-02T09:59:18.296Z``)
    read as an instant; unreadable text gives null."""
    return _col(text).try_cast("timestamp")
