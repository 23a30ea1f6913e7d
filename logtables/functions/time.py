"""UTC calendar arithmetic on timestamps, independent of the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``. Jobs that promise UTC
hours and dates compute them from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c: Column | str, seconds: int) -> Column:
    """The timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(c: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return floor_time(c, 3600)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
