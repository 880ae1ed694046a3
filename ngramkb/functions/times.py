"""UTC calendar buckets of timestamps, independent of the session time zone.

Timestamps are instants; these helpers work on their microseconds since the
epoch, so a day, week or hour is the same whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (UTC) that starts the week of ``ts``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    # Day 0 (1970-01-01) is a Thursday, so Mondays are the days with (d + 3) % 7 == 0.
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
