"""Time expressions that give UTC results whatever the session time zone.

Day, hour and minute keys are computed from epoch arithmetic instead of
``to_date`` / ``date_format`` on a timestamp, which would follow the session
time zone.  Window bounds are epoch-aligned, like ``window``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_S = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch (floor of the microsecond value)."""
    return F.floor(F.unix_micros(_col(ts)) / 1000).cast("bigint")


def _floor_micros(ts: Column | str, unit_us: int) -> Column:
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_hour_start(ts: Column | str) -> Column:
    return _floor_micros(ts, 3600 * _US_PER_S)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / (86400 * _US_PER_S)).cast("int")
    return F.date_from_unix_date(days)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_format(ts: Column | str, pattern: str) -> Column:
    """Format with a pattern of ``yyyy MM dd HH mm`` fields, in UTC.

    Supported fields are the ones the jobs use as keys and bucket names.
    """
    secs = F.floor(F.unix_micros(_col(ts)) / _US_PER_S)
    date = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    hour = _two(F.floor(sod / 3600))
    minute = _two(F.floor(F.pmod(sod, F.lit(3600)) / 60))
    parts: list[Column] = []
    rest = pattern
    while rest:
        if rest.startswith("yyyy"):
            parts.append(F.date_format(date, "yyyy"))
            rest = rest[4:]
        elif rest.startswith("MM"):
            parts.append(F.date_format(date, "MM"))
            rest = rest[2:]
        elif rest.startswith("dd"):
            parts.append(F.date_format(date, "dd"))
            rest = rest[2:]
        elif rest.startswith("HH"):
            parts.append(hour)
            rest = rest[2:]
        elif rest.startswith("mm"):
            parts.append(minute)
            rest = rest[2:]
        else:
            parts.append(F.lit(rest[0]))
            rest = rest[1:]
    return F.concat(*parts)


def utc_minute_key(ts: Column | str) -> Column:
    """``yyyyMMddHHmm`` of a timestamp in UTC (the per-minute cell key)."""
    return utc_format(ts, "yyyyMMddHHmm")


def parse_local_time(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC instant; null when it does not match."""
    return F.try_to_timestamp(
        F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z")
    )


def parse_time_millis(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text (UTC) to epoch milliseconds; null when it does not match."""
    return F.unix_millis(parse_local_time(text, pattern))


def window_bounds(ts: Column | str, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned half-open window struct (``start``, ``end``)."""
    if slide is None:
        return F.window(_col(ts), size)
    return F.window(_col(ts), size, slide)
