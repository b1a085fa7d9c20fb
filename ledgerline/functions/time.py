"""Event-time expressions.

All day and hour arithmetic is done on epoch seconds, so results are UTC days
and hours whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, optional offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Read an ISO-8601 instant; a missing offset means UTC.

    Anything else (bare numbers, words, empty text, impossible dates such as
    month 13) gives null rather than an error.
    """
    s = _col(text)
    with_zone = F.when(s.rlike(HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(with_zone))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch (sub-second parts are dropped)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    days = F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed hours from start to end, each end cut to whole seconds first."""
    return ((epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)).cast("double")


def rounded_hours_between(start: Column | str, end: Column | str) -> Column:
    """hours_between rounded half up to 2 places, computed in exact decimals."""
    seconds = (epoch_seconds(end) - epoch_seconds(start)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(3600).cast("decimal(4,0)"), 2).cast("double")
