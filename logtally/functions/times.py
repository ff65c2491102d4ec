"""Column functions for event timestamps and epoch-aligned windows.

All calculations use microseconds since the epoch, so results are in UTC regardless of the session
or system time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.text import strip_white_space

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
MINUTES_PER_DAY = DAY // MINUTE

_DATE_AND_CLOCK = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
# Matches the format that producers log and the one that Spark writes to the metric folders.
_COMMON_TIMESTAMP_PATTERN = (
    r"\A[1-9]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\z|\.\d\d\dZ\z)"
)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``T``, fraction and offset; null if invalid.

    Timestamps without a zone are treated as UTC. The patterns reject partial formats that a plain
    cast accepts, such as ``2025`` or ``09:15``; the cast rejects invalid dates and offsets. In a
    UTC session the common format is cast directly, which cuts the cost by a third.
    """
    stripped = strip_white_space(text)
    normalised = (
        F.when(_is_utc_session() & text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(stripped.rlike(rf"\A{_DATE_AND_CLOCK}\z"), F.concat(stripped, F.lit("Z")))
        .when(stripped.rlike(rf"\A{_DATE_AND_CLOCK}{_ZONE}\z"), stripped)
    )
    return normalised.try_cast("timestamp")


def _is_utc_session() -> Column:
    """Return whether the session time zone is UTC.

    Spark constant-folds this expression and resolves its time zone the same way as for a cast.
    """
    return F.date_format(F.timestamp_seconds(F.lit(0)), "VV").isin("UTC", "Etc/UTC")


def parse_epoch(text: Column) -> Column:
    """Parse 10 digits as epoch seconds or 13 as epoch milliseconds; otherwise return null."""
    millis_per_unit = F.when(text.rlike(r"\A\d{10}\z"), 1000).when(
        text.rlike(r"\A\d{13}\z"), 1
    )
    return F.timestamp_millis(millis_per_unit * text.try_cast("long"))


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // SECOND} seconds"


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a fixed offset. Adding an interval would depend on the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the window containing ``timestamp``: 0 at the epoch, negative before."""
    return F.floor(F.unix_seconds(timestamp) / (duration // SECOND))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of length ``duration``."""
    return F.timestamp_micros(window_index(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of ``timestamp`` in ``time_zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def start_of_week(date: Column | str) -> Column:
    return F.date_sub(date, F.weekday(date))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(window_index(timestamp, HOUR), F.lit(24))


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(utc_date(timestamp)) * 24 + hour_of_day(timestamp)


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(utc_date(timestamp)) >= 5


def is_in_period(column: str, start: datetime, duration: timedelta) -> Column:
    """Return whether ``column`` is in the half-open interval ``[start, start + duration)``."""
    return (F.col(column) >= start) & (F.col(column) < start + duration)
