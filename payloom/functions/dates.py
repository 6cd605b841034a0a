"""Date and time expressions that are independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.config import POSTING_OFFSET
from payloom.functions.columns import as_column, null_as_false
from payloom.functions.text import matches

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def period_number(
    instant: Column | str, period: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the timestamp's period index since the epoch. ``period`` must be whole seconds."""
    seconds = F.unix_seconds(instant)
    if offset:
        seconds += int(offset.total_seconds())
    return F.floor(seconds / period.total_seconds())


def period_start(instant: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``period`` in UTC."""
    return F.timestamp_seconds(
        period_number(instant, period) * int(period.total_seconds())
    )


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(instant, DAY))


def utc_time_of_day(instant: Column | str) -> Column:
    """Format the timestamp's UTC time of day as ``HH:mm:ss``."""
    second_of_day = F.pmod(F.unix_seconds(instant), 86_400)
    parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    hours, minutes, seconds = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def posting_date(instant: Column | str = "acceptance_date_time") -> Column:
    """Return the timestamp's business date."""
    return F.date_from_unix_date(period_number(instant, DAY, POSTING_OFFSET))


def is_night(instant: Column | str = "acceptance_date_time") -> Column:
    """Check whether the timestamp is in the first six hours of a business day; false if null."""
    return null_as_false(F.pmod(period_number(instant, HOUR, POSTING_OFFSET), 24) < 6)


def posting_week(instant: Column | str = "acceptance_date_time") -> Column:
    """Return the Monday of the business week."""
    return F.trunc(posting_date(instant), "week")


def posting_month(instant: Column | str = "acceptance_date_time") -> Column:
    """Return the first day of the business month."""
    return F.trunc(posting_date(instant), "month")


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding spaces; null if invalid."""
    trimmed = F.trim(text)
    return F.when(matches(trimmed, _DATE_PATTERN), trimmed.try_cast("date"))


def parse_utc_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, ignoring surrounding spaces; null if invalid."""
    trimmed = F.trim(text)
    zoned = F.concat(trimmed, F.lit("Z"))
    return F.when(
        matches(trimmed, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        zoned.try_cast("timestamp"),
    )


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO 8601 with up to six fractional digits and ``Z`` or an offset; null if invalid."""
    pattern = (
        _DATE_PATTERN
        + "T"
        + _TIME_PATTERN
        + r"(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
    )
    return F.when(matches(text, pattern), as_column(text).try_cast("timestamp"))
