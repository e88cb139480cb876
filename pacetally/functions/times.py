"""Helpers for timestamps, tumbling windows and calendar dates.

Everything is computed from epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    month,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    year,
)

from pacetally.functions.numbers import floor_divide, floor_to_multiple

# Time zone and formats for times shown to or entered by the game's operators.
GAME_TIMEZONE = "America/Los_Angeles"
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
BOUND_FORMAT = "%Y-%m-%d-%H-%M"

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_epoch_millis(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (dt - EPOCH) // MILLISECOND


def parse_bound(text: str, zone: str = GAME_TIMEZONE) -> datetime:
    """Parse a ``yyyy-MM-dd-HH-mm`` time bound as local time in ``zone``."""
    return datetime.strptime(text, BOUND_FORMAT).replace(tzinfo=ZoneInfo(zone))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    min_millis, max_millis = (
        to_epoch_millis(limit.replace(tzinfo=UTC))
        for limit in (datetime.min, datetime.max)
    )
    return timestamp_millis(when(millis.between(min_millis, max_millis), millis))


def to_timestamp_literal(dt: datetime, offset: timedelta = timedelta(0)) -> Column:
    """Build a timestamp literal from a timezone-aware datetime plus an elapsed-time ``offset``."""
    return timestamp_micros(lit(to_micros(dt - EPOCH + offset)))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def time_diff(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in multiples of ``unit``, rounded down."""
    return floor_divide(unix_micros(end) - unix_micros(start), to_micros(unit))


def window_start(time: Column | str, size: timedelta) -> Column:
    """Return the inclusive start of the UTC-aligned tumbling window containing ``time``."""
    if size <= timedelta(0):
        raise ValueError(f"a window must have a positive length, not {size}")
    return timestamp_micros(
        floor_to_multiple(unix_micros(time), to_micros(size))
    ).alias("window_start")


def window_end(time: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the UTC-aligned tumbling window containing ``time``."""
    return add_duration(window_start(time, size), size)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(time), to_micros(DAY)).cast("int")
    )


def to_local_timestamp(time: Column | str, zone: str = GAME_TIMEZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + unix_micros(time) * expr(
        "INTERVAL '0.000001' SECOND"
    )
    # Skip the conversion for UTC, since convert_timezone looks up both time zones for every row.
    return (
        utc_ntz if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_ntz)
    )


def local_date(time: Column | str, zone: str = GAME_TIMEZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return to_local_timestamp(time, zone).cast("date")


def display_time(time: Column | str, zone: str = GAME_TIMEZONE) -> Column:
    """Format a timestamp as local time. The output is ambiguous during the repeated hour when DST ends."""
    return date_format(to_local_timestamp(time, zone), DISPLAY_FORMAT)


def age_on(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age in whole years on ``as_of_date``. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date: Column | str) -> Column:
        return month(date) * 100 + dayofmonth(date)

    return (
        year(as_of_date)
        - year(birth_date)
        - (to_month_day(as_of_date) < to_month_day(birth_date)).cast("int")
    )
