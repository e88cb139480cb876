"""Parse game events from log lines of the form ``user,team,score,epoch milliseconds``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, split, struct, when

from pacetally.functions.fields import with_pushdown_barrier, parse_integer
from pacetally.functions.text import trim_padding
from pacetally.functions.times import to_epoch_millis, from_epoch_millis


def with_event(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add an ``event`` struct of ``user_name``, ``team``, ``score`` and ``timestamp_ms``; null if parsing fails.

    Fields are trimmed, quotes are ordinary characters and fields after the fourth are ignored. Names may be empty.
    The score must be a 32-bit integer and the timestamp a 64-bit integer.
    """
    user, team, score, millis = (
        trim_padding(get("fields", position)) for position in range(4)
    )
    event_struct = struct(
        user.alias("user_name"),
        team.alias("team"),
        parse_integer(score, "int").alias("score"),
        parse_integer(millis).alias("timestamp_ms"),
    )
    is_valid = col("event.score").isNotNull() & col("event.timestamp_ms").isNotNull()
    return (
        lines.withColumn("fields", split(column, ",", 5))
        .withColumn("event", with_pushdown_barrier(event_struct))
        .withColumn("event", when(is_valid, col("event")))
        .drop("fields")
    )


def parse_errors() -> Column:
    """Return an aggregate expression that counts parse failures in the output of ``with_event``."""
    return count_if(col("event").isNull()).alias("parse_errors")


def select_valid_events(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the event fields from the rows that ``with_event`` parsed successfully."""
    return parsed.where(col("event").isNotNull()).select(
        *passthrough_columns, "event.*"
    )


def parse_events(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the ``line`` column into events, dropping malformed lines."""
    return select_valid_events(with_event(lines), *passthrough_columns)


def filter_by_time_range(
    events: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Return the events strictly after ``start`` and strictly before ``stop``."""
    millis = col("timestamp_ms")
    return events.where(
        (millis > to_epoch_millis(start)) & (millis < to_epoch_millis(stop))
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add an ``event_time`` timestamp derived from ``timestamp_ms``; null outside the years 1 to 9999."""
    return events.withColumn("event_time", from_epoch_millis(col("timestamp_ms")))
