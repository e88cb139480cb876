"""Batch sessionization of stored events.

A user's events less than the inactivity gap apart belong to the same session, which runs from its first event until
one gap after its last.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pacetally.functions.numbers import floor_to_multiple
from pacetally.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    time_diff,
    to_micros,
    add_duration,
    window_start,
)

SESSION_GAP = 5 * MINUTE
ACTIVITY_WINDOW = 30 * MINUTE


def find_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return ``(user_name, session_start, session_end, events)`` for each session.

    A user's events in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated before
    the shuffle. Even for very active users, only one row per bucket needs to be sorted.
    """
    buckets = events.groupBy("user_name", window_start("event_time", gap)).agg(
        F.min("event_time").alias("start"),
        add_duration(F.max("event_time"), gap).alias("end"),
        count("*").alias("events"),
    )
    user_window = Window.partitionBy("user_name").orderBy("start")
    continues_session = coalesce(
        col("start") < lag("end").over(user_window), lit(False)
    )
    return (
        buckets.withColumn("opens_at", when(~continues_session, col("start")))
        .withColumn("session_start", F.max("opens_at").over(user_window))
        .groupBy("user_name", "session_start")
        .agg(F.max("end").alias("session_end"), F.sum("events").alias("events"))
    )


def session_length(unit: timedelta = MINUTE) -> Column:
    """Return the session duration in whole multiples of ``unit``, including the trailing inactivity gap."""
    return time_diff("session_start", "session_end", unit)


def mean_session_durations(
    sessions: DataFrame, window_size: timedelta = ACTIVITY_WINDOW
) -> DataFrame:
    """Return the number of ``sessions`` and their ``mean_duration`` in minutes per window.

    Each session is assigned to the window containing its last millisecond.
    """
    return sessions.groupBy(
        window_start(add_duration("session_end", -MILLISECOND), window_size)
    ).agg(count("*").alias("sessions"), avg(session_length()).alias("mean_duration"))


def peak_concurrency(sessions: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Return the peak number of concurrent sessions per window and the time it was first reached.

    Sessions are split at window boundaries, so each window's count starts from zero. Running counts are computed
    per minute in parallel, and the window's peak is derived from each minute's net change and local peak.
    """
    start = unix_micros("session_start")
    end = unix_micros("session_end")
    window_start_micros = col("opens")
    size_micros = to_micros(window_size)
    windows = sequence(
        floor_to_multiple(start, size_micros),
        floor_to_multiple(end - 1, size_micros),
        lit(size_micros),
    )
    endpoints = array(
        struct(
            greatest(start, window_start_micros).alias("at"), lit(1).alias("change")
        ),
        struct(end.alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        sessions.withColumn("opens", explode(windows))
        .select("opens", inline(endpoints))
        .where(col("at") < window_start_micros + size_micros)
        .groupBy("opens", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", floor_to_multiple(col("at"), to_micros(MINUTE)))
    )

    peak_aggs = (
        F.max("level").alias("level"),
        min_by("at", struct(-col("level"), "at")).alias("at"),
    )
    minute_stats = (
        deltas.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("opens", "minute").orderBy("at")),
        )
        .groupBy("opens", "minute")
        .agg(F.sum("change").alias("change"), *peak_aggs)
    )
    starting_count = F.sum("change").over(
        Window.partitionBy("opens").orderBy("minute")
    ) - col("change")
    peaks = (
        minute_stats.withColumn("level", col("level") + starting_count)
        .groupBy("opens")
        .agg(*peak_aggs)
    )
    return peaks.select(
        timestamp_micros("opens").alias("window_start"),
        col("level").alias("peak_sessions"),
        timestamp_micros("at").alias("peak_at"),
    )
