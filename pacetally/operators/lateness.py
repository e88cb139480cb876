"""Classify late-arriving events and report their effect on window scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from pacetally.functions.numbers import sum_if
from pacetally.functions.times import (
    HOUR,
    MINUTE,
    add_duration,
    window_end,
    window_start,
)
from pacetally.operators.skew import deduplicate_with_counts

ALLOWED_LATENESS = 120 * MINUTE


def is_expired(
    window_size: timedelta = HOUR, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return whether an event was received ``allowed_lateness`` or more after the end of its window."""
    return col("received_at") >= add_duration(
        window_end("event_time", window_size), allowed_lateness
    )


def with_arrival_status(
    events: DataFrame,
    window_size: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Add ``window_start`` and ``arrival``, which is ``on_time``, ``late`` or ``dropped``."""
    arrival = (
        when(is_expired(window_size, allowed_lateness), "dropped")
        .when(is_expired(window_size, timedelta(0)), "late")
        .otherwise("on_time")
    )
    return events.select(
        "*", window_start("event_time", window_size), arrival.alias("arrival")
    )


def build_lateness_report(arrivals: DataFrame) -> DataFrame:
    """Count events by arrival status and sum the kept and dropped scores for each window."""
    arrival = col("arrival")
    return arrivals.groupBy("window_start").agg(
        *(
            count_if(arrival == status).alias(f"{status}_events")
            for status in ("on_time", "late", "dropped")
        ),
        sum_if(arrival != "dropped", "score").alias("kept_score"),
        sum_if(arrival == "dropped", "score").alias("dropped_score"),
    )


def reconcile(
    events: DataFrame,
    window_size: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the team windows whose live score differs from the true score, with a breakdown by cause.

    The scores can differ because the live leaderboard drops expired events and counts duplicates.
    """
    deduplicated = deduplicate_with_counts(
        events.select(
            window_start("event_time", window_size),
            "team",
            "event_id",
            "score",
            is_expired(window_size, allowed_lateness).alias("dropped"),
        )
    )
    score = col("score")
    copy_count = col("copies")
    is_dropped = col("dropped")
    totals = deduplicated.groupBy("window_start", "team").agg(
        sum_if(~is_dropped, score * copy_count).alias("live_score"),
        F.sum(score).alias("true_score"),
        sum_if(is_dropped, score).alias("dropped_score"),
        sum_if(~is_dropped, score * (copy_count - 1)).alias("repeated_score"),
    )
    return totals.where(col("live_score") != col("true_score"))
