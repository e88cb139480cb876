"""User activity metrics: active users, retention and click rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pacetally.functions.numbers import sum_if
from pacetally.functions.times import MINUTE, to_micros, utc_date
from pacetally.operators.skew import with_slices_from_distribution

DAYS_PER_WEEK = 7


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``(user_name, event_date)`` pairs: at most one row per user and UTC date."""
    return events.select(
        "user_name", utc_date("event_time").alias("event_date")
    ).distinct()


def count_active_users(events: DataFrame) -> DataFrame:
    """Return exact counts of daily active, new, retained and trailing-week users for each date with activity.

    Each active day contributes to the weekly count for seven days, or until the user's next active day if that is
    sooner. These intervals never overlap, so the weekly distinct count is a plain sum.
    """
    event_date = col("event_date")
    user_window = Window.partitionBy("user_name").orderBy(event_date)
    user_days = active_days(events).select(
        event_date,
        datediff(event_date, lag(event_date).over(user_window)).alias("since"),
        least(
            datediff(lead(event_date).over(user_window), event_date), lit(DAYS_PER_WEEK)
        ).alias("covers"),
    )
    daily_counts = user_days.groupBy(event_date, "covers").agg(
        count("*").alias("active"),
        count_if(col("since").isNull()).alias("new"),
        count_if(col("since") == 1).alias("retained"),
    )
    is_same_day = col("offset") == 0
    return (
        daily_counts.withColumn("offset", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add(event_date, "offset").alias("event_date"))
        .agg(
            *(
                sum_if(is_same_day, metric).alias(f"{metric}_users")
                for metric in ("active", "new", "retained")
            ),
            F.sum("active").alias("weekly_users"),
        )
        .where(col("active_users") > 0)
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for each cohort of users with the same first active date."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_name"))
    counts = (
        active_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
        )
    )
    retention_rate = col("active_users") / col("cohort_size")
    return counts.select(
        "cohort_date",
        "day_offset",
        "cohort_size",
        "active_users",
        retention_rate.alias("retention"),
    )


def compute_rate_changes(events: DataFrame, window_size: timedelta) -> DataFrame:
    """Return the deltas of each user's sliding-window click count as ``(user_name, at, change, slice)``.

    ``at`` is the window start in epoch microseconds. Clicks are added at the first window that includes their
    timestamp and subtracted after the window that starts at that timestamp.
    """
    event_micros = unix_micros("event_time")
    boundaries = array(event_micros - to_micros(window_size) + 1, event_micros)
    click_counts = events.groupBy("user_name", "event_time").agg(
        count_distinct("event_id").alias("clicks")
    )
    changes = click_counts.select(
        "user_name", "clicks", posexplode(boundaries).alias("leaves", "at")
    )
    changes = changes.select(
        "user_name", "at", (col("clicks") * (1 - 2 * col("leaves"))).alias("change")
    )
    return with_slices_from_distribution(
        changes, "at", events.select(explode(boundaries))
    )


def compute_peak_rates(events: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Find each user's busiest sliding window of ``window_size``, counting every ``event_id`` once.

    The count is the running sum of the deltas from ``compute_rate_changes``. Peaks are computed per slice, relative to
    the slice's starting count, so even a very short burst of bot traffic is distributed across tasks.
    """
    change = col("change")
    is_exit = col("change") < 0
    slice_window = (
        Window.partitionBy("user_name", "slice")
        .orderBy("at", is_exit)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_counts = compute_rate_changes(events, window_size).withColumn(
        "rate", F.sum(change).over(slice_window) - change
    )
    slice_stats = running_counts.groupBy("user_name", "slice").agg(
        F.sum(change).alias("net"),
        sum_if(~is_exit, change).alias("events"),
        F.max(when(is_exit, struct("rate", (-col("at")).alias("earliness")))).alias(
            "peak"
        ),
    )
    start_count = F.sum("net").over(
        Window.partitionBy("user_name").orderBy("slice")
    ) - col("net")
    peaks = slice_stats.select(
        "user_name",
        "events",
        (start_count + col("peak.rate")).alias("rate"),
        "peak.earliness",
    )
    return peaks.groupBy("user_name").agg(
        F.sum("events").alias("events"),
        F.max("rate").alias("peak_events"),
        timestamp_micros(-F.max(struct("rate", "earliness"))["earliness"]).alias(
            "peak_start"
        ),
    )
