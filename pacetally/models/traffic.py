"""Forecast hourly traffic from its daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    least,
    lit,
    median,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from pacetally.functions.times import HOUR, time_diff, to_timestamp_literal, to_micros
from pacetally.sources.scratch import cut_lineage

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
HALF_LIFE_HOURS = HOURS_PER_WEEK
SAME_WEEKDAY_WEIGHT = 2.0
SPIKE_LIMIT = 3.0


def forecast_traffic(
    events: DataFrame,
    cutoff: datetime,
    hours: int = 2 * HOURS_PER_DAY,
    spike_limit: float | None = SPIKE_LIMIT,
) -> DataFrame:
    """Forecast hourly ``expected_events`` for ``hours`` hours from ``cutoff``, using all events received before it.

    Each forecast is a weighted mean of the same hour on every earlier day, back to the first event; hours without
    events count as 0. Weights decay with a half-life of one week and are doubled for the same weekday.

    To keep past spikes from inflating the forecast, each hourly count is capped at ``spike_limit`` times the median of
    the non-zero counts for that hour of the day. Pass ``None`` to disable the cap.
    """
    hour = col("hour")
    hours_ahead = col("ahead")
    event_count = col("events")
    time_of_day = pmod(hour, lit(HOURS_PER_DAY))
    past_events = events.where(col("received_at") < to_timestamp_literal(cutoff))
    by_hour = past_events.groupBy(
        time_diff(to_timestamp_literal(cutoff), "received_at", HOUR).alias("hour")
    )

    # After this aggregation there is one row per hour, regardless of event volume.
    hourly_counts = cut_lineage(by_hour.agg(count_distinct("event_id").alias("events")))
    first_hour = min(hourly_counts.agg(F.min(hour)).first()[0] or 0, -HOURS_PER_DAY)
    if spike_limit is not None:
        median_count = median(event_count).over(Window.partitionBy(time_of_day))
        hourly_counts = hourly_counts.withColumn(
            "events", least(event_count, spike_limit * median_count)
        )
    zero_counts = events.sparkSession.range(first_hour, 0).select("id", lit(0))
    history = (
        hourly_counts.union(zero_counts)
        .groupBy(hour)
        .agg(F.sum(event_count).alias("events"))
    )

    weekday_weight = when(
        pmod(hours_ahead - hour, lit(HOURS_PER_WEEK)) == 0, SAME_WEEKDAY_WEIGHT
    ).otherwise(1.0)
    weight = F.pow(lit(2.0), hour / HALF_LIFE_HOURS) * weekday_weight
    forecast_offsets = sequence(
        time_of_day, lit(hours + HOURS_PER_DAY), lit(HOURS_PER_DAY)
    )
    return (
        history.withColumn("ahead", explode(forecast_offsets))
        .where(hours_ahead < hours)
        .groupBy(
            timestamp_micros(
                unix_micros(to_timestamp_literal(cutoff))
                + hours_ahead * to_micros(HOUR)
            ).alias("window_start")
        )
        .agg((F.sum(weight * event_count) / F.sum(weight)).alias("expected_events"))
    )
