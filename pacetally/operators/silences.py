"""Generate heartbeats for a topic's idle periods and count the updates each one triggers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from pacetally.functions.numbers import floor_divide, truncating_divide
from pacetally.functions.times import to_micros
from pacetally.operators.skew import replicate_rows, with_previous_value

SLOTS_PER_SLICE = 65536


def generate_heartbeats(timestamps: DataFrame, interval: timedelta) -> DataFrame:
    """Generate a ``(beat_at, quiet_since)`` heartbeat every ``interval`` in the gaps between consecutive timestamps.

    ``timestamps`` has a single column of epoch microseconds. No heartbeat can fall between timestamps in the same
    ``interval``-sized bucket, so only each bucket's minimum and maximum are shuffled, regardless of topic volume.
    """
    interval_micros = to_micros(interval)
    timestamp = col("at")
    buckets = timestamps.toDF("at").groupBy(
        floor_divide(timestamp, interval_micros).alias("slot")
    )
    buckets = buckets.agg(
        F.min(timestamp).alias("first"), F.max(timestamp).alias("last")
    )
    buckets = buckets.withColumn("slice", floor_divide(col("slot"), SLOTS_PER_SLICE))
    idle_since = col("previous")
    count = truncating_divide(col("first") - idle_since - 1, interval_micros)
    heartbeats = replicate_rows(
        with_previous_value(buckets, [], "slot", col("last")).where(count > 0),
        count,
        "beat_no",
    )
    heartbeat_time = timestamp_micros(idle_since + col("beat_no") * interval_micros)
    return heartbeats.select(
        heartbeat_time.alias("beat_at"),
        timestamp_micros(idle_since).alias("quiet_since"),
    )


def with_released_update_counts(
    heartbeats: DataFrame, updates: DataFrame, interval: timedelta
) -> DataFrame:
    """Add ``released_updates``, the number of ``updates`` with ``fired_at`` in ``(beat_at - interval, beat_at]``."""
    interval_micros = to_micros(interval)
    beat_at = unix_micros("beat_at")
    fired_at = unix_micros("fired_at")
    bucket = floor_divide(fired_at, interval_micros)
    update_counts = (
        updates.groupBy("fired_at")
        .count()
        .withColumn("slot", explode(array(bucket, bucket + 1)))
    )
    join_condition = (
        (floor_divide(beat_at, interval_micros) == col("slot"))
        & (fired_at <= beat_at)
        & (fired_at > beat_at - interval_micros)
    )
    released_count = coalesce(F.sum("count"), lit(0)).alias("released_updates")
    return (
        heartbeats.join(update_counts, join_condition, "left")
        .groupBy(*heartbeats.columns)
        .agg(released_count)
    )
