"""Detect robots from gameplay patterns: high event rates, regular timing and frequent team switches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    var_samp,
    when,
    xxhash64,
)

from pacetally.functions.times import HOUR, SECOND, to_micros, window_start
from pacetally.models.scoring import fit_probability
from pacetally.operators.sessions import SESSION_GAP
from pacetally.operators.skew import with_slices_from_distribution, with_previous_value
from pacetally.sources.scratch import cut_lineage

FEATURES = ["volume", "pace", "unevenness", "burstiness", "roams", "hopping"]

# Mean and standard deviation of human click intervals, in natural-log seconds. Priors for users with few intervals.
DEFAULT_PACE = 3.0
DEFAULT_UNEVENNESS = 1.0


def get_play_timestamps(events: DataFrame) -> DataFrame:
    """Return one row per user and timestamp ``at``, with its time slice. ``team`` is null if several teams occur."""
    event_micros = unix_micros("event_time")
    min_hash = F.min(xxhash64("team"))
    max_hash = F.max(xxhash64("team"))
    timestamps = events.groupBy("user_name", event_micros.alias("at")).agg(
        count_distinct("event_id").alias("events"),
        when(min_hash == max_hash, min_hash).alias("team"),
    )
    return with_slices_from_distribution(timestamps, "at", events.select(event_micros))


def build_play_features(events: DataFrame) -> DataFrame:
    """Compute each user's distinct ``events`` count and ``FEATURES``. Names are only compared for equality.

    Intervals between events and team switches are measured within hourly tumbling windows.
    """
    timestamps = get_play_timestamps(events).select(
        "*", window_start(timestamp_micros("at"), HOUR)
    )
    intervals = with_previous_value(
        timestamps, ["user_name", "window_start"], "at", struct("at", "team")
    )
    gap = (col("at") - col("previous.at")) / to_micros(SECOND)
    intervals = intervals.withColumns(
        {
            "pause": when(gap < SESSION_GAP / SECOND, log1p(gap)),
            "hopped": col("team") != col("previous.team"),
        }
    )
    interval_count = count("pause")
    degrees_of_freedom = greatest(interval_count - 1, lit(0))
    sum_of_squares = coalesce(var_samp("pause"), lit(0)) * degrees_of_freedom
    return intervals.groupBy("user_name").agg(
        F.sum("events").alias("events"),
        log(F.sum("events")).alias("volume"),
        (
            (coalesce(F.sum("pause"), lit(0)) + DEFAULT_PACE) / (interval_count + 1)
        ).alias("pace"),
        sqrt(
            (sum_of_squares + DEFAULT_UNEVENNESS**2) / (degrees_of_freedom + 1)
        ).alias("unevenness"),
        (interval_count / count("*")).alias("burstiness"),
        (bool_or(col("team").isNull()) | (F.min("team") != F.max("team")))
        .cast("double")
        .alias("roams"),
        (count_if("hopped") / count("*")).alias("hopping"),
    )


def score_robots(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``robot_score`` from 0 to 1 for each user, from a model trained on ``(user_name, is_robot)`` labels.

    With too few labels to train on, the score is based on timing regularity alone.
    """
    user_features = cut_lineage(build_play_features(events))
    score = fit_probability(
        user_features.join(labels, "user_name"), FEATURES, "is_robot"
    )
    if score is None:
        score = exp(-2 * col("unevenness"))
    return user_features.select("user_name", "events", score.alias("robot_score"))
