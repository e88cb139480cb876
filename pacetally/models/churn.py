"""Predict user churn from gameplay activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, exp, log1p, when

from pacetally.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    time_diff,
    to_timestamp_literal,
)
from pacetally.models.scoring import fit_probability
from pacetally.sources.scratch import cut_lineage

HORIZON = 4 * DAY
FEATURES = [
    "silence",
    "log_silence",
    "log_span",
    "log_hours",
    "momentum",
    "missed_visits",
]
MOMENTUM_HOURS = 72.0


def score_churn(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return ``churn_score`` for each user seen before ``cutoff``: the probability of no event in the next ``horizon``.

    Events received at or after the cutoff are ignored. The model is trained on features as of one horizon earlier,
    where the outcome is known. With too little history to train on, the score is based on inactivity duration alone.
    """
    hours_ago = time_diff(
        "received_at", to_timestamp_literal(cutoff, -MICROSECOND), HOUR
    ).alias("hours_ago")
    history = events.where(col("received_at") < to_timestamp_literal(cutoff))
    activity = cut_lineage(
        history.groupBy("user_name", hours_ago).agg(
            count_distinct("event_id").alias("events")
        )
    )

    score = fit_probability(
        _build_user_features(activity, horizon // HOUR), FEATURES, "churned"
    )
    if score is None:
        score = 1 - exp(-col("silence") / (horizon / HOUR))
    return _build_user_features(activity, 0).select(
        "user_name", "past_events", score.alias("churn_score")
    )


def _build_user_features(activity: DataFrame, offset_hours: int) -> DataFrame:
    """Compute each user's ``FEATURES`` as of ``offset_hours`` before the cutoff, and the ``churned`` label."""
    age_hours = when(col("hours_ago") >= offset_hours, col("hours_ago") - offset_hours)
    recency = F.min(age_hours)
    span = F.max(age_hours) - F.min(age_hours)
    active_hours = count(age_hours)
    features = activity.groupBy("user_name").agg(
        F.sum("events").alias("past_events"),
        (F.min("hours_ago") >= offset_hours).alias("churned"),
        recency.alias("silence"),
        log1p(recency).alias("log_silence"),
        log1p(span).alias("log_span"),
        log1p(active_hours).alias("log_hours"),
        log1p(F.sum(exp(-age_hours / MOMENTUM_HOURS))).alias("momentum"),
        # Expected number of visits since the user's last event, at their historical visit rate.
        log1p(recency * active_hours / (span + DAY / HOUR)).alias("missed_visits"),
    )
    return features.where(col("silence").isNotNull())
