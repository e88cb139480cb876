"""Spam detection: find users whose total score in a window is far above that window's mean user total."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from pacetally.functions.numbers import sum_if
from pacetally.functions.times import HOUR
from pacetally.operators.scores import windowed_scores
from pacetally.operators.skew import with_group_aggregates

# A user is flagged as a spammer when their total exceeds this multiple of the mean.
SPAM_WEIGHT = 2.5


def mean_user_totals(events: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Return the user count (``users``) and mean user total (``mean_total``) for each window."""
    user_totals = windowed_scores(events, "user_name", size=window_size)
    return user_totals.groupBy("window_start").agg(
        count("*").alias("users"), _mean_total(count("*"))
    )


def find_spammers(
    events: DataFrame, window_size: timedelta = HOUR, weight: float = SPAM_WEIGHT
) -> DataFrame:
    """Return ``(window_start, user_name, total_score, mean_total)`` for each spammer in each window."""
    user_totals = windowed_scores(events, "user_name", size=window_size)
    with_mean = with_group_aggregates(
        user_totals, ["window_start"], _mean_total(count("*")), spread_by="user_name"
    )
    return with_mean.where(col("total_score") > weight * col("mean_total"))


def flag_spam(user_team_scores: DataFrame, weight: float = SPAM_WEIGHT) -> DataFrame:
    """Flag ``(window_start, user_name, team, total_score)`` rows as spam based on the user's total across teams.

    Adds ``is_spam`` and ``counts_user``. The latter is true for exactly one row per window and user.
    """
    by_user = Window.partitionBy("window_start", "user_name")
    with_totals = user_team_scores.withColumns(
        {
            "user_total": F.sum("total_score").over(by_user),
            "counts_user": col("team") == F.min("team").over(by_user),
        }
    )
    mean_total = _mean_total(count_if("counts_user"))
    with_mean = with_group_aggregates(
        with_totals, ["window_start"], mean_total, spread_by="user_name"
    )
    return with_mean.withColumn(
        "is_spam", col("user_total") > weight * col("mean_total")
    )


def flag_spam_events(
    events: DataFrame, window_size: timedelta = HOUR, weight: float = SPAM_WEIGHT
) -> DataFrame:
    """Aggregate scores by window, user and team, then apply ``flag_spam``."""
    return flag_spam(
        windowed_scores(events, "user_name", "team", size=window_size), weight
    )


def spammer_count() -> Column:
    """Return an aggregate expression that counts distinct (window, spammer) pairs in ``flag_spam`` output."""
    return count_if(col("is_spam") & col("counts_user")).alias("spammer_users")


def clean_team_scores(flagged_scores: DataFrame) -> DataFrame:
    """Sum team scores per window, excluding that window's spammers. Teams with only spammers are omitted."""
    non_spam_scores = flagged_scores.where(~col("is_spam"))
    return non_spam_scores.groupBy("window_start", "team").agg(
        F.sum("total_score").alias("total_score")
    )


def find_repeat_spammers(flagged_scores: DataFrame, min_windows: int = 2) -> DataFrame:
    """Return spam and activity statistics for users flagged in at least ``min_windows`` windows."""
    is_spam = col("is_spam")
    counts_user = col("counts_user")
    flagged_at = when(is_spam, col("window_start"))
    user_stats = flagged_scores.groupBy("user_name").agg(
        count_if(is_spam & counts_user).alias("spam_hours"),
        sum_if(is_spam, "total_score").alias("spam_score"),
        F.min(flagged_at).alias("first_flagged"),
        F.max(flagged_at).alias("last_flagged"),
        count_if(counts_user).alias("active_hours"),
        count_distinct("team").alias("teams"),
    )
    return user_stats.where(col("spam_hours") >= min_windows)


def _mean_total(user_count: Column) -> Column:
    """Compute the mean user total. Scores are summed as integers so the result doesn't depend on row order."""
    return (F.sum("total_score") / user_count).alias("mean_total")
