"""Approximate counts and percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacetally.functions.times import MILLISECOND, SECOND, time_diff, utc_date
from pacetally.operators import sketches
from pacetally.operators.members import age_decade, get_latest_daily_records
from pacetally.operators.sessions import find_sessions, session_length
from pacetally.sources.dataset import (
    DOCUMENTS,
    FITNESS_DAYS,
    GAME_EVENTS,
    read_complete_events,
)
from pacetally.sources.scratch import scratch_table
from pacetally.sources.warehouse import overwrite_table, read_table


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distinct-user sketch per team and day, then estimate daily and weekly active users from the sketches."""
    table = scratch_table(spark, "daily_user_sketches")
    overwrite_table(
        sketches.daily_user_sketches(read_complete_events(spark, data_dir)), table
    )
    return sketches.estimate_active_users(read_table(spark, table))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of session duration in seconds, with at most 0.5% rank error.

    Percentiles are less sensitive to bots than the mean.
    """
    return sketches.approx_quantiles(
        find_sessions(read_complete_events(spark, data_dir)),
        [utc_date("session_start").alias("start_date")],
        session_length(SECOND),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        rank_error=0.005,
    ).withColumnRenamed("count", "sessions")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of event delay in milliseconds (0.05% rank error), to tune the allowed lateness."""
    return sketches.approx_quantiles(
        GAME_EVENTS.read(spark, data_dir).where(col("event_time").isNotNull()),
        [utc_date("received_at").alias("received_date")],
        time_diff("event_time", "received_at", MILLISECOND),
        {"p50": 0.5, "p99": 0.99, "p999": 0.999},
        rank_error=0.0005,
    ).withColumnRenamed("count", "events")


def approx_intake_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily calorie intake by gender and age decade (1% rank error), as member benchmarks."""
    daily_records = get_latest_daily_records(FITNESS_DAYS.read(spark, data_dir)).select(
        "gender", age_decade(), "calories_consumed"
    )
    return sketches.approx_quantiles(
        daily_records.dropna(),
        ["gender", "age_decade"],
        col("calories_consumed"),
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        rank_error=0.01,
    ).withColumnRenamed("count", "member_days")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the document corpus (heavy hitters) without counting every word."""
    return sketches.frequent_words(DOCUMENTS.read_spread(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and approximate distinct word counts for each language in the document corpus."""
    return sketches.vocabulary_sizes(DOCUMENTS.read_spread(spark, data_dir), "lang")
