"""Streaming queries that maintain current score tables from a topic of game events.

Spark's state store holds the totals. Each micro-batch appends the changed totals as absolute values rather than deltas,
so replaying a batch after a failure is idempotent.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from pacetally.functions.times import HOUR, MINUTE, to_interval_string, add_duration
from pacetally.operators.lateness import ALLOWED_LATENESS, is_expired
from pacetally.operators.scores import event_score_aggregates, total_scores
from pacetally.sources.snapshots import KeyedTable, SnapshotTable
from pacetally.streaming.feeds import valid_event_feed
from pacetally.streaming.runner import Batch, StreamRunner, Topic


def window_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of team totals, keyed by window start and team."""
    schema = "window_start timestamp, team string, events bigint, total_score bigint"
    return KeyedTable(spark, path, schema, ["window_start", "team"])


def live_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of all-time totals, keyed by user."""
    return KeyedTable(
        spark, path, "user_name string, total_score bigint", ["user_name"]
    )


def top_users_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table for the user leaderboard."""
    return SnapshotTable(
        spark, path, "place bigint, user_name string, total_score bigint"
    )


def keep_team_totals(
    runner: StreamRunner,
    topic: Topic,
    path: str,
    window: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Maintain team totals per tumbling window, accepting events until ``allowed_lateness`` after the window ends."""
    feed = valid_event_feed(runner, topic).where(~is_expired(window, allowed_lateness))
    windows = F.window("event_time", to_interval_string(window))
    _upsert_window_totals(
        runner, feed.watermarked("event_time", allowed_lateness), windows, path
    )


def keep_sliding_team_totals(
    runner: StreamRunner,
    topic: Topic,
    path: str,
    window: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    max_delay: timedelta = ALLOWED_LATENESS,
) -> None:
    """Maintain team totals per sliding window, dropping events that arrive more than ``max_delay`` late."""
    feed = valid_event_feed(runner, topic).where(
        col("received_at") <= add_duration("event_time", max_delay)
    )
    windows = F.window(
        "event_time", to_interval_string(window), to_interval_string(slide)
    )
    _upsert_window_totals(
        runner, feed.watermarked("event_time", max_delay), windows, path
    )


def keep_user_totals(runner: StreamRunner, topic: Topic, path: str) -> None:
    """Maintain each user's all-time total. Late events are never dropped."""
    table = live_totals_table(runner.spark, path)
    totals = total_scores(valid_event_feed(runner, topic).rows, "user_name")
    runner.for_each_batch(
        "totals", totals, lambda batch: table.upsert(batch.rows), mode="update"
    )


def keep_top_users(
    runner: StreamRunner, topic: Topic, path: str, places: int = 100
) -> None:
    """Maintain a leaderboard of the top users by all-time score.

    A negative score can move an inactive user back onto the leaderboard, so each batch ranks all totals. Each task
    selects the top ``places`` rows from its own state partition, and only those are merged.
    """
    table = top_users_table(runner.spark, path)
    sort_order = [desc("total_score"), asc("user_name")]

    def write_ranking(batch: Batch) -> None:
        table.replace(
            batch.rows.withColumn(
                "place", row_number().over(Window.orderBy(*sort_order)).cast("bigint")
            )
        )

    top_users = (
        total_scores(valid_event_feed(runner, topic).rows, "user_name")
        .orderBy(*sort_order)
        .limit(places)
    )
    runner.for_each_batch("ranking", top_users, write_ranking, mode="complete")


def _upsert_window_totals(
    runner: StreamRunner, events: DataFrame, windows: Column, path: str
) -> None:
    table = window_totals_table(runner.spark, path)
    totals = events.groupBy(windows, "team").agg(*event_score_aggregates())
    updates = totals.withColumn("window_start", col("window.start")).drop("window")
    runner.for_each_batch(
        "totals", updates, lambda batch: table.upsert(batch.rows), mode="update"
    )
