"""Live game statistics: team scores excluding spammers, and mean session duration."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from pacetally.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    to_interval_string,
    add_duration,
)
from pacetally.jobs.counters import Counters
from pacetally.operators.lateness import is_expired
from pacetally.operators.scores import total_scores
from pacetally.operators.sessions import ACTIVITY_WINDOW, SESSION_GAP, session_length
from pacetally.operators.spam import clean_team_scores, flag_spam, spammer_count
from pacetally.streaming.feeds import Feed, closed_sessions, valid_message_feed
from pacetally.streaming.reports import ReportTable
from pacetally.streaming.runner import Batch, StreamRunner, Topic

TEAM_STATS_SCHEMA = "team string, total_score bigint, window_start string, processing_time string, window_start_utc timestamp"
SESSION_STATS_SCHEMA = (
    "window_start string, mean_duration double, window_start_utc timestamp"
)


def report_game_stats(
    runner: StreamRunner,
    topic: Topic,
    table_prefix: str = "game_stats",
    window: timedelta = HOUR,
    activity_window: timedelta = ACTIVITY_WINDOW,
    session_gap: timedelta = SESSION_GAP,
) -> None:
    """Append spam-filtered team scores to <prefix>_team and mean session durations to <prefix>_sessions.

    Reads a topic of game messages. Each window is written once, after it closes. Late messages are dropped.
    """
    team_table = ReportTable(
        runner.spark, f"{table_prefix}_team", TEAM_STATS_SCHEMA, "window_start"
    )
    session_table = ReportTable(
        runner.spark, f"{table_prefix}_sessions", SESSION_STATS_SCHEMA, "window_start"
    )
    is_session_stat = col("mean_duration").isNotNull()

    def write_team_stats(batch: Batch) -> None:
        # All rows of a window are emitted in the same batch, so the mean covers the whole window.
        flagged_df = flag_spam(batch.rows.where(~is_session_stat).drop("mean_duration"))
        with Counters(batch.rows.sparkSession) as counters:
            team_table.append(
                clean_team_scores(counters.watch(flagged_df, spammer_count())), batch
            )
        runner.count(**counters.totals)

    def write_session_stats(batch: Batch) -> None:
        session_table.append(batch.rows.where(is_session_stat), batch)

    feed = valid_message_feed(runner, topic, "user_name", "team", "event_time")
    mean_durations_df = _mean_session_durations(feed, activity_window, session_gap)
    stats_df = _user_team_scores(feed, window).unionByName(
        mean_durations_df, allowMissingColumns=True
    )
    runner.for_each_batch("stats", stats_df, write_team_stats, write_session_stats)


def _user_team_scores(feed: Feed, window_size: timedelta) -> DataFrame:
    """Return the total score per user and team for each closed window."""
    events_df = feed.where(~is_expired(window_size, timedelta(0))).watermarked(
        "event_time"
    )
    totals_df = total_scores(
        events_df,
        F.window("event_time", to_interval_string(window_size)),
        "user_name",
        "team",
    )
    return totals_df.withColumn("window_start", col("window.start")).drop("window")


def _mean_session_durations(
    feed: Feed, window_size: timedelta, gap: timedelta
) -> DataFrame:
    """Return the mean session duration per window.

    A query has a single watermark, but sessions must stay open ``gap`` longer than team windows, so their event
    times are shifted forward by ``gap``.
    """
    shifted_feed = feed.transform(
        lambda df: df.withColumn("deadline", add_duration("event_time", gap))
    )
    on_time_feed = shifted_feed.where(col("received_at") < col("deadline"))
    sessions_df = closed_sessions(
        on_time_feed, ["user_name"], "deadline", gap, delay=timedelta(0)
    )
    # A session belongs to the window containing its last millisecond. Spark timestamps it two microseconds before its
    # end, so the window boundaries are also shifted by that difference.
    offset = gap + MILLISECOND - 2 * MICROSECOND
    window = F.window(
        "session_window",
        to_interval_string(window_size),
        to_interval_string(window_size),
        to_interval_string(offset % window_size),
    )
    mean_durations_df = sessions_df.groupBy(window).agg(
        avg(session_length()).alias("mean_duration")
    )
    return mean_durations_df.select(
        add_duration("window.start", -offset).alias("window_start"), "mean_duration"
    )
