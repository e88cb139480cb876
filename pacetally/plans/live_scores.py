"""Streaming score jobs, run by replaying historical data. Each query returns its job's final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from pacetally.operators.lateness import build_lateness_report
from pacetally.plans import sql
from pacetally.sources.dataset import GAME_EVENTS, GAME_MESSAGES
from pacetally.sources.scratch import scratch_path, scratch_table
from pacetally.sources.warehouse import read_table
from pacetally.streaming import totals
from pacetally.streaming.alerts import alert_on_totals, alert_on_window_totals
from pacetally.streaming.events import separate_late_events
from pacetally.streaming.game_stats import report_game_stats
from pacetally.streaming.leaderboard import (
    keep_leaderboards,
    report_team_panes,
    report_user_totals,
    report_with_heartbeats,
)
from pacetally.streaming.replay import replay


def _read_report(spark: SparkSession, table: str) -> DataFrame:
    """Read a report table, replacing the local-time ``window_start`` label with the UTC timestamp."""
    return (
        read_table(spark, table)
        .drop("window_start")
        .withColumnRenamed("window_start_utc", "window_start")
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the team and user leaderboards from the message stream and return each entry's latest total."""
    prefix = scratch_table(spark, "leaderboard")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: keep_leaderboards(runner, topic, prefix),
    )
    teams, users = (
        _read_report(spark, f"{prefix}_{board}").withColumns(
            {"board": lit(board), "name": col(name_col)}
        )
        for board, name_col in (("team", "team"), ("user", "user_name"))
    )
    entries = teams.unionByName(users, allowMissingColumns=True).groupBy(
        "board", "window_start", "name"
    )
    return entries.agg(max_by("total_score", "fired_at").alias("total_score"))


LEADERBOARD_SQL = f"""
WITH plays AS {sql.LIVE_EVENTS}
SELECT 'team' AS board, window_start, team AS name, sum(score)::BIGINT AS total_score
FROM plays WHERE received_at < window_start + INTERVAL 3 HOUR GROUP BY window_start, team
UNION ALL SELECT 'user', NULL, user_name, sum(score)::BIGINT FROM plays GROUP BY user_name
"""


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly team scores excluding spammers and half-hourly mean session durations from the message stream."""
    prefix = scratch_table(spark, "game_stats")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: report_game_stats(runner, topic, prefix),
    )
    teams = _read_report(spark, f"{prefix}_team").select(
        lit("team").alias("report"),
        "window_start",
        "team",
        col("total_score").cast("double").alias("metric"),
    )
    sessions = _read_report(spark, f"{prefix}_sessions")
    return teams.union(
        sessions.select(lit("sessions"), "window_start", lit(None), "mean_duration")
    )


GAME_STATS_SQL = f"""
WITH plays AS {sql.LIVE_EVENTS},
in_their_hour AS (FROM plays WHERE received_at < window_start + INTERVAL 1 HOUR),
prompt AS (FROM plays WHERE received_at < event_time + INTERVAL 5 MINUTE)
SELECT 'team' AS report, window_start, team, total_score::DOUBLE AS metric FROM {sql.clean_scores_of("in_their_hour")}
UNION ALL
SELECT 'sessions', {sql.time_bucket("session_end - INTERVAL 1 MILLISECOND", 30)} AS half_hour, NULL,
       avg({sql.SESSION_MICROS} // 60000000)
FROM {sql.sessionize("prompt")} GROUP BY half_hour
"""


def team_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a team's running total from the message stream whenever it crosses another multiple of 5000."""
    prefix = scratch_table(spark, "leaderboard")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: alert_on_totals(runner, topic, prefix),
    )
    alerts = read_table(spark, f"{prefix}_team_leader")
    return alerts.select("team", col("event_id").alias("message_id"), "total_score")


TEAM_THRESHOLD_ALERTS_SQL = f"""
SELECT team, event_id AS message_id, total_score FROM {sql.crossings_of(sql.LIVE_EVENTS, "team", "received_at", 5000)}
"""


def windowed_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert whenever a team's total within a five-minute tumbling window crosses another multiple of 100."""
    table = scratch_table(spark, "window_alerts")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: alert_on_window_totals(runner, topic, table),
    )
    return _read_report(spark, table).select(
        "window_start", "team", "event_id", "total_score"
    )


WINDOWED_THRESHOLD_CROSSINGS_SQL = f"""
WITH in_time AS (
    FROM (SELECT * REPLACE ({sql.time_bucket("event_time", 5)} AS window_start) FROM {sql.PLAYS})
    WHERE received_at < window_start + INTERVAL 5 MINUTE)
SELECT window_start, team, event_id, total_score
FROM {sql.crossings_of("in_time", "window_start, team", "received_at", 100)}
"""


def team_leaderboard_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of every early, on-time and late pane emitted per team and hourly window."""
    table = scratch_table(spark, "team_panes")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: report_team_panes(runner, topic, table),
    )
    return _read_report(spark, table).select(
        "window_start", "team", "fired_at", "timing", "total_score"
    )


TEAM_LEADERBOARD_PANES_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT window_start, team, received_at, score, window_start + INTERVAL 1 HOUR AS window_end,
           received_at >= window_end AS late, to_minutes(CASE WHEN late THEN 10 ELSE 5 END) AS delay
    FROM {sql.PLAYS} WHERE received_at < window_start + INTERVAL 3 HOUR),
timers AS (
    SELECT window_start, window_end, team, late, min(received_at + delay) AS due FROM kept GROUP BY ALL
    UNION ALL
    SELECT window_start, window_end, team, late, min(received_at + delay)
    FROM timers JOIN kept USING (window_start, window_end, team, late) WHERE received_at >= due GROUP BY ALL),
panes AS (
    SELECT window_start, team, due AS fired_at, 'EARLY' AS timing FROM timers WHERE due < window_end
    UNION SELECT window_start, team, window_end, 'ON_TIME' FROM timers WHERE NOT late
    UNION SELECT window_start, team, least(due, window_end + INTERVAL 2 HOUR), 'LATE' FROM timers WHERE late)
SELECT window_start, team, fired_at, timing, sum(score)::BIGINT AS total_score
FROM panes JOIN kept USING (window_start, team) WHERE received_at < fired_at GROUP BY ALL
"""


def user_leaderboard_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update to a user's all-time total, each emitted ten minutes after their first unreported event."""
    table = scratch_table(spark, "user_updates")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: report_user_totals(runner, topic, table),
    )
    return read_table(spark, table).select("user_name", "fired_at", "total_score")


_USER_UPDATES = """
WITH RECURSIVE totals AS (
    SELECT user_name, received_at, sum(sum(score)) OVER (PARTITION BY user_name ORDER BY received_at) AS total
    FROM {plays} GROUP BY user_name, received_at),
successors AS MATERIALIZED (
    SELECT totals.user_name, totals.received_at AS opened_at, later.received_at AS next_opened_at
    FROM totals ASOF JOIN totals AS later
        ON totals.user_name = later.user_name AND totals.received_at + INTERVAL 10 MINUTE <= later.received_at),
updates AS (
    SELECT user_name, min(received_at) AS opened_at FROM totals GROUP BY user_name
    UNION ALL SELECT user_name, next_opened_at FROM updates JOIN successors USING (user_name, opened_at))
SELECT fired.user_name, fired_at, total::BIGINT AS total_score
FROM (SELECT user_name, opened_at + INTERVAL 10 MINUTE AS fired_at FROM updates) AS fired
ASOF JOIN totals ON fired.user_name = totals.user_name AND fired_at > received_at
"""
USER_LEADERBOARD_UPDATES_SQL = _USER_UPDATES.format(plays=sql.PLAYS)


def topic_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heartbeat with the number of updates it triggered.

    Heartbeats are emitted while the topic is idle and for three hours after its last message.
    """
    prefix = scratch_table(spark, "paced")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: report_with_heartbeats(runner, topic, prefix),
    )
    return read_table(spark, f"{prefix}_heartbeats")


TOPIC_HEARTBEATS_SQL = f"""
WITH clock AS (SELECT DISTINCT {sql.to_utc("published_at")} AS tick FROM game_messages),
beats AS (
    SELECT unnest(generate_series(tick + INTERVAL 1 MINUTE, last_quiet, INTERVAL 1 MINUTE)) AS beat_at,
           tick AS quiet_since
    FROM (
        SELECT tick, coalesce(lead(tick) OVER (ORDER BY tick) - INTERVAL 1 MICROSECOND, tick + INTERVAL 3 HOUR)
                     AS last_quiet
        FROM clock)),
releases AS (
    SELECT tick FROM ({_USER_UPDATES.format(plays=sql.LIVE_EVENTS)}) AS updates
    ASOF JOIN (FROM clock UNION ALL SELECT beat_at FROM beats) AS ticks ON fired_at <= tick)
SELECT beat_at, quiet_since, count(tick) AS released_updates FROM beats LEFT JOIN releases ON tick = beat_at
GROUP BY beat_at, quiet_since
"""


def drop_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events past the allowed lateness to a separate table and report the hourly impact on counts and scores."""
    prefix = scratch_table(spark, "events")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: separate_late_events(runner, topic, prefix),
    )
    return build_lateness_report(
        read_table(spark, f"{prefix}_kept").union(
            read_table(spark, f"{prefix}_dropped")
        )
    )


DROP_LATE_EVENTS_SQL = f"""
SELECT window_start, count(*) FILTER (wait < INTERVAL 1 HOUR) AS on_time_events,
       count(*) FILTER (wait >= INTERVAL 1 HOUR AND wait < INTERVAL 3 HOUR) AS late_events,
       count(*) FILTER (wait >= INTERVAL 3 HOUR) AS dropped_events,
       coalesce(sum(score) FILTER (wait < INTERVAL 3 HOUR), 0)::BIGINT AS kept_score,
       coalesce(sum(score) FILTER (wait >= INTERVAL 3 HOUR), 0)::BIGINT AS dropped_score
FROM (SELECT *, received_at - window_start AS wait FROM {sql.PLAYS}) GROUP BY window_start
"""


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current total per team and hourly window, with two hours of allowed lateness after window end."""
    path = scratch_path(spark, "team_totals")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: totals.keep_team_totals(runner, topic, path),
    )
    return totals.window_totals_table(spark, path).read()


TEAM_LEADERBOARD_SQL = f"""
SELECT window_start, team, count(*) AS events, sum(score)::BIGINT AS total_score
FROM {sql.PLAYS} WHERE received_at < window_start + INTERVAL 3 HOUR GROUP BY ALL
"""


def stream_sliding_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain team scores over one-hour windows that slide every 15 minutes."""
    path = scratch_path(spark, "sliding_totals")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: totals.keep_sliding_team_totals(runner, topic, path),
    )
    return totals.window_totals_table(spark, path).read()


STREAM_SLIDING_TEAM_SCORES_SQL = f"""
SELECT {sql.time_bucket("event_time", 15)} - to_minutes(earlier) AS window_start, team,
       count(*) AS events, sum(score)::BIGINT AS total_score
FROM (
    SELECT event_time, team, score, unnest([0, 15, 30, 45]) AS earlier
    FROM {sql.PLAYS} WHERE received_at <= event_time + INTERVAL 2 HOUR)
GROUP BY ALL
"""


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per user with their all-time total, with no limit on event lateness."""
    path = scratch_path(spark, "user_totals")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: totals.keep_user_totals(runner, topic, path),
    )
    return totals.live_totals_table(spark, path).read()


USER_LEADERBOARD_SQL = f"SELECT user_name, sum(score)::BIGINT AS total_score FROM {sql.PLAYS} GROUP BY user_name"


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the top 100 users by all-time score."""
    path = scratch_path(spark, "top_users")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: totals.keep_top_users(runner, topic, path),
    )
    return totals.top_users_table(spark, path).read()


STREAM_TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_score DESC, user_name) AS place, user_name, total_score
FROM ({USER_LEADERBOARD_SQL}) QUALIFY place <= 100
"""
