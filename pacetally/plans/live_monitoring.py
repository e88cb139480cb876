"""Streaming jobs that monitor players, members and the message topic, run by replaying historical data."""

from pyspark.sql import DataFrame, SparkSession

from pacetally.plans import sql
from pacetally.sources.dataset import (
    FITNESS_DAYS,
    GAME_EVENTS,
    GAME_MESSAGES,
    SLEEP_NEED_LINES,
)
from pacetally.sources.messages import read_published
from pacetally.sources.scratch import scratch_path, scratch_table
from pacetally.sources.warehouse import read_table
from pacetally.streaming.alerts import IDLE_NOTICE_SCHEMA, announce_idle_teams
from pacetally.streaming.events import record_sessions
from pacetally.streaming.fitness import (
    SLEEP_ALERT_SCHEMA,
    alert_on_short_sleep,
    keep_member_status,
    member_status_table,
)
from pacetally.streaming.messages import archive_messages, monitor_feed
from pacetally.streaming.replay import replay


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream and write each closed session, with ten minutes of allowed lateness."""
    table = scratch_table(spark, "sessions")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: record_sessions(runner, topic, table),
    )
    return read_table(spark, table)


STREAM_USER_SESSIONS_SQL = f"""
WITH prompt AS (FROM {sql.PLAYS} WHERE received_at <= event_time + INTERVAL 10 MINUTE)
SELECT * FROM {sql.sessionize("prompt")}
"""


def stream_idle_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a notice with a team's session score whenever it has been idle for twenty minutes."""
    notices_path = scratch_path(spark, "idle_teams")
    replay(
        spark,
        data_dir,
        GAME_EVENTS,
        lambda runner, topic: announce_idle_teams(runner, topic, notices_path),
    )
    return read_published(spark, notices_path, IDLE_NOTICE_SCHEMA)


STREAM_IDLE_TEAMS_SQL = f"""
SELECT team, session_start AS active_from, session_end AS idle_at, events, total_score
FROM {sql.sessionize(sql.PLAYS, "team", "received_at", 20)}
"""


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's messages with their event times, deduplicating redeliveries."""
    table = scratch_table(spark, "message_archive")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: archive_messages(runner, topic, table),
    )
    return read_table(spark, table).drop("epoch_hour")


STREAM_ARCHIVE_MESSAGES_SQL = f"""
SELECT DISTINCT message_id, {sql.to_utc("published_at")} AS published_at, {sql.MESSAGE_TIME} AS event_time, payload
FROM game_messages
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, parse errors, invalid timestamp attributes and delayed messages per ten-minute window."""
    table = scratch_table(spark, "feed_health")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: monitor_feed(runner, topic, table),
    )
    return read_table(spark, table)


STREAM_FEED_HEALTH_SQL = f"""
SELECT {sql.time_bucket(sql.to_utc("published_at"), 10)} AS window_start, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, count(*) FILTER (NOT parses) AS parse_errors,
       count(*) FILTER (timestamp_ms IS NULL) AS missing_times,
       count(*) FILTER (parses AND millis <> timestamp_ms) AS mismatched_times,
       count(*) FILTER (epoch_us(published_at) >= (timestamp_ms::HUGEINT + 300000) * 1000) AS delayed
FROM {sql.parsed("game_messages", "payload")} GROUP BY ALL
"""


def stream_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each member's latest readings. Corrections apply, but late records never overwrite newer ones."""
    path = scratch_path(spark, "member_status")
    replay(
        spark,
        data_dir,
        FITNESS_DAYS,
        lambda runner, topic: keep_member_status(runner, topic, path),
    )
    return member_status_table(spark, path).read()


STREAM_MEMBER_STATUS_SQL = f"""
SELECT member_id, record_id, record_date, weight, hours_sleep, calories_consumed, exercise_calories_burned,
       count(*) OVER (PARTITION BY member_id) AS records_seen
FROM {sql.RECORDS}
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY record_date DESC, record_id DESC) = 1
"""


def stream_sleep_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for each incoming daily record with less sleep than the lookup table's minimum."""
    alerts_path = scratch_path(spark, "sleep_alerts")
    lookup_path = SLEEP_NEED_LINES.path(data_dir)
    replay(
        spark,
        data_dir,
        FITNESS_DAYS,
        lambda runner, topic: alert_on_short_sleep(
            runner, topic, lookup_path, alerts_path
        ),
    )
    return read_published(spark, alerts_path, SLEEP_ALERT_SCHEMA)


STREAM_SLEEP_ALERTS_SQL = f"""
SELECT record_id, member_id, record_date, age_group, min_sleep_hours_per_day - hours_sleep AS hours_short
FROM {sql.join_first_band(sql.RECORDS, sql.SLEEP_BANDS)} WHERE hours_sleep < min_sleep_hours_per_day
"""
