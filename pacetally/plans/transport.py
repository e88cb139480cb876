"""Queries that move data between files, topics and tables. Each returns the data read back from its sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count

from pacetally.functions.times import display_time, window_start
from pacetally.operators.csv_rows import FITNESS
from pacetally.operators.game_log import parse_events
from pacetally.operators.members import get_latest_daily_records
from pacetally.operators.scores import windowed_scores
from pacetally.operators.words import WORD_WINDOW
from pacetally.plans import sql
from pacetally.sources import text_files
from pacetally.sources.archive import restore_bodies, restored_id
from pacetally.sources.dataset import (
    FITNESS_DAYS,
    FITNESS_FILES,
    GAME_LOG_LINES,
    GAME_MESSAGES,
    TEXT_LINES,
    read_complete_events,
)
from pacetally.sources.messages import read_published
from pacetally.sources.scratch import scratch_folder, scratch_path, scratch_table
from pacetally.sources.warehouse import (
    append_table,
    overwrite_table,
    read_table,
    project_fields,
)
from pacetally.streaming.messages import decode_messages
from pacetally.streaming.replay import replay, replay_uploads
from pacetally.streaming.text import LINE_MESSAGE_SCHEMA, land_lines, publish_lines


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived uploads as files and read their lines, accepting any line ending."""
    pattern = restore_bodies(
        FITNESS_FILES.read(spark, data_dir), "file_id", scratch_folder(spark, "uploads")
    )
    return text_files.read_lines(spark, pattern).select(
        restored_id().alias("file_id"), "line"
    )


READ_LINES_SQL = f"SELECT file_id, line FROM {sql.UPLOAD_LINES}"


def watch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload's lines into a table as the file arrives. Return the line count per file."""
    table = scratch_table(spark, "landed_lines")
    replay_uploads(
        spark, data_dir, lambda runner, pattern: land_lines(runner, pattern, table)
    )
    return (
        read_table(spark, table)
        .groupBy(restored_id().alias("file_id"))
        .agg(count("*").alias("lines"))
    )


WATCH_FILES_SQL = (
    f"SELECT file_id, count(*) AS lines FROM {sql.UPLOAD_LINES} GROUP BY file_id"
)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw line of each upload as a message on a topic."""
    topic = scratch_path(spark, "raw_lines")
    replay_uploads(
        spark, data_dir, lambda runner, pattern: publish_lines(runner, pattern, topic)
    )
    return read_published(spark, topic, LINE_MESSAGE_SCHEMA).select(
        restored_id().alias("file_id"), "line"
    )


PUBLISH_MESSAGES_SQL = READ_LINES_SQL


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message topic into a table of typed events, using each message's timestamp attribute as event time."""
    table = scratch_table(spark, "live_events")
    replay(
        spark,
        data_dir,
        GAME_MESSAGES,
        lambda runner, topic: decode_messages(runner, topic, table),
    )
    return read_table(spark, table)


READ_MESSAGES_SQL = f"SELECT * EXCLUDE (window_start) FROM {sql.LIVE_EVENTS}"


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid game log lines as sharded text, with fields trimmed and numbers normalized."""
    output_path = scratch_path(spark, "clean_log")
    events = parse_events(GAME_LOG_LINES.read(spark, data_dir))
    text_files.write_lines(
        events.select(concat_ws(",", *events.columns).alias("line")), output_path
    )
    return text_files.read_lines(spark, output_path).select("line")


WRITE_LINES_SQL = f"SELECT concat_ws(',', user_name, team, score, millis) AS line FROM {sql.LOGGED_EVENTS}"


def write_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each text line, prefixed with its id and a tab, to one directory per ten-minute arrival window."""
    output_path = scratch_path(spark, "lines_by_window")
    lines = TEXT_LINES.read(spark, data_dir).select(
        window_start("received_at", WORD_WINDOW),
        concat_ws("\t", "line_id", "line").alias("line"),
    )
    text_files.write_per_window(lines, output_path, WORD_WINDOW)
    return text_files.read_per_window(spark, output_path)


WRITE_PER_WINDOW_SQL = f"""
SELECT {sql.time_bucket(sql.to_utc("received_at"), 10)} AS window_start, line_id || chr(9) || line AS line FROM text_lines
"""


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of current daily records, dropping superseded and duplicate records."""
    table = scratch_table(spark, "current_days")
    overwrite_table(
        get_latest_daily_records(FITNESS_DAYS.read(spark, data_dir)).select(
            *FITNESS.columns
        ),
        table,
    )
    return read_table(spark, table)


TABLE_OVERWRITE_SQL = f"SELECT {', '.join(FITNESS.columns)} FROM {sql.MEMBER_DAYS}"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all hourly team totals and append them to a report table with local-time window labels."""
    table = scratch_table(spark, "team_recount")
    fields = {
        "team": ("string", col("team")),
        "total_score": ("bigint", col("total_score")),
        "window_start": ("string", display_time("window_start")),
        "window_start_utc": ("timestamp", col("window_start")),
    }
    append_table(
        project_fields(
            windowed_scores(read_complete_events(spark, data_dir), "team"), fields
        ),
        table,
    )
    return read_table(spark, table)


TABLE_APPEND_SQL = f"""
SELECT team, total_score, {sql.format_local_time("window_start_utc")} AS window_start, window_start_utc
FROM (SELECT team, window_start AS window_start_utc, sum(score)::BIGINT AS total_score FROM {sql.PLAYS} GROUP BY ALL)
"""
