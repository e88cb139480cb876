"""Queries that parse game log files into typed events and aggregate their scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, split

from pacetally.functions import text
from pacetally.functions.times import HOUR, display_time, parse_bound, window_start
from pacetally.jobs.scores import (
    DEFAULT_START_TIME,
    DEFAULT_STOP_TIME,
    append_events,
    write_team_scores,
    write_user_scores,
)
from pacetally.operators.game_log import (
    parse_errors,
    parse_events,
    with_event,
    with_event_time,
    filter_by_time_range,
)
from pacetally.operators.scores import event_score_aggregates
from pacetally.operators.spam import find_spammers
from pacetally.operators.words import WATCHED_WORDS, count_words, match_counters
from pacetally.plans import sql
from pacetally.sources.archive import restore_lines
from pacetally.sources.dataset import GAME_LOG_LINES, TEXT_LINES, read_complete_events
from pacetally.sources.scratch import scratch_folder, scratch_path, scratch_table
from pacetally.sources.text_files import read_lines, read_per_window
from pacetally.sources.warehouse import read_table

# The local day on which daylight saving time ended, so it is 25 hours long.
REPORT_DAY = (parse_bound("2025-11-02-00-00"), parse_bound("2025-11-03-00-00"))


def _logged_between_sql(start: str, stop: str) -> str:
    start_ms, stop_ms = (
        f"epoch_ms(timezone('America/Los_Angeles', TIMESTAMP '{day}'))"
        for day in (start, stop)
    )
    return (
        f"(FROM {sql.LOGGED_EVENTS} WHERE millis > {start_ms} AND millis < {stop_ms})"
    )


_IN_REPORT_DAY = _logged_between_sql("2025-11-02", "2025-11-03")
_BY_HOUR = f"""(
    SELECT *, date_trunc('hour', epoch_ms(millis)) AS window_start
    FROM {_logged_between_sql("1970-01-01", "2100-01-01")})"""


def _read_logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(GAME_LOG_LINES.read(spark, data_dir), "line_id")


def _extract_field_value(position: int) -> Column:
    """Extract the value at ``position`` from a ``name: value, name: value`` output line.

    Splitting on commas is safe because names parsed from the logs never contain one.
    """
    return split(split("line", ",")[position], ": ", 2)[1]


def user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's score from the log files, write the totals as text, and return the written rows."""
    output_path = scratch_path(spark, "user_scores")
    with scratch_folder(spark, "logs") as staging_dir:
        input_glob = restore_lines(GAME_LOG_LINES.read(spark, data_dir), staging_dir)
        write_user_scores(
            spark, input_glob, output_path, error_log=f"{output_path}_errors"
        )
    return read_lines(spark, output_path).select(
        _extract_field_value(0).alias("user_name"),
        _extract_field_value(1).cast("bigint").alias("total_score"),
        "line",
    )


USER_SCORE_SQL = f"""
SELECT user_name, sum(score)::BIGINT AS total_score, 'user: ' || user_name || ', total_score: ' || sum(score) AS line
FROM {sql.LOGGED_EVENTS} GROUP BY user_name
"""


def hourly_team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hourly team scores from the log files, write text files for each hour, and return the written rows."""
    output_path = scratch_path(spark, "team_scores")
    with scratch_folder(spark, "logs") as staging_dir:
        input_glob = restore_lines(GAME_LOG_LINES.read(spark, data_dir), staging_dir)
        write_team_scores(
            spark, input_glob, output_path, error_log=f"{output_path}_errors"
        )
    return read_per_window(spark, output_path).select(
        "window_start",
        _extract_field_value(0).alias("team"),
        _extract_field_value(1).cast("bigint").alias("total_score"),
        "line",
    )


HOURLY_TEAM_SCORE_SQL = f"""
SELECT *, 'team: ' || team || ', total_score: ' || total_score || ', window_start: ' || {sql.format_local_time("window_start")}
          AS line
FROM (SELECT window_start, team, sum(score)::BIGINT AS total_score FROM {_BY_HOUR} GROUP BY ALL)
"""


def parse_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged events to a typed table, quarantining the lines that fail to parse."""
    table = scratch_table(spark, "game_log")
    append_events(GAME_LOG_LINES.read(spark, data_dir).select("line_id", "line"), table)
    return read_table(spark, table)


PARSE_GAME_EVENTS_SQL = f"SELECT line_id, user_name, team, score, millis AS timestamp_ms FROM {sql.LOGGED_EVENTS}"


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged events within ``REPORT_DAY``, regardless of which daily log file contains them."""
    return filter_by_time_range(_read_logged_events(spark, data_dir), *REPORT_DAY)


FILTER_TIME_RANGE_SQL = f"SELECT line_id, user_name, team, score, millis AS timestamp_ms FROM {_IN_REPORT_DAY}"


def team_scores_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's event count and total score for ``REPORT_DAY``, excluding events from adjacent days."""
    return (
        filter_time_range(spark, data_dir)
        .groupBy("team")
        .agg(*event_score_aggregates())
    )


TEAM_SCORES_IN_RANGE_SQL = f"""
SELECT team, count(*) AS events, sum(score)::BIGINT AS total_score FROM {_IN_REPORT_DAY} GROUP BY team
"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged events from 1970 to 2100, converting epoch milliseconds to an ``event_time`` timestamp."""
    return with_event_time(
        filter_by_time_range(
            _read_logged_events(spark, data_dir), DEFAULT_START_TIME, DEFAULT_STOP_TIME
        )
    ).drop("timestamp_ms")


ASSIGN_EVENT_TIME_SQL = f"SELECT line_id, user_name, team, score, epoch_ms(millis) AS event_time FROM {_BY_HOUR}"


def format_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logged events by hour and add the local-time label used in reports."""
    hourly_totals = (
        assign_event_time(spark, data_dir)
        .groupBy(window_start("event_time", HOUR))
        .agg(*event_score_aggregates())
    )
    return hourly_totals.withColumn("label", display_time("window_start"))


FORMAT_WINDOW_START_SQL = f"""
SELECT window_start, count(*) AS events, sum(score)::BIGINT AS total_score, {sql.format_local_time("window_start")} AS label
FROM {_BY_HOUR} GROUP BY window_start
"""


def format_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each team's logged event count and total score as a line of ``name: value`` pairs."""
    team_totals = (
        _read_logged_events(spark, data_dir)
        .groupBy("team")
        .agg(*event_score_aggregates())
    )
    return team_totals.select(
        "team",
        text.format_fields({name: col(name) for name in team_totals.columns}).alias(
            "line"
        ),
    )


FORMAT_FIELDS_SQL = f"""
SELECT team, 'team: ' || team || ', events: ' || count(*) || ', total_score: ' || sum(score) AS line
FROM {sql.LOGGED_EVENTS} GROUP BY team
"""


def job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact job health counters: parse errors, matched and unmatched words, and spammers."""
    error_counts, match_counts, spammer_counts = (
        totals.unpivot([], totals.columns, "counter", "total")
        for totals in (
            with_event(GAME_LOG_LINES.read(spark, data_dir)).agg(parse_errors()),
            count_words(TEXT_LINES.read(spark, data_dir)).agg(*match_counters()),
            find_spammers(read_complete_events(spark, data_dir)).agg(
                count("*").alias("spammer_users")
            ),
        )
    )
    return error_counts.union(match_counts).union(spammer_counts)


JOB_COUNTERS_SQL = f"""
WITH vocabulary AS (
    SELECT DISTINCT word, regexp_full_match(word, '{WATCHED_WORDS}') AS watched FROM {sql.explode_words("text_lines")})
SELECT 'parse_errors' AS counter, count(*) AS total FROM {sql.parsed("game_log_lines", "line")} WHERE NOT parses
UNION ALL SELECT 'matched_words', count(*) FROM vocabulary WHERE watched
UNION ALL SELECT 'unmatched_words', count(*) FROM vocabulary WHERE NOT watched
UNION ALL SELECT 'spammer_users', count(*) FROM {sql.hourly_spammers(sql.PLAYS)}
"""
