"""Compute user and team scores from game log files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5

from pacetally.functions.text import format_fields
from pacetally.functions.times import HOUR, display_time, parse_bound
from pacetally.jobs.counters import Counters
from pacetally.operators.game_log import (
    parse_errors,
    select_valid_events,
    with_event,
    with_event_time,
    filter_by_time_range,
)
from pacetally.operators.scores import total_scores, windowed_scores
from pacetally.sources.text_files import (
    small_file_settings,
    read_lines,
    write_lines,
    write_per_window,
)
from pacetally.sources.warehouse import append_table

# Default (widest) time range for team scores, in the game's time zone.
DEFAULT_START_TIME = parse_bound("1970-01-01-00-00")
DEFAULT_STOP_TIME = parse_bound("2100-01-01-00-00")
SHARDS_PER_WINDOW = 3


def write_user_scores(
    spark: SparkSession, pattern: str, output: str, error_log: str | None = None
) -> dict[str, int]:
    """Sum each user's score over game log files and write the totals as text.

    Returns the number of lines that failed to parse. They are logged under the ``error_log`` directory, if given.
    """
    line = format_fields({"user": col("user_name"), "total_score": col("total_score")})
    with small_file_settings(spark), Counters(spark) as counters:
        totals = total_scores(_read_events(spark, pattern, counters), "user_name")
        write_lines(totals.withColumn("line", line), output)
    _log_failures(spark, pattern, output, counters, error_log)
    return counters.totals


def write_team_scores(
    spark: SparkSession,
    pattern: str,
    output: str,
    window: timedelta = HOUR,
    start: datetime = DEFAULT_START_TIME,
    stop: datetime = DEFAULT_STOP_TIME,
    shards: int | None = SHARDS_PER_WINDOW,
    error_log: str | None = None,
) -> dict[str, int]:
    """Sum team scores per window over game log files and write a directory of text files for each window.

    Daily logs can contain late events from other days; only events strictly between ``start`` and ``stop`` count.
    Returns the number of lines that failed to parse. They are logged under the ``error_log`` directory, if given.
    """
    line = format_fields(
        {
            "team": col("team"),
            "total_score": col("total_score"),
            "window_start": display_time("window_start"),
        }
    )
    with small_file_settings(spark), Counters(spark) as counters:
        events = with_event_time(
            filter_by_time_range(_read_events(spark, pattern, counters), start, stop)
        )
        write_per_window(
            windowed_scores(events, "team", size=window).withColumn("line", line),
            output,
            window,
            shards,
        )
    _log_failures(spark, pattern, output, counters, error_log)
    return counters.totals


def load_game_log(spark: SparkSession, pattern: str, table: str) -> dict[str, int]:
    """Append events from game log files to a table, and lines that fail to parse to <table>_rejects."""
    return append_events(read_lines(spark, pattern), table)


def append_events(lines: DataFrame, table: str) -> dict[str, int]:
    """Like ``load_game_log``, for a DataFrame with a ``line`` column. Other columns are stored as source metadata."""
    metadata_cols = [name for name in lines.columns if name != "line"]
    parsed = with_event(lines)
    with Counters(lines.sparkSession) as counters:
        append_table(
            select_valid_events(counters.watch(parsed, parse_errors()), *metadata_cols),
            table,
        )
    append_table(_get_parse_failures(parsed), f"{table}_rejects")
    return counters.totals


def _get_parse_failures(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("event").isNull()).drop("event").hint("rebalance")


def _read_events(spark: SparkSession, pattern: str, counters: Counters) -> DataFrame:
    return select_valid_events(
        counters.watch(
            with_event(read_lines(spark, pattern)).select("event"), parse_errors()
        )
    )


def _log_failures(
    spark: SparkSession,
    pattern: str,
    output: str,
    counters: Counters,
    error_log: str | None,
) -> None:
    """Write any malformed lines to the error log, partitioned by run so that a retry overwrites its own partition."""
    if error_log is None or not counters.totals["parse_errors"]:
        return
    failures = _get_parse_failures(with_event(read_lines(spark, pattern))).withColumn(
        "run", md5(lit(f"{pattern}\n{output}"))
    )
    with small_file_settings(spark):
        failures.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("run").json(error_log)
