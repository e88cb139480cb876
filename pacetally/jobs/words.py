"""Word counts over text files."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pacetally.functions.text import format_count
from pacetally.functions.times import HOUR
from pacetally.jobs.counters import Counters
from pacetally.operators.words import (
    WATCHED_WORDS,
    WORD_WINDOW,
    count_words,
    count_words_at_random_times,
    filter_words,
    line_statistics,
    match_counters,
)
from pacetally.sources.filesystem import StoragePath
from pacetally.sources.text_files import (
    small_file_settings,
    read_lines,
    write_lines,
    write_per_window,
)


def with_count_lines(counts: DataFrame) -> DataFrame:
    """Add a ``line`` column with each word count formatted for output."""
    return counts.withColumn("line", format_count("word", "occurrences"))


def write_word_counts(
    spark: SparkSession, pattern: str, output: str, shards: int | None = None
) -> dict[str, int]:
    """Count the words in text files and write 'word: count' lines. Returns blank-line and line-length statistics."""
    with small_file_settings(spark), Counters(spark) as counters:
        lines = counters.watch(
            read_lines(spark, pattern).select("line"), *line_statistics()
        )
        write_lines(with_count_lines(count_words(lines)), output, shards)
    return counters.totals


def write_filtered_word_counts(
    spark: SparkSession, pattern: str, output: str, word_filter: str = WATCHED_WORDS
) -> dict[str, int]:
    """Write counts for words that match a regex. Returns the number of distinct matched and unmatched words."""
    with small_file_settings(spark), Counters(spark) as counters:
        counts = counters.watch(
            count_words(read_lines(spark, pattern)), *match_counters(word_filter)
        )
        write_lines(with_count_lines(filter_words(counts, word_filter)), output)
    return counters.totals


def write_windowed_word_counts(
    spark: SparkSession,
    pattern: str,
    output: str,
    window: timedelta = WORD_WINDOW,
    start: datetime | None = None,
    stop: datetime | None = None,
    shards: int | None = None,
) -> None:
    """Assign random timestamps to input lines and write a directory of 'word: count' lines for each window.

    Timestamps fall between ``start`` and ``stop``, which defaults to one hour after ``start``. A rerun with the same
    bounds generates the same timestamps and overwrites the same directories. ``start`` defaults to the value saved in
    ``output`` by the first run, or to the current time if this is the first run.
    """
    first_run_path = StoragePath(spark, output) / "_first_run.json"
    if not first_run_path.exists():
        first_run_path.create(
            json.dumps({"start": (start or datetime.now(UTC)).isoformat()})
        )
    start = start or datetime.fromisoformat(
        json.loads(first_run_path.read_text())["start"]
    )
    stop = stop or start.astimezone(UTC) + HOUR
    counts = count_words_at_random_times(
        read_lines(spark, pattern), start, stop, window
    )
    with small_file_settings(spark):
        write_per_window(with_count_lines(counts), output, window, shards)
