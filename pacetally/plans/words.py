"""Word count and text statistics queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from pacetally.functions.times import HOUR
from pacetally.jobs.words import (
    with_count_lines,
    write_filtered_word_counts,
    write_windowed_word_counts,
    write_word_counts,
)
from pacetally.operators import words
from pacetally.plans import sql
from pacetally.sources.archive import restore_lines
from pacetally.sources.dataset import DOCUMENTS, TEXT_LINES
from pacetally.sources.scratch import scratch_folder, scratch_path
from pacetally.sources.text_files import read_lines, read_per_window
from pacetally.streaming.replay import replay
from pacetally.streaming.text import count_words_per_window

RANDOM_TIMES_START = datetime(2025, 11, 1, 23, 30, tzinfo=UTC)
CAPITALISED = r"\p{Lu}\p{Ll}+"

_WORDS = sql.explode_words("text_lines")
_COUNTS = f"(SELECT word, count(*) AS occurrences FROM {_WORDS} GROUP BY word)"


def _read_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Parse ``word: count`` output lines into ``word`` and ``occurrences`` columns."""
    word, count = (split("line", ": ")[index] for index in (0, 1))
    return lines.select(
        *keys, word.alias("word"), count.cast("bigint").alias("occurrences"), "line"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in the text files, write the counts as text and read them back."""
    output_path = scratch_path(spark, "word_counts")
    with scratch_folder(spark, "texts") as input_dir:
        write_word_counts(
            spark,
            restore_lines(TEXT_LINES.read(spark, data_dir), input_dir),
            output_path,
        )
    return _read_counts(read_lines(spark, output_path))


WORD_COUNT_SQL = (
    f"SELECT word, occurrences, word || ': ' || occurrences AS line FROM {_COUNTS}"
)


def filtered_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the text files, filter to ``WATCHED_WORDS`` and log how many distinct words matched."""
    output_path = scratch_path(spark, "word_counts")
    with scratch_folder(spark, "texts") as input_dir:
        write_filtered_word_counts(
            spark,
            restore_lines(TEXT_LINES.read(spark, data_dir), input_dir),
            output_path,
        )
    return _read_counts(read_lines(spark, output_path)).drop("line")


FILTERED_WORD_COUNT_SQL = (
    f"SELECT * FROM {_COUNTS} WHERE regexp_full_match(word, '{words.WATCHED_WORDS}')"
)


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lines random timestamps within one hour, write word counts per ten-minute window and read them back."""
    output_path = scratch_path(spark, "word_counts")
    with scratch_folder(spark, "texts") as input_dir:
        pattern = restore_lines(TEXT_LINES.read(spark, data_dir), input_dir)
        write_windowed_word_counts(
            spark, pattern, output_path, start=RANDOM_TIMES_START
        )
    return _read_counts(read_per_window(spark, output_path), "window_start")


def stream_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the line stream per ten-minute arrival window, writing each window once it closes."""
    output_path = scratch_path(spark, "word_counts")
    replay(
        spark,
        data_dir,
        TEXT_LINES,
        lambda runner, topic: count_words_per_window(runner, topic, output_path),
    )
    return _read_counts(read_per_window(spark, output_path), "window_start").drop(
        "line"
    )


STREAM_WINDOWED_WORD_COUNT_SQL = f"""
SELECT {sql.time_bucket(sql.to_utc("received_at"), 10)} AS window_start, word, count(*) AS occurrences
FROM {_WORDS} GROUP BY ALL
"""


def assign_random_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a uniformly random timestamp within one hour, deterministic across runs."""
    timestamp = words.random_time(
        RANDOM_TIMES_START, RANDOM_TIMES_START + HOUR, "line_id"
    )
    return TEXT_LINES.read(spark, data_dir).select("line_id", "line", timestamp)


def line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, the blank line count, and the total, minimum and maximum line length."""
    return TEXT_LINES.read(spark, data_dir).agg(*words.line_statistics())


LINE_METRICS_SQL = r"""
SELECT count(*) AS line_count, count(*) FILTER (regexp_full_match(line, '[\x00-\x20]*')) AS blank_lines,
       coalesce(sum(units), 0)::BIGINT AS total_length, min(units) AS min_length, max(units) AS max_length
FROM (SELECT line, length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]')) AS units FROM text_lines)
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file, with their total counts across all files."""
    return words.top_words(TEXT_LINES.read_spread(spark, data_dir))


TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY occurrences DESC, word) AS place,
       word, occurrences, sum(occurrences) OVER (PARTITION BY word)::BIGINT AS all_occurrences
FROM (SELECT file_name, word, count(*) AS occurrences FROM {_WORDS} GROUP BY ALL)
QUALIFY place <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ten-minute window, return the ten words whose count increased most over the previous window."""
    return words.rising_words(TEXT_LINES.read_spread(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH counts AS ({STREAM_WINDOWED_WORD_COUNT_SQL}),
compared AS (
    SELECT counts.*, coalesce(earlier.occurrences, 0) AS previous_occurrences
    FROM counts LEFT JOIN counts AS earlier
        ON earlier.word = counts.word AND earlier.window_start = counts.window_start - INTERVAL 10 MINUTE)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY occurrences - previous_occurrences DESC, word) AS place,
       word, occurrences, previous_occurrences
FROM compared WHERE occurrences > previous_occurrences
QUALIFY place <= 10
"""


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with the id of its source line."""
    return words.extract_words(
        TEXT_LINES.read(spark, data_dir).select("line_id", "line")
    )


EXTRACT_WORDS_SQL = f"SELECT line_id, word FROM {_WORDS}"


def filter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of capitalised words in any Unicode script."""
    return words.filter_words(
        words.count_words(TEXT_LINES.read_spread(spark, data_dir)), CAPITALISED
    )


FILTER_WORDS_SQL = (
    f"SELECT * FROM {_COUNTS} WHERE regexp_full_match(word, '{CAPITALISED}')"
)


def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact word counts per language in the document corpus, with formatted ``word: count`` lines."""
    documents = DOCUMENTS.read_spread(spark, data_dir).select(
        "lang", col("text").alias("line")
    )
    return with_count_lines(words.count_words(documents, "lang"))


FORMAT_COUNTS_SQL = f"""
SELECT lang, word, count(*) AS occurrences, word || ': ' || count(*) AS line
FROM {sql.explode_words("documents", "text")} GROUP BY lang, word
"""
