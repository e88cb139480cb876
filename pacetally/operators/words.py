"""Word counts and line statistics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    when,
    xxhash64,
)

from pacetally.functions.text import is_blank, is_full_match, utf16_length, words
from pacetally.functions.times import (
    MINUTE,
    to_epoch_millis,
    add_duration,
    window_start,
)
from pacetally.operators.ranking import top_n_per_group
from pacetally.operators.skew import (
    EXPANSION_STEP,
    deduplicate_with_counts,
    join_salted,
    replicate_rows,
    with_salt,
    salt_bitmask,
)

WORD_WINDOW = 10 * MINUTE
# Default regex for the filtered word count.
WATCHED_WORDS = "Flourish|stomach"


def extract_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Tokenize ``text_col`` and explode it into one row per ``word``, dropping the original column."""
    return (
        lines.withColumn("word", explode(words(text_col)))
        .where(col("word").isNotNull())
        .drop(text_col)
    )


def count_words(lines: DataFrame, *keys: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the ``line`` column, grouped by ``keys``."""
    return (
        extract_words(lines).groupBy(*keys, "word").agg(count("*").alias("occurrences"))
    )


def filter_words(word_counts: DataFrame, pattern: str = WATCHED_WORDS) -> DataFrame:
    """Return the rows whose ``word`` fully matches the Java regular expression ``pattern``."""
    return word_counts.where(is_full_match(col("word"), pattern))


def match_counters(pattern: str = WATCHED_WORDS) -> list[Column]:
    """Return aggregate expressions counting the word-count rows that ``filter_words`` keeps and drops."""
    is_match = is_full_match(col("word"), pattern)
    return [
        count_if(is_match).alias("matched_words"),
        count_if(~is_match).alias("unmatched_words"),
    ]


def line_statistics() -> list[Column]:
    """Return aggregate expressions over ``line``: line count, blank line count and lengths in UTF-16 code units."""
    length = utf16_length(col("line"))
    return [
        count("*").alias("line_count"),
        count_if(is_blank(col("line"))).alias("blank_lines"),
        coalesce(F.sum(length), lit(0)).alias("total_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    ]


def random_time(
    start: datetime, stop: datetime, *key_cols: str, seed: int = 0
) -> Column:
    """Generate a pseudorandom timestamp with millisecond precision, uniformly distributed in ``[start, stop)``.

    The value comes from a hash of ``key_cols`` rather than a random number generator, so it is deterministic across
    retries and independent of partitioning.
    """
    start_ms = to_epoch_millis(start)
    span_ms = to_epoch_millis(stop) - to_epoch_millis(start)
    if span_ms <= 0:
        raise ValueError(f"the time range from {start} to {stop} is empty")
    return timestamp_millis(
        pmod(xxhash64(lit(seed), *key_cols), lit(span_ms)) + start_ms
    ).alias("event_time")


def count_words_at_random_times(
    lines: DataFrame,
    start: datetime,
    stop: datetime,
    window_size: timedelta = WORD_WINDOW,
    seed: int = 0,
) -> DataFrame:
    """Assign each line a pseudorandom timestamp and count words per window.

    Lines in text files have no ID, so each is keyed by its text and its index among duplicates. This makes the result
    independent of how the lines are ordered or split across files.
    """
    distinct_lines = deduplicate_with_counts(lines.select("line"))
    is_hot_key = col("copies") > EXPANSION_STEP
    non_hot_lines = distinct_lines.where(~is_hot_key).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    indexed_lines = non_hot_lines.union(
        replicate_rows(distinct_lines.where(is_hot_key), col("copies"), "copy")
    )
    event_time = random_time(start, stop, "line", "copy", seed=seed)
    return count_words(
        indexed_lines.select(window_start(event_time, window_size), "line"),
        "window_start",
    )


def top_words(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent words per ``file_name``, with their counts across all files in ``all_occurrences``."""
    file_counts = with_salt(count_words(lines, "file_name"), "file_name")
    global_counts = file_counts.groupBy("word").agg(
        F.sum("occurrences").alias("all_occurrences"), salt_bitmask()
    )
    ranked = top_n_per_group(
        file_counts, ["file_name"], [desc("occurrences"), "word"], top_n
    )
    return join_salted(ranked, global_counts, ["word"]).select(
        "file_name", "place", "word", "occurrences", "all_occurrences"
    )


def rising_words(
    lines: DataFrame, window_size: timedelta = WORD_WINDOW, top_n: int = 10
) -> DataFrame:
    """For each ``received_at`` window, return the words whose count rose most from the immediately preceding window."""
    word_counts = count_words(
        lines.select(window_start("received_at", window_size), "line"), "window_start"
    )
    by_word = Window.partitionBy("word").orderBy("window_start")
    is_consecutive = lag("window_start").over(by_word) == add_duration(
        "window_start", -window_size
    )
    count_deltas = word_counts.withColumn(
        "previous_occurrences",
        when(is_consecutive, lag("occurrences").over(by_word)).otherwise(0),
    ).withColumn("rise", col("occurrences") - col("previous_occurrences"))
    ranked = top_n_per_group(
        count_deltas.where(col("rise") > 0),
        ["window_start"],
        [desc("rise"), "word"],
        top_n,
    )
    return ranked.select(
        "window_start", "place", "word", "occurrences", "previous_occurrences"
    )
