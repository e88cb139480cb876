"""Streaming jobs that process lines of text."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pacetally.functions.text import format_count
from pacetally.functions.times import to_interval_string
from pacetally.operators.words import WORD_WINDOW, count_words
from pacetally.sources.dataset import TEXT_LINES
from pacetally.sources.messages import to_messages
from pacetally.sources.text_files import shard_by_window
from pacetally.streaming.feeds import topic_feed
from pacetally.streaming.runner import Sink, StreamRunner, Topic

LINE_MESSAGE_SCHEMA = "source_file string, line string"


def land_lines(runner: StreamRunner, pattern: str, table: str) -> None:
    """Watch for text files and append each raw line and its source file path to a table."""
    runner.append("lines", runner.watch(pattern), table)


def publish_lines(runner: StreamRunner, pattern: str, output_topic: Sink) -> None:
    """Watch for text files and publish each raw line and its source file path as a message."""
    runner.publish(
        "lines", to_messages(runner.watch(pattern), LINE_MESSAGE_SCHEMA), output_topic
    )


def count_words_per_window(
    runner: StreamRunner,
    topic: Topic,
    output: str,
    window: timedelta = WORD_WINDOW,
    shards: int | None = None,
) -> None:
    """Read a topic of lines and write a directory of 'word: count' text files for each closed window."""
    lines_df = topic_feed(runner, topic, TEXT_LINES).watermarked("received_at")
    counts_df = count_words(
        lines_df.select(F.window("received_at", to_interval_string(window)), "line"),
        "window",
    )
    formatted_df = counts_df.select(
        col("window.start").alias("window_start"),
        format_count("word", "occurrences").alias("line"),
    )
    runner.publish(
        "counts",
        shard_by_window(formatted_df, window, shards),
        output,
        partition_by=["window"],
    )
