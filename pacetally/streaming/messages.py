"""Streaming jobs that decode, archive and monitor the game message topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
)

from pacetally.functions.numbers import floor_divide, sum_if
from pacetally.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    to_interval_string,
    to_micros,
)
from pacetally.operators.game_log import with_event, with_event_time
from pacetally.session import configured
from pacetally.sources.dataset import GAME_MESSAGES
from pacetally.sources.warehouse import append_table, ensure_table, read_table
from pacetally.streaming.feeds import read_decoded_messages, topic_feed
from pacetally.streaming.runner import Batch, StreamRunner, Topic

FAULT_COUNTERS = ["parse_errors", "missing_times", "mismatched_times", "delayed"]


def decode_messages(runner: StreamRunner, topic: Topic, table: str) -> None:
    """Append parseable messages to a table of typed game events, using their timestamp attribute as event time."""
    runner.append(
        "events",
        read_decoded_messages(runner, topic).where(col("score").isNotNull()),
        table,
    )


def archive_messages(runner: StreamRunner, topic: Topic, table: str) -> None:
    """Archive each message exactly once with its event time, regardless of duplicate or late delivery.

    Batches are deduplicated against the archive itself, so there is no state to expire and retries are idempotent.
    Duplicates share the same ``published_at``, so a batch is only checked against the hourly partitions it covers.
    """
    published_micros = unix_micros("published_at")
    epoch_hour = floor_divide(published_micros, to_micros(HOUR)).alias("epoch_hour")
    messages_df = with_event_time(topic_feed(runner, topic, GAME_MESSAGES).rows).select(
        "message_id", "published_at", "event_time", "payload", epoch_hour
    )
    ensure_table(runner.spark, table, messages_df.schema, ["epoch_hour"])
    # A previous run may have stopped after writing files but before registering their partition.
    runner.spark.catalog.recoverPartitions(table)

    def append_new_messages(batch: Batch) -> None:
        spark = batch.rows.sparkSession
        min_micros, max_micros = batch.rows.agg(
            F.min(published_micros), F.max(published_micros)
        ).first()
        archived_df = read_table(spark, table).where(
            col("epoch_hour").between(
                min_micros // to_micros(HOUR), max_micros // to_micros(HOUR)
            )
            & col("published_at").between(
                timestamp_micros(lit(min_micros)), timestamp_micros(lit(max_micros))
            )
        )
        new_messages_df = batch.rows.distinct().join(
            archived_df, "message_id", "left_anti"
        )
        # Unlike the default encoding, TIMESTAMP_MICROS has statistics that let deduplication skip older files.
        with configured(
            spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        ):
            append_table(new_messages_df.hint("rebalance", "epoch_hour"), table)

    runner.for_each_batch("archive", messages_df, append_new_messages)


def monitor_feed(
    runner: StreamRunner,
    topic: Topic,
    table: str,
    window: timedelta = 10 * MINUTE,
    delayed_after: timedelta = 5 * MINUTE,
) -> None:
    """Append counts of deliveries, distinct messages and faults for each window of broker publish time.

    Streaming queries don't support distinct counts, so this aggregates first per message and then per window.
    """

    def with_fault_flags(messages_df: DataFrame) -> DataFrame:
        timestamp_attribute = col("timestamp_ms")
        return with_event(messages_df, "payload").select(
            "message_id",
            "published_at",
            col("event").isNull().alias("parse_errors"),
            timestamp_attribute.isNull().alias("missing_times"),
            (col("event.timestamp_ms") != timestamp_attribute).alias(
                "mismatched_times"
            ),
            (
                timestamp_attribute
                <= unix_millis("published_at") - delayed_after // MILLISECOND
            ).alias("delayed"),
        )

    deliveries_df = (
        topic_feed(runner, topic, GAME_MESSAGES)
        .transform(with_fault_flags)
        .watermarked("published_at")
    )
    delivery_counts_df = deliveries_df.groupBy(
        F.window("published_at", to_interval_string(window)),
        "message_id",
        *FAULT_COUNTERS,
    ).count()
    metrics_df = delivery_counts_df.groupBy("window").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("messages"),
        *(sum_if(col(fault), "count").alias(fault) for fault in FAULT_COUNTERS),
    )
    runner.append(
        "health",
        metrics_df.select(col("window.start").alias("window_start"), "*").drop(
            "window"
        ),
        table,
    )
