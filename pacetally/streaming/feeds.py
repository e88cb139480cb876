"""Streaming sources and the ingestion-time watermarks that close their windows.

Each topic has an ingestion time (``clock``) column: when the collector or broker received the row. Device clocks can
be years off, so watermarks follow ingestion time and never event time. A row with only an ingestion time is a
heartbeat; producers send one to let windows close while the topic is idle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, session_window, when

from pacetally.functions.times import (
    MICROSECOND,
    from_epoch_millis,
    to_interval_string,
    add_duration,
)
from pacetally.operators.game_log import with_event
from pacetally.operators.scores import event_score_aggregates
from pacetally.session import get_parallelism
from pacetally.sources.dataset import (
    GAME_EVENTS,
    GAME_MESSAGES,
    StoredTable,
    all_columns_not_null,
)
from pacetally.streaming.runner import StreamRunner, Topic, observe_counters


@dataclass(frozen=True)
class Feed:
    """A topic's stream of ``rows``, plus ``ticks``: a single-column stream of ingestion times, including heartbeats."""

    runner: StreamRunner
    rows: DataFrame
    ticks: DataFrame

    def where(self, condition: Column) -> "Feed":
        return replace(self, rows=self.rows.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        return replace(self, rows=func(self.rows))

    def with_heartbeats(self) -> DataFrame:
        """Union the rows with the runner's heartbeats, which set only ``received_at`` and advance ingestion time."""
        return self.rows.unionByName(
            self.runner.heartbeats.toDF("received_at"), allowMissingColumns=True
        )

    def watermarked(
        self, time_column: str, delay: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return the rows with a watermark on ``time_column`` that lags the topic's ingestion time by ``delay``."""
        ticks = self.ticks.union(self.runner.heartbeats).toDF(time_column)
        ticks = ticks.withWatermark(
            time_column, to_interval_string(delay + self.runner.clock_slack)
        )
        # Ticks are only needed to advance the watermark; this filter then drops all of them.
        return ticks.where(col(time_column).isNull()).unionByName(
            self.rows, allowMissingColumns=True
        )


def topic_feed(runner: StreamRunner, topic: Topic, table: StoredTable) -> Feed:
    """Read a topic with the schema of ``table``. Heartbeats are identified by a null ID in the first column."""
    df = runner.read_topic(topic, table)
    return Feed(
        runner, df.where(col(df.columns[0]).isNotNull()), df.select(table.clock)
    )


def raw_event_feed(runner: StreamRunner, topic: Topic) -> Feed:
    """Read all typed game events from a topic. Rows with any null, including heartbeats, get a null ``score``."""
    df = runner.read_topic(topic, GAME_EVENTS)
    events = df.withColumn("score", when(all_columns_not_null(df), col("score")))
    return Feed(runner, events, df.select("received_at"))


def read_decoded_messages(runner: StreamRunner, topic: Topic) -> DataFrame:
    """Read all text messages from a topic and decode them to the schema of ``raw_event_feed``.

    Event time comes from the message's ``timestamp_ms`` attribute, never the payload, and is null if out of range.
    ``score`` is null if the attribute is missing or parsing fails; parse failures are counted in ``parse_errors``.
    """
    parsed = with_event(runner.read_topic(topic, GAME_MESSAGES), "payload")
    is_parse_error = col("message_id").isNotNull() & col("event").isNull()
    return observe_counters(
        parsed, count_if(is_parse_error).alias("parse_errors")
    ).select(
        col("message_id").alias("event_id"),
        "event.user_name",
        "event.team",
        when(col("timestamp_ms").isNotNull(), col("event.score")).alias("score"),
        from_epoch_millis(col("timestamp_ms")).alias("event_time"),
        col("published_at").alias("received_at"),
    )


def raw_message_feed(runner: StreamRunner, topic: Topic, *columns: str) -> Feed:
    """Select ``received_at``, ``score`` and ``columns`` from ``read_decoded_messages`` for a multi-branch query.

    The topic is read and decoded once, into a shuffle exchange that all branches reuse.
    """
    decoded = read_decoded_messages(runner, topic).select(
        "received_at", "score", *columns
    )
    # Exchange reuse requires identical subplans. Observing every column blocks filter and projection pushdown.
    non_null_counts = (count(name).alias(name) for name in decoded.columns)
    events = decoded.repartition(get_parallelism(runner.spark)).observe(
        "decoded", *non_null_counts
    )
    return Feed(runner, events, events.select("received_at"))


def valid_event_feed(runner: StreamRunner, topic: Topic) -> Feed:
    """Return ``raw_event_feed`` filtered to rows with a non-null ``score``."""
    return raw_event_feed(runner, topic).where(col("score").isNotNull())


def valid_message_feed(runner: StreamRunner, topic: Topic, *columns: str) -> Feed:
    """Return ``raw_message_feed`` filtered to rows with a non-null ``score``."""
    return raw_message_feed(runner, topic, *columns).where(col("score").isNotNull())


def union_with_running_totals(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Union each batch's ``events`` with separate ``total_score`` rows for their keys, as one update-mode stream.

    Totals are partially aggregated before the shuffle and kept in Spark's state store, which updates only changed keys.
    Events bypass the state store, so a batch handler can process a hot key's events across multiple tasks.
    """
    return events.unionByName(totals, allowMissingColumns=True)


def closed_sessions(
    feed: Feed, keys: Sequence[str], time_column: str, gap: timedelta, delay: timedelta
) -> DataFrame:
    """Emit each session and evict its state once rows up to ``delay`` behind ingestion time can no longer change it.

    Returns ``keys``, ``session_start``, ``session_end``, ``events``, ``total_score`` and Spark's ``session_window``.
    Spark merges rows that are exactly one gap apart, so that window ends one microsecond before ``session_end``.
    """
    window = session_window(time_column, to_interval_string(gap - MICROSECOND))
    sessions = (
        feed.watermarked(time_column, delay)
        .groupBy(*keys, window)
        .agg(*event_score_aggregates())
    )
    return sessions.withColumns(
        {
            "session_start": col("session_window.start"),
            "session_end": add_duration("session_window.end", MICROSECOND),
        }
    )
