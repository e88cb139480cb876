"""Starts and monitors a job's streaming queries under a single checkpoint directory."""

import logging
import threading
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from pacetally.functions.times import MINUTE, SECOND, to_interval_string
from pacetally.session import Settings, cached, configured
from pacetally.sources import kafka
from pacetally.sources.dataset import StoredTable
from pacetally.sources.filesystem import StoragePath
from pacetally.sources.text_files import file_stream_reader, watch_lines
from pacetally.sources.warehouse import ensure_table
from pacetally.streaming.heartbeats import (
    ARRIVAL_TIME_COLUMNS,
    MAX_EPOCH_MICROS,
    send_heartbeat,
)

log = logging.getLogger(__name__)

# A directory of files, or a streaming DataFrame with either the topic's schema or Spark's Kafka source schema.
Topic = str | DataFrame
# A directory of text files, or a function that sets the format and options on a writer of the ``value`` column.
Sink = str | Callable[[DataStreamWriter], DataStreamWriter]

POLL_INTERVAL = 10 * SECOND
CLOCK_TOLERANCE = MINUTE

_COUNTERS = "counters"
_STREAM_SETTINGS = {
    # Per-user totals can exceed the heap, so state is stored in RocksDB, which uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Merge sessions within each task before the shuffle, like other partial aggregates, to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    # Minimum delay between polls of an idle query. Spark's 10 ms default would list the directory almost continuously.
    "spark.sql.streaming.pollingDelay": "100ms",
}
# Spark disables adaptive execution for stateful streams, but handlers run ordinary batch queries.
_HANDLER_SETTINGS = {"spark.sql.adaptive.enabled": True}
# A query copies the session's settings on startup, so query starts must be serialized across threads.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``number`` and ``key`` are stable across retries; ``key`` is unique across all streams."""

    rows: DataFrame
    number: int
    key: str


Handler = Callable[[Batch], None]


def observe_counters(df: DataFrame, *counters: Column) -> DataFrame:
    """Register named aggregates as observed metrics for the runner to sum and log, without an extra scan."""
    return df.observe(_COUNTERS, *counters)


class StreamRunner:
    """Manages the sources, sinks and checkpoint of one streaming job.

    A job is a function that takes a runner and starts queries on it; ``wait`` then blocks until they terminate.
    Queries trigger every ``poll`` indefinitely or, with ``drain``, stop after processing the input available at
    startup. Rerunning a job with the same ``checkpoint`` resumes it. If no more input will ever arrive, call
    ``finish`` instead of ``wait``. The SQL ``settings`` apply only to this job's queries.

    Producers add ``topic_format`` files to a topic directory in arrival time order. Windows stay open for an extra
    ``clock_slack`` to tolerate out-of-order rows from parallel producers. Rows that still miss their window are
    counted as ``behind_watermark`` and logged as a warning.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        *,
        drain: bool = False,
        poll: timedelta = POLL_INTERVAL,
        clock_slack: timedelta = CLOCK_TOLERANCE,
        topic_format: str = "parquet",
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.checkpoint = checkpoint
        self.clock_slack = clock_slack
        self.queries: dict[str, StreamingQuery] = {}
        self.counters: Counter[str] = Counter()
        self._drain = drain
        self._poll = poll
        self._topic_format = topic_format
        self._settings = {**_STREAM_SETTINGS, **(settings or {})}
        self._heartbeat_folder = StoragePath(spark, checkpoint) / "heartbeats"
        self._counted_batches: dict[str, int] = {}
        self._chores: list[Callable[[], None]] = []

    def read_topic(self, topic: Topic, table: StoredTable) -> DataFrame:
        """Read the topic's messages as a stream with the schema of ``table``."""
        if isinstance(topic, str):
            reader = file_stream_reader(self.spark).option("recursiveFileLookup", True)
            return reader.format(self._topic_format).schema(table.schema).load(topic)
        df = (
            kafka.decode_records(topic, table)
            if kafka.has_kafka_columns(topic)
            else topic
        )
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(table.schema)
            )
        )

    @cached_property
    def heartbeats(self) -> DataFrame:
        """Single-column stream of this job's private heartbeats, which other consumers of the topic don't see."""
        self._heartbeat_folder.make_folder()
        return (
            file_stream_reader(self.spark)
            .schema(f"{ARRIVAL_TIME_COLUMNS[0]} timestamp")
            .parquet(str(self._heartbeat_folder))
        )

    def watch(self, pattern: str) -> DataFrame:
        """Stream ``(source_file, line)`` rows from files matching ``pattern`` as they appear."""
        return watch_lines(self.spark, pattern)

    def publish(
        self,
        name: str,
        messages_df: DataFrame,
        sink: Sink,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write the last column to ``sink`` as text. Directory sinks are exactly-once when read through Spark."""
        writer = messages_df.withColumnRenamed(
            messages_df.columns[-1], "value"
        ).writeStream
        if isinstance(sink, str):
            self._start(
                name,
                writer.format("text")
                .option("path", sink)
                .partitionBy(list(partition_by)),
            )
        else:
            self._start(name, sink(writer))

    def forward(self, name: str, records_df: DataFrame, sink: Sink) -> None:
        """Write full records to ``sink``. Directory sinks use Parquet and are exactly-once when read through Spark."""
        writer = records_df.writeStream
        self._start(
            name,
            (
                writer.format("parquet").option("path", sink)
                if isinstance(sink, str)
                else sink(writer)
            ),
        )

    def beat(self, topic: Topic, epoch_micros: int) -> None:
        """Send a heartbeat to all consumers of a topic directory.

        A DataFrame topic isn't writable, so its heartbeats go to this job's private heartbeat stream instead.
        """
        if isinstance(topic, str):
            send_heartbeat(
                StoragePath(self.spark, topic), epoch_micros, self._topic_format
            )
        else:
            send_heartbeat(self._heartbeat_folder, epoch_micros)

    def while_live(self, callback: Callable[[], None]) -> None:
        """Register a callback for ``wait`` to invoke periodically. Ignored in drain mode."""
        if not self._drain:
            self._chores.append(callback)

    def append(self, name: str, df: DataFrame, table: str) -> None:
        """Append rows exactly once to a catalog table, created if missing. This query must be its only writer."""
        ensure_table(self.spark, table, df.schema)
        self._start(name, df.writeStream.format("parquet"), table=table)

    def for_each_batch(
        self, name: str, df: DataFrame, *handlers: Handler, mode: str = "append"
    ) -> None:
        """Run ``handlers`` concurrently on each non-empty micro-batch. They run again if the batch is retried."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Spark 4.1 fails to cache a sorted micro-batch directly; adding a projection works around this.
            with cached(batch_df.withColumn("_padding", lit(True))) as cached_df:
                # count() scans every partition, so state is committed once regardless of what the handlers read.
                if cached_df.count():
                    _run_handlers(
                        Batch(
                            cached_df.drop("_padding"),
                            batch_id,
                            f"{query_id}-{batch_id}",
                        ),
                        handlers,
                    )

        self._start(name, df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def count(self, **increments: int) -> None:
        """Increment the job's counters, which cover the current run only."""
        self.counters.update(increments)
        log.info("counted %s", increments)

    def wait(self) -> Counter[str]:
        """Block until all queries terminate and return the counters. If one fails, stop the others and raise."""
        active_queries = dict(self.queries)
        try:
            while active_queries:
                for callback in self._chores:
                    callback()
                for name, query in list(active_queries.items()):
                    if query.awaitTermination(1):
                        del active_queries[name]
                    self._collect_counters(name, query)
        finally:
            self.stop()
        return self.counters

    def catch_up(self) -> None:
        """Block until the queries have processed all available input, leaving them running."""
        for name, query in self.queries.items():
            query.processAllAvailable()
            self._collect_counters(name, query)

    def finish(self) -> Counter[str]:
        """Process all available input, flush every pane and window, stop the queries, and return the counters.

        Safe to retry after a failure. The checkpoint can't be reused for new input, which would be treated as late.
        """
        try:
            if self._drain:
                raise ValueError(
                    "a draining job ends by itself and stays resumable, so it can't be finished"
                )
            self.catch_up()
            send_heartbeat(self._heartbeat_folder, MAX_EPOCH_MICROS)
            self.catch_up()
        finally:
            self.stop()
        return self.counters

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _start(
        self, name: str, writer: DataStreamWriter, table: str | None = None
    ) -> None:
        trigger = (
            {"availableNow": True}
            if self._drain
            else {"processingTime": to_interval_string(self._poll)}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        with _START_LOCK, configured(self.spark, self._settings):
            self.queries[name] = writer.toTable(table) if table else writer.start()

    def _collect_counters(self, name: str, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        last_counted_id = self._counted_batches.get(name, -1)
        if last_progress is None:
            return
        for progress in (
            [last_progress]
            if last_progress.batchId <= last_counted_id + 1
            else query.recentProgress
        ):
            # An idle query also reports progress, using the ID of the next batch to run.
            if progress.batchId > last_counted_id and "addBatch" in progress.durationMs:
                self._counted_batches[name] = progress.batchId
                self._count_batch(progress)

    def _count_batch(self, progress: StreamingQueryProgress) -> None:
        if progress.numInputRows and _COUNTERS in progress.observedMetrics:
            self.count(**progress.observedMetrics[_COUNTERS].asDict())
        # Spark counts dropped rows after partial aggregation within each task, so this is a lower bound.
        if dropped_count := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            self.counters["behind_watermark"] += dropped_count
            log.warning(
                "%d or more rows came after their window had closed; raise the clock slack",
                dropped_count,
            )


def _run_handlers(batch: Batch, handlers: Sequence[Handler]) -> None:
    spark = batch.rows.sparkSession
    first_handler, *other_handlers = handlers
    with configured(spark, _HANDLER_SETTINGS), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(handler), batch)
            for handler in other_handlers
        ]
        first_handler(batch)
        for future in futures:
            future.result()
