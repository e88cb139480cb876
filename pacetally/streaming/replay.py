"""Backfill: run a streaming job over historical data in arrival order.

The data is range-partitioned by arrival time into deliveries, each small enough for one micro-batch. The job is
started once, with the same settings as on a live topic, and receives each delivery after processing the previous one.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, unix_micros

from pacetally.operators.skew import with_quantile_buckets
from pacetally.session import configured, get_parallelism
from pacetally.sources.archive import restore_files
from pacetally.sources.dataset import FITNESS_FILES, StoredTable
from pacetally.sources.filesystem import StoragePath
from pacetally.sources.scratch import scratch_folder
from pacetally.sources.text_files import small_file_settings
from pacetally.streaming.heartbeats import MAX_EPOCH_MICROS, send_heartbeat
from pacetally.streaming.runner import StreamRunner

Job = Callable[[StreamRunner, str], None]

MIN_DELIVERIES = 2
DELIVERY_BYTES_PER_TASK = 64 * 1024**2
MAX_FILES_PER_TASK = 8
# Staged deliveries are written and read only once, so skip the sort and use the cheapest timestamp encoding.
_STAGING_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_FILES_PER_TASK,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Latency doesn't matter in a backfill, so windows closed by one delivery can be written with the next.
_BACKFILL_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": False}


def replay(
    spark: SparkSession, data_dir: str, table: StoredTable, job: Job
) -> Counter[str]:
    """Replay a stored table through ``job(runner, topic)``, flush all open windows, and return the counters."""
    delivery_count = _delivery_count(spark, data_dir, table)
    history_df = _assign_deliveries(spark, data_dir, table, delivery_count)
    if delivery_count > MAX_FILES_PER_TASK:
        history_df = history_df.hint("rebalance", "delivery")
    with scratch_folder(spark, "replay") as folder:
        with configured(spark, _STAGING_SETTINGS):
            history_df.write.partitionBy("delivery").parquet(f"{folder}/pending")
        deliveries = _list_pending_deliveries(folder)
        send_heartbeat(deliveries[-1], MAX_EPOCH_MICROS)
        return _replay_deliveries(
            spark, folder, deliveries, lambda runner: job(runner, f"{folder}/arrived")
        )


def replay_uploads(spark: SparkSession, data_dir: str, job: Job) -> Counter[str]:
    """Replay archived fitness uploads as ``<file_id>.csv`` files in the path watched by ``job(runner, pattern)``."""
    files_df = _assign_deliveries(
        spark, data_dir, FITNESS_FILES, _delivery_count(spark, data_dir, FITNESS_FILES)
    )
    relative_path = format_string("delivery=%d/%d.csv", "delivery", "file_id")
    with scratch_folder(spark, "replay") as folder, small_file_settings(spark):
        restore_files(files_df.withColumn("name", relative_path), folder / "pending")
        return _replay_deliveries(
            spark,
            folder,
            _list_pending_deliveries(folder),
            lambda runner: job(runner, f"{folder}/arrived/*"),
        )


def _delivery_count(spark: SparkSession, data_dir: str, table: StoredTable) -> int:
    delivery_bytes = get_parallelism(spark) * DELIVERY_BYTES_PER_TASK
    return max(MIN_DELIVERIES, math.ceil(table.size(spark, data_dir) / delivery_bytes))


def _assign_deliveries(
    spark: SparkSession, data_dir: str, table: StoredTable, count: int
) -> DataFrame:
    return with_quantile_buckets(
        table.read(spark, data_dir), "delivery", unix_micros(table.clock), count
    )


def _list_pending_deliveries(folder: StoragePath) -> list[StoragePath]:
    """Return the staged delivery directories in order, creating an empty one if there are none."""
    pending_dir = folder / "pending"
    if not pending_dir.children():
        (pending_dir / "delivery=0").make_folder()
    return [
        pending_dir / name
        for name in sorted(
            pending_dir.children(), key=lambda name: int(name.removeprefix("delivery="))
        )
    ]


def _replay_deliveries(
    spark: SparkSession,
    folder: StoragePath,
    deliveries: Sequence[StoragePath],
    job: Callable[[StreamRunner], None],
) -> Counter[str]:
    (folder / "arrived").make_folder()
    runner = StreamRunner(
        spark, f"{folder}/checkpoint", poll=timedelta(0), settings=_BACKFILL_SETTINGS
    )
    try:
        deliveries[0].move_to(folder / "arrived/0")
        job(runner)
        for index, delivery in enumerate(deliveries[1:], start=1):
            runner.catch_up()
            delivery.move_to(folder / f"arrived/{index}")
        return runner.finish()
    finally:
        runner.stop()
