"""Text file I/O: batch and streaming reads by glob pattern, and sharded or per-window writes."""

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    to_timestamp,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from pacetally.functions.fields import with_pushdown_barrier
from pacetally.functions.text import BYTE_ORDER_MARK
from pacetally.functions.times import add_duration, to_local_timestamp
from pacetally.session import configured, get_total_cores

# Window partitions are labelled in UTC: local labels would collide in the hour when daylight saving time ends.
LABEL_FORMAT = "yyyy-MM-dd'T'HHmmss"
# The low bits of monotonically_increasing_id(), which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for large numbers of small files.

    By default Spark lists them with one task per file, and reads at most 32 per task, each task writing its own file.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_total_cores(
            spark
        ),
        "spark.sql.files.openCostInBytes": 64 * 1024,
    }
    return configured(spark, settings)


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching ``pattern`` as ``(source_file, line)`` rows.

    Lines end at CR, LF or CRLF, and a byte-order mark at the start of a file is stripped. Large files are split.
    """
    with small_file_settings(spark):
        return _with_source_file(spark.read.text(pattern))


def watch_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines like ``read_lines``, as an unbounded stream that ingests each matching file once, on arrival."""
    return _with_source_file(file_stream_reader(spark).text(pattern))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that puts all new files in one micro-batch, so overlapping time ranges are processed together."""
    # By default Spark ignores files last modified over a week before the newest one, which can skip moved files.
    return spark.readStream.option("maxFileAge", "36500d")


def _with_source_file(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("line")
    )


def write_lines(lines: DataFrame, path: str, num_shards: int | None = None) -> None:
    """Write the ``line`` column as text files in a new directory. If it already exists, fail without modifying it."""
    # Catalyst would assign row IDs to a local relation before partitioning it; a generator blocks that optimization.
    lines = lines.select(with_pushdown_barrier(col("line")).alias("line"))
    if num_shards is not None:
        lines = lines.repartition(num_shards)
    # Readers strip a file's leading byte-order mark, so prepend another if the first line starts with one.
    is_first_line = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    prefix = when(
        is_first_line & col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(prefix, "line")).write.option("maxRecordsPerFile", 0).text(path)


def window_label(start: Column | str, duration: timedelta) -> Column:
    """Return a window's partition value, such as ``2025-11-02T080000Z_2025-11-02T090000Z``."""
    bounds = (
        date_format(to_local_timestamp(ts, "UTC"), f"{LABEL_FORMAT}'Z'")
        for ts in (start, add_duration(start, duration))
    )
    return concat_ws("_", *bounds).alias("window")


def shard_by_window(
    lines: DataFrame, duration: timedelta, num_shards: int | None
) -> DataFrame:
    """Return ``(window, line)`` rows, with each window spread over at most ``num_shards`` partitions, if given."""
    labelled = lines.select(window_label("window_start", duration), "line")
    if num_shards is None:
        return labelled
    if num_shards < 1:
        raise ValueError(f"a window needs at least one shard, not {num_shards}")
    return labelled.repartition("window", pmod(xxhash64("line"), lit(num_shards)))


def write_per_window(
    lines: DataFrame, path: str, duration: timedelta, num_shards: int | None = None
) -> None:
    """Write ``(window_start, line)`` rows as text files partitioned by window.

    Without ``num_shards``, Spark sizes the files and splits skewed windows. Dynamic partition overwrite replaces only
    the windows being written, so retries are idempotent and other windows under ``path`` are preserved.
    """
    labelled = shard_by_window(lines, duration, num_shards)
    if num_shards is None:
        labelled = labelled.hint("rebalance", "window")
    labelled.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("window").text(path)


def read_per_window(spark: SparkSession, path: str) -> DataFrame:
    """Read window-partitioned text files as ``(window_start, line)`` rows."""
    with small_file_settings(spark):
        text_df = spark.read.text(path)
    # Empty output has no partition directories, so Spark can't discover the partition column.
    label = col("window") if "window" in text_df.columns else lit(None)
    start = to_timestamp(split(label, "_")[0], f"{LABEL_FORMAT}X")
    return text_df.select(start.alias("window_start"), col("value").alias("line"))
