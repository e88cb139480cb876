"""Append-only output tables for the game's streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from pacetally.functions.times import display_time, utc_date
from pacetally.sources.warehouse import (
    DATE_COLUMN,
    append_batch,
    ensure_batch_table,
    project_fields,
)
from pacetally.streaming.runner import Batch


class ReportTable:
    """A catalog table, created if missing, to which each micro-batch is appended exactly once.

    ``window_start`` and ``processing_time`` are written as human-readable local time strings. These are ambiguous
    when daylight saving time ends, so ``window_start_utc`` stores the exact timestamp. Queries can prune partitions
    by ``report_date``, the UTC date of ``timestamp_column``.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: str, timestamp_column: str
    ):
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._dated_by = timestamp_column
        ensure_batch_table(spark, name, self._schema)

    def append(self, df: DataFrame, batch: Batch) -> None:
        derived_columns = {
            "window_start": display_time("window_start"),
            "window_start_utc": col("window_start"),
            "processing_time": display_time(current_timestamp()),
        }
        columns = {name: col(name) for name in self._schema.names} | derived_columns
        fields = {
            field.name: (field.dataType.simpleString(), columns[field.name])
            for field in self._schema
        }
        output_df = project_fields(
            df, fields | {DATE_COLUMN: ("date", utc_date(self._dated_by))}
        )
        append_batch(output_df, self._name, batch.key)
