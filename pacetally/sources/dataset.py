"""Schemas and readers for a dataset's tables, each stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pacetally.functions.text import drop_byte_order_mark
from pacetally.session import get_total_cores
from pacetally.sources.filesystem import StoragePath

SPLIT_BYTES = 128 * 1024**2
_LOOKUP_SCHEMA = "line_no bigint, line string"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table. ``clock`` is the name of its arrival time column, if it has one."""

    name: str
    schema: str
    clock: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the table's size on storage in bytes."""
        return StoragePath(spark, self.path(data_dir)).size()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_spread(
        self,
        spark: SparkSession,
        data_dir: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table and apply ``transform``, in preparation for expensive per-row processing.

        A table too small to provide one input split per core is repartitioned across all cores. Larger tables
        skip this shuffle.
        """
        df = transform(self.read(spark, data_dir))
        return (
            df.repartition(get_total_cores(spark))
            if self.size(spark, data_dir) < get_total_cores(spark) * SPLIT_BYTES
            else df
        )


GAME_EVENTS = StoredTable(
    "game_events",
    "event_id bigint, user_name string, team string, score int, event_time timestamp, received_at timestamp",
    clock="received_at",
)
GAME_MESSAGES = StoredTable(
    "game_messages",
    "message_id bigint, published_at timestamp, timestamp_ms bigint, payload string",
    clock="published_at",
)
GAME_LOG_LINES = StoredTable(
    "game_log_lines", "line_id bigint, file_name string, line string"
)
PLAYER_LABELS = StoredTable(
    "player_labels", "user_name string, is_robot boolean, held_out boolean"
)
FITNESS_FILES = StoredTable(
    "fitness_files",
    "file_id bigint, file_name string, uploaded_at timestamp, body string",
    clock="uploaded_at",
)
FITNESS_DAYS = StoredTable(
    "fitness_days",
    "record_id bigint, member_id bigint, first_name string, last_name string, gender string, birth_date date, "
    "height bigint, weight bigint, hours_sleep bigint, calories_consumed bigint, exercise_calories_burned bigint, "
    "record_date date, loaded_at timestamp",
    clock="loaded_at",
)
CALORIE_NEED_LINES = StoredTable("calorie_need_lines", _LOOKUP_SCHEMA)
SLEEP_NEED_LINES = StoredTable("sleep_need_lines", _LOOKUP_SCHEMA)
CODED_VALUE_LINES = StoredTable(
    "coded_value_lines", "line_id bigint, file_name string, line string"
)
CSV_EXPORTS = StoredTable(
    "csv_exports", "export_id bigint, file_name string, body string"
)
TEXT_LINES = StoredTable(
    "text_lines",
    "line_id bigint, file_name string, received_at timestamp, line string",
    clock="received_at",
)
DOCUMENTS = StoredTable("documents", "doc_id bigint, text string, lang string")


def all_columns_not_null(df: DataFrame) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it is pushed down to the Parquet reader."""
    return reduce(and_, (col(name).isNotNull() for name in df.columns))


def read_lookup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored lookup file as ``(line_no, line)``, stripping any byte-order mark from the first line."""
    line = col("line")
    lines = spark.read.schema(_LOOKUP_SCHEMA).parquet(path)
    is_first = col("line_no") == lines.agg(F.min("line_no")).scalar()
    return lines.withColumn(
        "line", when(is_first, drop_byte_order_mark(line)).otherwise(line)
    )


def read_complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored game events, dropping rows with any null. Redelivered events are not deduplicated."""
    events = GAME_EVENTS.read(spark, data_dir)
    return events.where(all_columns_not_null(events))
