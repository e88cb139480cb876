"""Decode topic records that follow Spark's Kafka source schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    from_json,
    lit,
    shiftleft,
    struct,
    try_element_at,
    when,
)

from pacetally.functions.fields import with_pushdown_barrier, parse_integer
from pacetally.sources.dataset import GAME_MESSAGES, StoredTable

TIME_HEADER = "timestamp_ms"
OFFSET_BITS = 47
HEADERS_TYPE = "array<struct<key string, value binary>>"
BROKER_RECORDS = StoredTable(
    "broker_records",
    f"key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, headers {HEADERS_TYPE}",
    clock="timestamp",
)


def has_kafka_columns(df: DataFrame) -> bool:
    return {"value", "partition", "offset", "timestamp"} <= set(df.columns)


def decode_records(records: DataFrame, table: StoredTable) -> DataFrame:
    """Decode Kafka records into the schema of ``table``.

    The broker's ``timestamp`` is the arrival time, so topics should use ``LogAppendTime``. A record with a null value
    is a heartbeat. For game messages, the value is the payload, the id is derived from the partition and offset, and
    the event time comes from the ``timestamp_ms`` header, which requires the source option ``includeHeaders``.
    On other topics the value is a JSON object of the table's columns, but ``BROKER_RECORDS`` are left undecoded.
    """
    if table == BROKER_RECORDS:
        return (
            records
            if "headers" in records.columns
            else records.withColumn("headers", lit(None))
        )
    value = col("value").cast("string")
    if table != GAME_MESSAGES:
        parsed = records.select(
            "timestamp",
            with_pushdown_barrier(from_json(value, table.schema)).alias("row"),
        )
        return parsed.select("row.*", "timestamp").withColumn(
            table.clock, col("timestamp")
        )
    if "headers" not in records.columns:
        raise ValueError(
            "game messages carry their event time in a header; read them with includeHeaders"
        )
    message_id = shiftleft(col("partition").cast("bigint"), OFFSET_BITS) + col("offset")
    return records.select(
        when(value.isNotNull(), message_id).alias("message_id"),
        col("timestamp").alias("published_at"),
        parse_integer(_get_header(TIME_HEADER)).alias("timestamp_ms"),
        value.alias("payload"),
    )


def append_header(name: str, value: Column) -> Column:
    """Return the ``headers`` column with a new header appended."""
    new_header = struct(lit(name).alias("key"), value.cast("binary").alias("value"))
    return array_append(
        coalesce("headers", array().cast(HEADERS_TYPE)), new_header
    ).alias("headers")


def source_metadata_columns() -> list[Column]:
    """Return the Kafka metadata columns, prefixed with ``source_`` so a Kafka sink doesn't use them for routing."""
    return [
        col(name).alias(f"source_{name}")
        for name in ("topic", "partition", "offset", "timestamp")
    ]


def _get_header(name: str) -> Column:
    """Return the value of the last header with the given name, as a string."""
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return try_element_at(matching_headers, lit(-1))["value"].cast("string")
