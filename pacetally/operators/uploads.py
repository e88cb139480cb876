"""Data quality reports for uploaded files and the tables loaded from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lit,
    nullif,
    sha2,
    size,
    struct,
    unix_date,
    when,
)

from pacetally.functions.text import BYTE_ORDER_MARK, file_lines
from pacetally.operators.skew import with_group_aggregates


def audit_uploads(files: DataFrame, header: str) -> DataFrame:
    """Return line counts for each ``(file_id, uploaded_at, body)`` row and identify duplicate uploads.

    For a duplicate, ``copy_of`` is the ID of the earliest upload with the same body. Bodies are compared by SHA-256
    digest to avoid shuffling file contents.
    """
    body, lines = col("body"), col("lines")
    file_stats = files.withColumn("lines", file_lines(body)).select(
        "file_id",
        "uploaded_at",
        sha2(body, 256).alias("digest"),
        body.startswith(BYTE_ORDER_MARK).alias("has_bom"),
        size(lines).cast("bigint").alias("line_count"),
        (size(lines) - size(array_remove(lines, "")))
        .cast("bigint")
        .alias("empty_lines"),
        size(F.filter(lines, lambda line: line.contains(header)))
        .cast("bigint")
        .alias("header_lines"),
    )
    original_file_id = F.min(struct("uploaded_at", "file_id"))["file_id"].alias(
        "original"
    )
    return with_group_aggregates(
        file_stats, ["digest"], original_file_id, spread_by="file_id"
    ).select(
        "file_id",
        "has_bom",
        "line_count",
        "empty_lines",
        "header_lines",
        nullif("original", "file_id").alias("copy_of"),
    )


def profile_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of each column in ``column_types``.

    Supports ``string``, ``bigint`` and ``date`` columns. A single scan unpivots them to
    ``(column_name, number, text)``, and equal values are partially aggregated before the shuffle.
    """

    def to_value_struct(name: str, sql_type: str) -> Column:
        number = {"bigint": col(name), "date": unix_date(name), "string": lit(None)}[
            sql_type
        ]
        text = col(name) if sql_type == "string" else lit(None)
        return struct(
            lit(name).alias("column_name"),
            number.cast("bigint").alias("number"),
            text.cast("string").alias("text"),
        )

    def format_value(number: Column, text: Column) -> Column:
        is_date = col("column_name").isin(
            [name for name, sql_type in column_types.items() if sql_type == "date"]
        )
        date_string = when(
            is_date, date_from_unix_date(number.try_cast("int")).cast("string")
        )
        return coalesce(text, date_string, number.cast("string"))

    unpivoted = df.select(
        inline(
            array(
                *(
                    to_value_struct(name, sql_type)
                    for name, sql_type in column_types.items()
                )
            )
        )
    )
    value_counts = unpivoted.groupBy("column_name", "number", "text").count()
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(column_types))).alias("column_name")
    )
    value_counts = value_counts.unionByName(
        column_names.withColumn("count", lit(0)), allowMissingColumns=True
    )
    is_null = col("number").isNull() & col("text").isNull()
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        format_value(F.min("number"), F.min("text")).alias("min_value"),
        format_value(F.max("number"), F.max("text")).alias("max_value"),
    )
