"""Load CSV files into tables or convert them to newline-delimited JSON."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json

from pacetally.jobs.counters import Counters
from pacetally.operators import quoted_csv
from pacetally.operators.csv_rows import CsvLayout, validate_lines, get_rejected_rows
from pacetally.operators.inference import (
    infer_columns,
    sanitize_column_names,
    entries_to_typed_columns,
)
from pacetally.sources.blocks import (
    BLOCK_BYTES,
    list_files,
    read_blocks,
    read_whole_files,
)
from pacetally.sources.scratch import Workspace, cut_lineage
from pacetally.sources.text_files import small_file_settings, read_lines, write_lines
from pacetally.sources.warehouse import (
    overwrite_table,
    overwrite_tables,
    redefine_table,
)


def load_csv(
    spark: SparkSession, pattern: str, table: str, layout: CsvLayout
) -> dict[str, int]:
    """Create or overwrite a table with the valid lines of CSV files. Invalid lines go to <table>_rejects.

    Returns the loaded and rejected line counts. A failed load leaves the existing rows intact.
    """
    validated_df = validate_lines(read_lines(spark, pattern), layout)
    is_invalid = col("fault").isNotNull()
    columns_by_table = {
        table: layout.columns,
        f"{table}_rejects": get_rejected_rows(validated_df, "source_file").columns,
    }
    metrics = (
        count_if(~is_invalid).alias("loaded_lines"),
        count_if(is_invalid).alias("rejected_lines"),
    )
    with small_file_settings(spark), Counters(spark) as counters:
        overwrite_tables(
            counters.watch(validated_df, *metrics).select("*", "fault.*"),
            is_invalid.cast("int"),
            columns_by_table,
        )
    return counters.totals


def convert_csv(
    spark: SparkSession, pattern: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``to_json_lines`` to the quoted CSV files matching ``pattern``, using each file's own header.

    Files larger than ``block_bytes`` are split across multiple tasks, which doesn't affect the result.
    """
    return quoted_csv.to_json_lines(_read_quoted_records(spark, pattern, block_bytes))


def _read_quoted_records(
    spark: SparkSession, pattern: str, block_bytes: int
) -> DataFrame:
    files_df = list_files(spark, pattern)
    block_bytes = min(block_bytes, quoted_csv.PART_CHARS)
    is_large = col("length") > block_bytes
    records_df = quoted_csv.split_file_records(
        read_whole_files(files_df.where(~is_large))
    )
    if files_df.where(is_large).count():
        records_df = records_df.union(
            quoted_csv.split_block_records(
                read_blocks(files_df.where(is_large), block_bytes)
            )
        )
    return records_df


def write_ndjson(spark: SparkSession, pattern: str, output: str) -> DataFrame:
    """Convert quoted CSV files to a directory of newline-delimited JSON. Invalid records go to <output>_rejects.

    Returns the lines that were written, each with its ``source_file``.
    """
    with small_file_settings(spark):
        converted_df = cut_lineage(convert_csv(spark, pattern))
    is_valid = col("reason").isNull()
    lines_df = converted_df.where(is_valid).select(
        "source_file", col("json_line").alias("line")
    )
    rejects_df = converted_df.where(~is_valid).select(
        to_json(struct("source_file", "reason", "record")).alias("line")
    )
    with Counters(spark) as counters:
        write_lines(counters.watch(lines_df, count("*").alias("records")), output)
        rejects_df = counters.watch(
            rejects_df, count("*").alias("rejected_records")
        ).hint("rebalance")
        write_lines(rejects_df, f"{output.rstrip('/')}_rejects")
    return lines_df


def load_mixed_csv(
    spark: SparkSession, pattern: str, table: str, block_bytes: int = BLOCK_BYTES
) -> None:
    """Overwrite a table from quoted CSV files with differing headers, inferring the schema from all values.

    The table has source_file plus the union of all header columns. <table>_columns describes these columns and maps
    names that the catalog doesn't support to a sanitized table_column. Invalid records go to <table>_rejects, as do
    all records from a file with an invalid header. A failed load leaves the existing rows intact.
    """
    with small_file_settings(spark), Workspace(spark, "exports") as workspace:
        validated_df = workspace.save(
            quoted_csv.validate_records(
                _read_quoted_records(spark, pattern, block_bytes)
            )
        )
        is_valid = col("reason").isNull()
        column_metadata = (
            infer_columns(validated_df.where(is_valid)).toArrow().sort_by("column_name")
        )
        column_types = dict(
            zip(
                column_metadata["column_name"].to_pylist(),
                column_metadata["column_type"].to_pylist(),
                strict=True,
            )
        )
        sanitized_names = sanitize_column_names(column_types, reserved=["source_file"])
        records_df = validated_df.where(is_valid & ~col("is_header"))
        redefine_table(
            records_df.select(
                "source_file", *entries_to_typed_columns(column_types, sanitized_names)
            ),
            table,
        )

        overwrite_table(
            validated_df.where(~is_valid).select("source_file", "reason", "record"),
            f"{table}_rejects",
        )
        column_metadata = column_metadata.append_column(
            "table_column",
            pa.array([sanitized_names[name] for name in column_types], pa.string()),
        )
        row_count = lit(records_df.count()).cast("bigint")
        overwrite_table(
            spark.createDataFrame(column_metadata).withColumn("row_count", row_count),
            f"{table}_columns",
        )
