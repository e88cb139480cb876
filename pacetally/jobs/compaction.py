"""Compact the small files produced by streaming appends into a few files per date partition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pacetally.session import get_parallelism
from pacetally.sources.revisions import DATE_FOLDER, DatePartitionedTable
from pacetally.sources.scratch import Workspace
from pacetally.sources.text_files import small_file_settings

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
_DRAW = "compacted_draw"
_FILES = "compacted_files"


def compact_table(
    spark: SparkSession, path: str, time_column: str, rows_per_file: int = ROWS_PER_FILE
) -> dict[str, int]:
    """Compact a Parquet directory, partitioning by a column's UTC date. Read the result as a DatePartitionedTable.

    Only partitions with new rows are rewritten, into at most twice the minimum number of files. Rows with a null
    timestamp get their own partition. The new files are committed only if each partition's row count and checksum are
    unchanged, so an interrupted or failed run leaves the table intact. Returns the number of input files compacted and
    the number of partitions rewritten.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, not {rows_per_file}")
    table = DatePartitionedTable(spark, path, time_column)
    new_files, dates = table.new_files(), []
    with small_file_settings(spark), Workspace(spark, "compaction") as workspace:
        if new_files:
            dates = (
                table.rows_of(new_files).agg(collect_set(table.date_label())).first()[0]
            )
        if not dates:
            return {"absorbed_files": 0, "rewritten_dates": 0}
        source_df = table.rows_of(new_files, dates)
        expected_df = workspace.save(_compute_checksums(source_df, table))
        with table.draft() as staging_dir:
            writer = _dealt_to_files(
                source_df, table, expected_df, rows_per_file
            ).write.mode("append")
            writer.option("maxRecordsPerFile", rows_per_file).partitionBy(
                DATE_FOLDER
            ).parquet(str(staging_dir))
            compacted_df = (
                spark.read.schema(source_df.schema)
                .option("recursiveFileLookup", True)
                .parquet(str(staging_dir))
            )
            comparison_df = (
                _compute_checksums(compacted_df, table)
                .union(expected_df)
                .groupBy(*expected_df.columns)
                .count()
            )
            if not comparison_df.where("count != 2").isEmpty():
                raise RuntimeError(
                    f"the compacted rows of {path} differ from the stored ones, which stay in use"
                )
    table.absorb(new_files, dates, staging_dir)
    log.info("compacted %d files into %d dates", len(new_files), len(dates))
    return {"absorbed_files": len(new_files), "rewritten_dates": len(dates)}


def _compute_checksums(rows: DataFrame, table: DatePartitionedTable) -> DataFrame:
    """Compute each date's ``row_count`` and a ``checksum`` that is order-independent but sensitive to duplicates."""
    columns = [rows[index] for index in range(len(rows.columns))]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(38, 0)"
    )
    return rows.groupBy(table.date_label()).agg(
        count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
    )


def _dealt_to_files(
    rows: DataFrame, table: DatePartitionedTable, sizes: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition by date and a salt, with one salt value per target file.

    The salt is derived from scan position, so skewed dates and heavily duplicated rows are spread across tasks.
    """
    file_counts_df = sizes.select(
        DATE_FOLDER, ceil(col("row_count") / rows_per_file).alias(_FILES)
    )
    hashed_df = rows.select(
        "*", table.date_label(), xxhash64(monotonically_increasing_id()).alias(_DRAW)
    )
    salt = pmod(_DRAW, _FILES)
    repartitioned_df = hashed_df.join(file_counts_df, DATE_FOLDER).repartition(
        get_parallelism(rows.sparkSession), DATE_FOLDER, salt
    )
    return repartitioned_df.drop(_DRAW, _FILES)
