"""Restore raw input archived in tables so that jobs can reprocess it."""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    when,
)

from pacetally.functions.text import BYTE_ORDER_MARK, drop_byte_order_mark, file_lines
from pacetally.sources.filesystem import StoragePath, to_arrow_uri
from pacetally.sources.text_files import write_lines


def explode_body_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per line, replacing ``body`` with a 1-based ``line_no`` and ``line``."""
    lines = files.select(
        "*", posexplode(file_lines(col("body"))).alias("line_no", "line")
    ).drop("body")
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1)


def without_file_marks(lines: DataFrame) -> DataFrame:
    """Strip the byte-order mark (BOM) from the first line of each file in ``(line_id, file_name, line)``.

    Only lines that start with a BOM are joined; the others are never shuffled.
    """
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("line_id"), lit(True).alias("opens_file")
    )
    cleaned_lines = (
        lines.where(has_bom)
        .join(first_lines, ["file_name", "line_id"], "left")
        .withColumn(
            "line",
            when(col("opens_file"), drop_byte_order_mark(col("line"))).otherwise(
                col("line")
            ),
        )
    )
    return lines.where(~has_bom).unionByName(cleaned_lines.drop("opens_file"))


def restore_lines(lines: DataFrame, output_dir: StoragePath) -> str:
    """Write the ``line`` column as text files, without a shuffle, and return a glob pattern that matches them."""
    write_lines(lines, f"{output_dir}/lines")
    return f"{output_dir}/lines/*.txt"


def restore_files(files: DataFrame, output_dir: StoragePath) -> None:
    """Write each ``body`` to ``output_dir/name``, byte for byte. Names must be unique and may include a subdirectory.

    Spark's text writer can't set file names or omit the trailing newline, so tasks write through Arrow.
    Each file is committed by renaming a temporary file, which makes task retries idempotent.
    """
    output_dir.make_folder()
    uri = to_arrow_uri(output_dir.uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/_draft-{TaskContext.get().taskAttemptId()}"
        ensure_dir = cache(filesystem.create_dir)
        for batch in batches:
            for name, body in zip(
                batch["name"].to_pylist(), batch["body"], strict=True
            ):
                target_path = f"{root}/{name}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                ensure_dir(target_path.rpartition("/")[0])
                filesystem.move(temp_path, target_path)
            yield batch.select(["name"])

    files.select("name", "body").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()


def restore_bodies(files: DataFrame, id_col: str, output_dir: StoragePath) -> str:
    """Write each ``body`` as ``<id>.csv``, since archived names may collide. Return a pattern matching the files."""
    restore_files(files.withColumn("name", format_string("%d.csv", id_col)), output_dir)
    return str(output_dir)


def restored_id() -> Column:
    """Extract the id from the path of a ``source_file`` that was restored as ``<id>.csv``."""
    return regexp_extract("source_file", r"(-?[0-9]+)\.csv\z", 1).cast("bigint")
