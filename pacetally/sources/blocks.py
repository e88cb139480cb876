"""Text file readers that preserve line endings. Small files are read whole and large files in blocks."""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_valid_utf8, sequence

from pacetally.functions.numbers import truncating_divide
from pacetally.session import get_parallelism
from pacetally.sources.filesystem import to_arrow_uri
from pacetally.sources.text_files import small_file_settings

BLOCK_BYTES = 8 * 1024**2
LOOK_AHEAD_BYTES = 64 * 1024


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List matching files as ``(source_file, length, content)``. A file is opened only if its content is selected."""
    with small_file_settings(spark):
        files = spark.read.format("binaryFile").load(pattern)
    return files.select(
        col("_metadata.file_path").alias("source_file"), "length", "content"
    )


def read_whole_files(files: DataFrame) -> DataFrame:
    """Read each listed file into a single ``(source_file, text)`` row."""
    return files.select(
        "source_file", make_valid_utf8(col("content").cast("string")).alias("text")
    )


def read_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read files as ``(source_file, block_no, text)``, splitting at the first line ending after every ``block_bytes``.

    Spark's line reader doesn't report which line ending it found, so tasks fetch their byte ranges through Arrow.
    """
    (sample_uri,) = files.select("source_file").first() or ["file:"]
    scheme = to_arrow_uri(sample_uri).partition(":")[0]
    last_block = truncating_divide(col("length") - 1, block_bytes)
    blocks = files.select(
        "source_file", explode(sequence(lit(0), last_block)).alias("block_no")
    )

    def find_boundary(file: pa.NativeFile, offset: int) -> int:
        while 0 < offset < file.size():
            buffer = file.read_at(LOOK_AHEAD_BYTES, offset)
            if newline_match := re.search(rb"[\r\n]", buffer):
                return offset + newline_match.end()
            offset += len(buffer)
        return min(offset, file.size())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            uri = quote(
                f"{scheme}:{block['source_file'].partition(':')[2]}", safe="%/:@"
            )
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as file:
                start, end = (
                    find_boundary(file, (block["block_no"] + delta) * block_bytes)
                    for delta in (0, 1)
                )
                text = file.read_at(end - start, start).decode(errors="replace")
            if text:
                yield pa.RecordBatch.from_pylist([{**block, "text": text}])

    repartitioned_blocks = blocks.repartition(get_parallelism(files.sparkSession))
    return repartitioned_blocks.mapInArrow(
        read_partition, "source_file string, block_no bigint, text string"
    )
