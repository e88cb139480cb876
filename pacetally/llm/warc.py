"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back.

An archive is a folder. ``bundles/*.warc.zst`` hold the records, and the Parquet table ``index`` maps each record id to
its bundle, frame and offset within the frame. Payloads are deduplicated: a shared payload is stored once, and the
other pages get revisit records. Records are built and parsed in SQL, and Python only frames and compresses them.
"""

import itertools
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from pacetally.llm import bundles
from pacetally.llm.workers import prepare_workers
from pacetally.operators.skew import deduplicate_with_counts, replicate_rows
from pacetally.session import SKEW_JOIN_SETTINGS, configured
from pacetally.sources.filesystem import StoragePath, to_arrow_uri
from pacetally.sources.scratch import Workspace

MIN_REVISIT_BYTES = 100
SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = "\r\n\r\n"
_INDEX_SCHEMA = "bundle string, record_id string, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    frame_bytes: int = bundles.FRAME_BYTES,
    bundle_bytes: int = bundles.BUNDLE_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new archive, dated ``captured_at`` (default: now).

    Among pages with identical payloads of at least 100 bytes, the smallest id gets a response record and the rest get
    revisit records. Null html becomes an empty payload, and a null url becomes ``about:blank``. Whitespace, control
    characters and angle brackets in a url are percent-encoded. Null ids sort last. Each duplicate row gets its own
    record, so all but one are also revisits. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _prepare_captures(pages)
    with Workspace(spark, "warc") as workspace, configured(spark, SKEW_JOIN_SETTINGS):
        metadata = workspace.save(_plan_records(captures, workspace))
        needs_payload = col("payload").isNull() & col("original").isNull()
        responses = metadata.where(needs_payload).drop("payload").hint("shuffle_hash")
        responses = (
            captures.select("row_hash", "payload")
            .join(responses, "row_hash")
            .dropDuplicates(["row_hash"])
        )
        records = responses.unionByName(metadata.where(~needs_payload))
        _write_bundles(
            _serialize_records(records, warc_date),
            StoragePath(spark, folder) / "bundles",
            frame_bytes,
            bundle_bytes,
        )

    def index_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_name, content in _rows(batches):
            entries = [
                {"bundle": bundle_name, **location._asdict()}
                for location in bundles.locate_records(content)
            ]
            yield pa.RecordBatch.from_pylist(entries)

    _read_bundle_files(spark, folder).mapInArrow(
        index_bundles, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``(record_id, record_type, page_id, url, payload_digest, refers_to, payload)``.

    A revisit has an empty payload, and ``refers_to`` is its response's record id. A corrupt bundle fails the read.
    """
    prepare_workers(spark)

    def unpack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, content in _rows(batches):
            yield from _read_record_batches(
                pa.BufferReader(content), bundles.locate_records(content)
            )

    return _parse_records(
        _read_bundle_files(spark, folder).mapInArrow(unpack_bundles, "record binary")
    )


def fetch_records(folder: str, record_ids: DataFrame) -> DataFrame:
    """Look up records by the ``record_id`` column, reading only their frames. The schema matches ``read_archive``.

    Spark's readers can't seek, so this uses Arrow's file systems, which need their own credentials.
    """
    spark = record_ids.sparkSession
    prepare_workers(spark)
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        to_arrow_uri((StoragePath(spark, folder) / "bundles").uri())
    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_name, rows in itertools.groupby(_rows(batches), lambda row: row[0]):
            with filesystem.open_input_file(f"{root}/{bundle_name}") as file:
                yield from _read_record_batches(
                    file, (bundles.RecordLocation(*row[1:]) for row in rows)
                )

    entries = read_index(spark, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    entries = entries.repartition("bundle", "frame_start").sortWithinPartitions(
        "bundle", "frame_start"
    )
    return _parse_records(
        entries.select("bundle", *bundles.RecordLocation._fields).mapInArrow(
            read_records, "record binary"
        )
    )


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Return pages with a binary payload, its SHA-256 digest and a row hash."""
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", sha2("payload", 256)
    )
    return captures.withColumn(
        "row_hash", md5(to_json(struct("page_id", "url", "digest")))
    )


def _record_id() -> Column:
    """Derive a deterministic, name-based UUID from the row, so that ids are stable across retries."""
    name_hash = md5(concat_ws("/", "row_hash", "copy"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _plan_records(captures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each record's header fields, the ``original`` it revisits, and any payload too small to deduplicate."""
    unsafe_pattern = r"[\x00-\x20\x7F<>]"

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    url = when(
        col("url").rlike(unsafe_pattern),
        array_join(transform(split("url", ""), escape_char), ""),
    )
    url = coalesce(url, nullif("url", lit("")), lit("about:blank"))
    size = length("payload")
    inline_payload = when(size < MIN_REVISIT_BYTES, col("payload")).alias("payload")
    headers = captures.select(
        "row_hash",
        "page_id",
        url.alias("url"),
        "digest",
        size.alias("size"),
        inline_payload,
    )
    headers = replicate_rows(
        deduplicate_with_counts(headers), col("copies"), "copy"
    ).withColumn("record_id", _record_id())
    headers = workspace.save(headers.drop("copies", "copy"))
    original = F.min(
        struct(isnull("page_id").alias("is_last"), "page_id", "record_id", "url")
    ).alias("original")
    originals = (
        headers.where(col("payload").isNull())
        .groupBy("digest")
        .agg(original, count("*").alias("pages"))
    )
    records = headers.join(
        workspace.save(originals.where("pages > 1").drop("pages")), "digest", "left"
    )
    return records.withColumn(
        "original", when(col("original.record_id") != col("record_id"), col("original"))
    )


def _serialize_records(records: DataFrame, warc_date: str) -> DataFrame:
    def format_field(name: str, *parts: Column | str) -> Column:
        """Format a header line. If any part is null, the line is null and is omitted from the header."""
        return concat(lit(f"{name}: "), *(lit(part).cast("string") for part in parts))

    def format_header(*lines: Column) -> Column:
        return concat(concat_ws("\r\n", *lines), lit(_BLANK_LINE)).cast("binary")

    original = col("original")
    is_revisit = original.isNotNull()
    http_header = format_header(
        lit("HTTP/1.1 200 OK"),
        format_field("Content-Type", "text/html; charset=utf-8"),
        format_field("Content-Length", col("size")),
    )
    warc_header = format_header(
        lit("WARC/1.1"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", "<", col("record_id"), ">"),
        format_field("WARC-Date", warc_date),
        format_field("WARC-Target-URI", col("url")),
        format_field("WARC-Payload-Digest", "sha256:", col("digest")),
        format_field("WARC-Profile", when(is_revisit, REVISIT_PROFILE)),
        format_field("WARC-Refers-To", "<", original["record_id"], ">"),
        format_field("WARC-Refers-To-Target-URI", original["url"]),
        format_field("WARC-Refers-To-Date", when(is_revisit, warc_date)),
        format_field("Page-ID", col("page_id")),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field("Content-Length", length("block")),
    )
    blocks = records.withColumn(
        "block", when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    )
    return blocks.select(
        "record_id",
        concat(warc_header, "block", lit(_BLANK_LINE.encode())).alias("record"),
    )


def _write_bundles(
    records: DataFrame, folder: StoragePath, frame_bytes: int, bundle_bytes: int
) -> None:
    """Write bundles through Spark's text sink, whose commit protocol discards failed and duplicate task attempts.

    The sink writes each row's bytes followed by the line separator. Every bundle ends in the same three bytes, which
    form one UTF-8 character. With those as the separator and one row per file, each file is exactly one bundle.
    """
    trailer = bundles.SEEKABLE_MAGIC[-3:]

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in bundles.make_bundles(_rows(batches), frame_bytes, bundle_bytes):
            yield pa.record_batch({"value": [bundle.removesuffix(trailer)]})

    packed = records.mapInArrow(pack_bundles, "value binary").select(
        col("value").cast("string")
    )
    packed.write.option("maxRecordsPerFile", 1).text(
        str(folder), compression="none", lineSep=trailer.decode()
    )
    for filename in folder.children():
        if (folder / filename).size():
            (folder / filename).move_to(
                folder / (filename.removesuffix(".txt") + SUFFIX)
            )


def _read_bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(f"{folder}/bundles")
    )
    return files.select(substring_index("path", "/", -1).alias("bundle"), "content")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _read_record_batches(
    file: pa.NativeFile, locations: Iterable[bundles.RecordLocation]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"record": records})
        for records in bundles.read_records_at(file, locations)
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(name: str, pattern: str = r"([^\r]*)") -> Column:
        return nullif(regexp_extract("header", f"\r\n{name}: {pattern}", 1), lit(""))

    text = col("record").cast("string")
    separator_length = len(_BLANK_LINE)
    body_start = octet_length(substring_index(text, _BLANK_LINE, 2)) + separator_length
    records = records.withColumns(
        {"header": substring_index(text, _BLANK_LINE, 1), "body_start": body_start}
    )
    block_end = (
        octet_length("header")
        + separator_length
        + extract_field("Content-Length").cast("int")
    )
    return records.select(
        extract_field("WARC-Record-ID", "<([^>]*)>").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").cast("bigint").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Payload-Digest", r"sha256:(\w+)").alias("payload_digest"),
        extract_field("WARC-Refers-To", "<([^>]*)>").alias("refers_to"),
        substring("record", col("body_start") + 1, block_end - col("body_start")).alias(
            "payload"
        ),
    )
