"""Queries that run each corpus operator with its production settings on the full tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from pacetally.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    is_held_out,
    read_table,
)
from pacetally.llm.decontamination import flag_contaminated
from pacetally.llm.licenses import BASE_PHRASES, scan_licenses
from pacetally.llm.line_templates import remove_recurring_lines
from pacetally.llm.minhash import MinHashScheme
from pacetally.llm.near_duplicates import near_duplicate_groups
from pacetally.llm.neighbours import nearest_neighbours
from pacetally.llm.packing import pack_documents
from pacetally.llm.quality import score_quality
from pacetally.llm.tokens import count_tokens
from pacetally.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from pacetally.llm.warc import read_archive, write_archive
from pacetally.sources.scratch import cut_lineage, scratch_path

TOKEN_LIMIT = 1024
QUERY_EVERY = 100


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return LABELS.read(spark, data_dir).where(~is_held_out())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some of its words replaced."""
    return flag_contaminated(
        read_table(spark, data_dir, DOCUMENTS), BENCHMARK.read(spark, data_dir)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth ``vec_id``."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % QUERY_EVERY == 0))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs in other documents."""
    return remove_recurring_lines(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, and the positions of MIT, Apache or GPL mentions."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["identity"]), lit(0.0)).alias("score"),
    )


BASE_LICENSE_PLACES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    counts = count_tokens(read_table(spark, data_dir, DOCUMENTS))
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles, and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), MinHashScheme(shingle_words=2)
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', first, second) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS first, unnest(words[2:]) AS second FROM texts)
    WHERE second IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences, with a checksum of its ids."""
    return with_checksums(pack_documents(read_table(spark, data_dir, DOCUMENTS)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's good-quality probability. ``held_out`` marks labels excluded from training."""
    scores = score_quality(
        read_table(spark, data_dir, DOCUMENTS), training_labels(spark, data_dir)
    )
    return scores.withColumn("held_out", is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. ``held_out`` marks labels excluded from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through a WARC archive and compute payload sizes and digests from the bytes read back."""
    archive_dir = scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, PAGES), archive_dir)
    payload_cols = (
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("digest"),
    )
    records = read_archive(spark, archive_dir).select(
        "record_id", "record_type", "page_id", "refers_to", *payload_cols
    )
    records = cut_lineage(records)
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("stored_in"),
        col("page_id").alias("stored_for"),
        "payload_bytes",
        "digest",
    )
    pages = records.select(
        "page_id", "record_type", coalesce("refers_to", "record_id").alias("stored_in")
    )
    return pages.join(responses, "stored_in", "left").select(
        "page_id",
        "payload_bytes",
        col("digest").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("stored_for")).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
