"""Corpus table definitions and helpers shared by all operators.

Operators read only the columns they need, so extra columns can have any name. Results are joined back to documents on
a composite key of id and text hash, so null or duplicate ids don't attach results to the wrong document.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, struct, xxhash64

from pacetally.session import get_total_cores
from pacetally.sources.dataset import StoredTable

DOCUMENTS = StoredTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = StoredTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = StoredTable("benchmark", "item_id bigint, text string")
PAGES = StoredTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = StoredTable("embeddings", "vec_id bigint, embedding array<float>")

SMALLEST_SPLIT_BYTES = 4 * 1024**2
FOLDS = 5
BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, data_dir: str, table: StoredTable) -> DataFrame:
    """Read a whole table, repartitioning it across all cores if it is too small for Spark to split."""
    rows = table.read(spark, data_dir)
    is_small = (
        table.size(spark, data_dir) < get_total_cores(spark) * SMALLEST_SPLIT_BYTES
    )
    return rows.repartition(get_total_cores(spark)) if is_small else rows


def row_key() -> Column:
    """Return a document's join key: its id and text hash. Using a struct makes the comparison null-safe."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the ``key`` column of ``keys``, preserving all columns.

    ``keys`` should be materialized, since it is counted before the anti join. Up to 500,000 keys (about 40 MB) are
    broadcast; larger sets use a shuffle hash join, which also shuffles the documents.
    """
    key_col = temp_column_name()
    keys_to_drop = keys.select(col("key").alias(key_col))
    keys_to_drop = keys_to_drop.hint(
        "broadcast" if keys_to_drop.count() <= BROADCAST_KEYS else "shuffle_hash"
    )
    return docs.join(keys_to_drop, row_key() == col(key_col), "left_anti")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set for evaluation, based on a hash of its id."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def bounded_sample(rows: DataFrame, limit: int, key_col: str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by the hash of ``key_col``."""
    bucket = pmod(xxhash64(key_col), lit(max(rows.count(), 1)))
    # Without the filter, every task would send ``limit`` rows to the final merge task.
    return rows.where(bucket < 2 * limit).orderBy(bucket, key_col).limit(limit)


def label_sample(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``(doc_id, label)`` for at most ``limit`` documents, with a broadcast hint.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 1.
    """
    valid = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid = valid.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return broadcast(
        bounded_sample(
            valid.groupBy("doc_id").agg(F.max("label").alias("label")), limit, "doc_id"
        )
    )
