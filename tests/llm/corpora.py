"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pacetally.llm.corpus import DOCUMENTS
from tests.support import create_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "words",
    "position",
    "label",
    "line",
    "template",
    "ids",
    "count",
    "digest",
    "content",
    "node",
]


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int = 100) -> str:
    return " ".join(words(seed, num_words))


def with_substitutions(
    text: str, positions: Iterable[int], seed: object = "other"
) -> str:
    tokens = text.split(" ")
    for position in positions:
        (tokens[position],) = words((seed, position), 1)
    return " ".join(tokens)


def document_rows(texts: Iterable[tuple]) -> list[tuple]:
    """Build rows for the documents table from ``(doc_id, text)`` pairs."""
    return [
        (doc_id, text, text and "en", text and "web", text and len(text) or None)
        for doc_id, text in texts
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, document_rows(texts), DOCUMENTS.schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("the caller's") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(DOCUMENTS.path(data_dir))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(text: str | None) -> list[int]:
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


# Null, empty and blank texts, null ids, a duplicate row, an id with two texts, special characters and a very long text.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (None, generate_text("anonymous", 30)),
    (None, None),
    (9004, generate_text("repeated", 30)),
    (9004, generate_text("repeated", 30)),
    (9005, generate_text("one", 30)),
    (9005, generate_text("another", 30)),
    (-9006, "İ ß 字字\x00😀\r\n<|endoftext|>"),
    (9007, generate_text("long", 40_000)),
]
