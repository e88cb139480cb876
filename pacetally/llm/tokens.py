"""Count and encode tokens with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

Texts are split into chunks at boundaries that no token can span, and results are cached per chunk on each worker.
Special tokens in a text count as one token each, as in ``tokenizers``. No tokens are added, and there is no truncation
or padding.
"""

import heapq
import json
import os
import re
import string
from array import array
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from pacetally.llm.workers import (
    CACHE_MAX_KEY_LENGTH,
    ChunkedTexts,
    BoundedCache,
    prepare_workers,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = ".,;:!?"


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, which has one character per byte.

    Symbols are kept in a linked list, with adjacent pairs in a heap ordered by rank and then position. Entries
    invalidated by an earlier merge are skipped when popped, so a word of n bytes takes O(n log n).
    """
    symbols: list[str | None] = [*word, None]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 2))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, zip(word, word[1:])))
        if rank is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left], symbols[right] = symbols[left] + symbols[right], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heapq.heappush(heap, (rank, first))
    return n_merges


class Vocabulary:
    """A byte-level BPE tokenizer. Only its JSON definition is broadcast; workers build their lookup tables lazily."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        is_plain = (
            model["type"] == "BPE"
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
        )
        options = [
            config["normalizer"],
            splitter.get("add_prefix_space"),
            model["dropout"],
            model.get("ignore_merges"),
        ]
        options += [
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        ]
        if (
            not is_plain
            or any(options)
            or any(
                re.search(rf"[\s{_PUNCTUATION}]", token["content"]) for token in added
            )
        ):
            raise ValueError(
                "expected plain byte-level BPE, without a normalizer or a prefix space"
            )
        self._definition = definition
        self._special = {token["content"]: token["id"] for token in added}
        self.size = 1 + max(*model["vocab"].values(), *self._special.values())
        self.id_type = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Read a file on the machine that starts the job; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            return cls(file.read())

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._definition,)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count each text's tokens as initial symbols minus merges, without looking up token ids."""
        chunks = ChunkedTexts(texts, self._safe_cuts)
        return chunks.totals(np.array(self._counts.of_all(chunks.distinct), np.int64))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of an ``id_type`` array."""
        chunks = ChunkedTexts(texts, self._safe_cuts)
        return chunks.joined(self._ids.of_all(chunks.distinct))

    def _safe_cuts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a mask of chunk boundaries consistent with ``SPLIT_PATTERN``.

        Boundaries fall before the last space or newline of a whitespace run, and between a letter and punctuation.
        """
        is_ordinary = ~_byte_table(
            bytes(range(33))
            + _MULTIBYTE_SPACE_LEAD_BYTES
            + bytes(s.encode()[0] for s in self._special)
        )
        left = data[:-1]
        right = data[1:]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = (
            ((left == ord(" ")) | (left == ord("\n")))
            & is_ordinary[right]
            & ~is_text_start[1:]
        )
        before_punctuation = np.flatnonzero(_byte_table(_PUNCTUATION.encode())[right])
        is_boundary[before_punctuation + 1] = _byte_table(
            string.ascii_letters.encode()
        )[left[before_punctuation]]
        return is_boundary

    @cached_property
    def _counts(self) -> BoundedCache:
        merges = json.loads(self._definition)["model"]["merges"]
        ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_pattern = self._special_pattern()

        def count(chunk: str) -> int:
            parts = special_pattern.split(chunk)
            words = (word for part in parts for word, _ in pre_tokenize(part))
            return (
                len(parts)
                - 1
                + sum(len(word) - count_merges(word, ranks) for word in words)
            )

        return BoundedCache(count)

    @cached_property
    def _ids(self) -> BoundedCache:
        """Cached token ids per chunk. Ordinary words use ``tiktoken``, which gives the same ids with less overhead."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        symbol_to_byte = _symbol_bytes()
        special_pattern = self._special_pattern()
        type_code = self.id_type.char
        tokens = (
            (token, token_id)
            for token, token_id in tokenizer.get_vocab().items()
            if token not in self._special
        )
        ranks = {
            bytes(map(symbol_to_byte.get, token)): token_id
            for token, token_id in tokens
        }
        fast_encoder = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(chunk: str) -> bytes:
            if (
                len(chunk) <= CACHE_MAX_KEY_LENGTH
                and chunk.strip().isprintable()
                and not special_pattern.search(chunk)
            ):
                return array(type_code, fast_encoder.encode_ordinary(chunk)).tobytes()
            return array(
                type_code, tokenizer.encode(chunk, add_special_tokens=False).ids
            ).tobytes()

        return BoundedCache(encode)

    def _special_pattern(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )


def _byte_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _symbol_bytes() -> dict[str, int]:
    """Map byte-level BPE symbols to bytes.

    Visible Latin-1 characters represent themselves; the remaining bytes use consecutive code points from U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a ``Vocabulary`` and broadcast it, so that executors don't need a copy of the file."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Vocabulary.from_file(path))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``n_tokens`` column in ``docs``, without a shuffle.

    Null and empty texts have zero tokens. Only ``text`` is read, so null ids and duplicate rows are preserved.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.value.count(texts), pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
