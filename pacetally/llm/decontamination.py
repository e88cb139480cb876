"""Detect benchmark contamination in training documents with spaced-seed hashing, using only DataFrame functions.

A document overlaps a benchmark item if they share a window of consecutive words, allowing a few substitutions. Fixed
masks select which positions to hash. Matching hashes produce a candidate hit, and the windows around each hit are then
verified word by word. Text is lowercased and tokenized into runs of letters and digits.

The benchmark is broadcast in size-limited blocks, with one corpus scan per block. Hashing, probing and verification
therefore all run in the task that reads a document, and only verified overlaps are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pacetally.functions.fields import with_pushdown_barrier
from pacetally.llm.corpus import row_key, drop_rows_by_key
from pacetally.sources.scratch import Workspace, cut_lineage

BLOCK_WORDS = 400_000
PASSAGE_WORDS = 1024


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and seed masks. Each mask hashes the positions marked 1.

    The default masks guarantee full recall: for any 3 substitutions in 13 words, at least one mask avoids them all.
    Items shorter than the window must match in full, with at most ``short_substitutions`` substitutions.
    ``short_masks`` cover cases the other masks miss in the shortest items. Items with fewer than ``min_item_words``
    words are ignored, as they are too short to indicate contamination.
    """

    masks: tuple[str, ...] = (
        "1101111",
        "11100111",
        "110101011",
        "10110010011",
        "111000001011",
    )
    window: int = 13
    substitutions: int = 3
    min_item_words: int = 8
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1011111", "1111101")

    def __post_init__(self) -> None:
        if not self.shortest <= self.min_item_words <= self.window <= 32:
            raise ValueError("expected shortest mask <= min_item_words <= window <= 32")

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``(key, item_id, first_word, end_word)`` for each document-item alignment that contains an overlap.

    The range ``[first_word, end_word)`` spans the alignment's first through last matching windows. ``key`` is the
    document's ``row_key``, so duplicate rows are reported once. Items with identical words are reported under their
    smallest id, and items over 1,024 words are reported per passage. Null, empty and too-short texts never match.
    """
    tokenized_docs = docs.select(row_key().alias("key"), _hash_words().alias("words"))
    with Workspace(docs.sparkSession, "benchmark") as workspace:
        passages = workspace.save(_split_into_passages(benchmark, seeds))
        if not passages.where(size("item_words") < seeds.window).isEmpty():
            seeds = replace(seeds, masks=(*seeds.masks, *seeds.short_masks))
        doc_seeds = _with_seeds(tokenized_docs, "words", "position", seeds)
        overlaps = []
        for block in _split_into_blocks(passages, max(block_words, PASSAGE_WORDS)):
            item_seeds = _with_seeds(
                block, "item_words", "item_position", seeds
            ).select("seed", "passage", "item_position")
            hits = doc_seeds.join(broadcast(item_seeds), "seed").join(
                broadcast(block), "passage"
            )
            overlaps.append(cut_lineage(_verify_hits(hits, seeds)))
    return reduce(DataFrame.union, overlaps)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item count and longest overlap in words for each row of ``docs``.

    An empty benchmark flags nothing, and empty ``docs`` produces an empty result.
    """
    overlap_stats = find_overlaps(docs, benchmark, seeds).groupBy("key")
    overlap_stats = overlap_stats.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(col("end_word") - col("first_word"))
        .cast("bigint")
        .alias("overlap_words"),
    )
    flagged = docs.select(row_key().alias("key")).join(overlap_stats, "key", "left")
    contaminated = col("n_items").isNotNull().alias("contaminated")
    count_cols = ["n_items", "overlap_words"]
    return flagged.select("key.doc_id", contaminated, *count_cols).fillna(0, count_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return drop_rows_by_key(docs, find_overlaps(docs, benchmark, seeds))


def _hash_words() -> Column:
    words = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return transform(words, lambda word: xxhash64(word))


def _split_into_passages(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Split items into deduplicated passages that overlap enough for every window to fit within one passage."""
    words = col("words")
    items = benchmark.select("item_id", _hash_words().alias("words")).where(
        size(words) >= seeds.min_item_words
    )
    last_start = greatest(size(words) - seeds.window + 1, lit(1))
    starts = sequence(lit(1), last_start, lit(PASSAGE_WORDS - seeds.window + 1))
    exploded = items.withColumn("start", explode(starts))
    grouped = exploded.groupBy(
        F.slice(words, col("start"), PASSAGE_WORDS).alias("item_words")
    )
    return grouped.agg(F.min("item_id").alias("item_id")).withColumn(
        "passage", xxhash64("item_words")
    )


def _split_into_blocks(passages: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Hash-partition passages into blocks, increasing the block count until none exceeds ``block_words`` words."""
    num_blocks = 1
    while True:
        block_id = pmod("passage", lit(num_blocks))
        block_sizes = passages.groupBy(block_id).agg(
            F.sum(size("item_words")).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_words:
            return (passages.where(block_id == i) for i in range(num_blocks))
        num_blocks = math.ceil(1.1 * num_blocks * max_size / block_words)


def _with_seeds(
    df: DataFrame, words_col: str, position_col: str, seeds: SpacedSeeds
) -> DataFrame:
    """Explode to one row per word position and mask, with a ``seed`` hash (null if the mask extends past the text)."""
    num_words = size(words_col)
    pos = col(position_col)

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            get(words_col, pos + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            pos + len(mask) <= num_words, xxhash64(lit(mask_index), *selected_words)
        )

    positions = when(
        num_words >= seeds.shortest, sequence(lit(0), num_words - seeds.shortest)
    )
    hashes = array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(seeds.masks))
    )
    return df.withColumn(position_col, explode(positions)).withColumn(
        "seed", explode(hashes)
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Check every window that could contain a hit's mask, and merge the matching windows per alignment."""
    doc_pos = col("position")
    item_pos = col("item_position")
    item_size = size("item_words")
    lookback = seeds.window - seeds.shortest
    match_bitmask = sum(
        when(
            get("words", doc_pos + offset) == get("item_words", item_pos + offset),
            1 << (offset + lookback),
        )
        .otherwise(0)
        .cast("bigint")
        for offset in range(-lookback, seeds.window)
    )
    windows = hits.withColumn("agreement", with_pushdown_barrier(match_bitmask))
    windows = windows.withColumn(
        "shift", explode(sequence(lit(0), least(doc_pos, item_pos, lit(lookback))))
    )

    start = doc_pos - col("shift")
    item_start = item_pos - col("shift")
    width = least(item_size, lit(seeds.window))
    num_matches = bit_count(
        expr(f"shiftright(agreement, {lookback} - shift)").bitwiseAND(
            (1 << seeds.window) - 1
        )
    )
    short_substitutions = min(seeds.short_substitutions, seeds.substitutions)
    min_matches = width - when(width == seeds.window, seeds.substitutions).otherwise(
        short_substitutions
    )
    verified = windows.where(
        (num_matches >= min_matches)
        & (start + width <= size("words"))
        & (item_start + width <= item_size)
    )
    alignments = verified.groupBy(
        "key", "item_id", "passage", (doc_pos - item_pos).alias("diagonal")
    )
    merged = alignments.agg(
        F.min(start).alias("first_word"), F.max(start + width).alias("end_word")
    )
    return merged.drop("passage", "diagonal")
