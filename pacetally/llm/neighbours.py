"""Approximate nearest neighbour search using multi-index hashing.

Vectors are quantized to binary codes with a learned rotation (Gong and Lazebnik, "Iterative Quantization", 2011). Each
code is split into m substrings, with one hash table per substring. Two codes less than m(r + 1) bits apart differ by at
most r bits in some substring, so probing every table to radius r retrieves every code within that Hamming distance
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). The candidates are then
re-ranked by exact distance.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one
(shard, block) pair. Closer neighbours need a smaller radius; on unclustered data, probing costs as much as a full scan.
"""

import math
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from pacetally.llm.corpus import bounded_sample
from pacetally.llm.workers import prepare_workers, concat_ranges

CODE_BITS = 256
SUBSTRING_BITS = 16
SUBSTRINGS = CODE_BITS // SUBSTRING_BITS
SAMPLE_ROWS = 4096
CALIBRATION_QUERIES = 200
ROTATION_STEPS = 20
TARGET_RECALL = 0.98
CANDIDATES_PER_RESULT = 8
SHARD_VALUES = 2 * 1024**2


@dataclass(frozen=True)
class BinaryCodes:
    """A learned binary quantizer. ``reach`` is the fraction of all codes that a query's Hamming ball must contain."""

    centre: np.ndarray
    rotation: np.ndarray
    reach: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, target_recall: float) -> "BinaryCodes":
        """Learn the rotation, then calibrate ``reach`` so that recall@k on the sample meets ``target_recall``."""
        centre = sample.mean(axis=0)
        rng = np.random.default_rng(0)
        components = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][
            :, -CODE_BITS:
        ]
        projected = (sample - centre) @ components
        rotation = np.linalg.qr(rng.standard_normal((CODE_BITS, components.shape[1])))[
            0
        ].T
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation), full_matrices=False
            )
            rotation = u @ vt
        quantizer = cls(centre, components @ rotation)

        codes, fractions = quantizer.encode(sample), []
        for row in rng.permutation(len(sample))[:CALIBRATION_QUERIES]:
            nearest = np.argsort(np.linalg.norm(sample - sample[row], axis=1))[
                1 : k + 1
            ]
            distances = hamming_distance(codes, codes[row])
            fractions.extend(
                np.searchsorted(np.sort(distances), distances[nearest], side="right")
                / len(sample)
            )
        return (
            replace(quantizer, reach=float(np.quantile(fractions, target_recall)))
            if fractions
            else quantizer
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint16
        )


def hamming_distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1)


@cache
def _bit_flip_masks(bits: int) -> np.ndarray:
    """Return all XOR masks that flip exactly ``bits`` bits of a substring."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << SUBSTRING_BITS)) == bits)


class SubstringTables:
    """One hash table per substring position, mapping substring values to a shard's row indices."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        buckets = self._slots(codes).ravel()
        self._rows = (np.argsort(buckets, kind="stable") // SUBSTRINGS).astype(np.int32)
        self._sizes = np.bincount(
            buckets, minlength=SUBSTRINGS << SUBSTRING_BITS
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def ball(self, code: np.ndarray, min_rows: int) -> np.ndarray:
        """Return the row indices in the smallest Hamming ball around ``code`` with at least ``min_rows`` rows."""
        unvisited = CODE_BITS + SUBSTRINGS
        distances = np.full(len(self._codes), unvisited, np.int16)
        for radius in range(SUBSTRING_BITS + 1):
            probes = (self._slots(code)[:, None] ^ _bit_flip_masks(radius)).ravel()
            probes = probes[self._sizes[probes] > 0]
            hits = self._rows[concat_ranges(self._starts[probes], self._sizes[probes])]
            hits = hits[distances[hits] == unvisited]
            distances[hits] = hamming_distance(self._codes[hits], code)
            in_range = np.flatnonzero(distances < SUBSTRINGS * (radius + 1))
            if len(in_range) >= min_rows:
                return in_range[
                    distances[in_range]
                    <= np.partition(distances[in_range], min_rows - 1)[min_rows - 1]
                ]
        return np.arange(len(self._codes))

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return np.arange(SUBSTRINGS) << SUBSTRING_BITS | codes


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest Euclidean neighbours.

    Both inputs need ``vec_id`` and ``embedding``. The quantizer is fitted on at most ``sample_rows`` vectors, but all
    vectors are indexed. Rows with the query's own id are excluded, and ties are broken by the smaller id.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or non-finite component, or
    doesn't have the most common dimension. For duplicate ids, the nearest vector is used. The result is empty if
    either input is empty.
    """
    prepare_workers(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim_counts = (
        vectors.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dim, n_vectors = dim_counts.first() or (1, 0)
    vectors, queries = (df.where(size("embedding") == dim) for df in (vectors, queries))
    sample = _to_embedding_matrix(
        bounded_sample(vectors, sample_rows, "vec_id").toArrow(), dim
    )
    quantizer = BinaryCodes.fit(
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, dim)),
        k,
        target_recall,
    )

    def count_partitions(n_rows: int) -> int:
        return max(1, math.ceil(n_rows * (dim + SUBSTRINGS) / shard_values))

    def assign_partitions(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        bucket = pmod(F.hash("vec_id"), lit(n_buckets))
        return df.withColumns(
            {
                hash_col: bucket,
                replica_col: explode(sequence(lit(0), lit(n_replicas - 1))),
            }
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, quantizer, k)

    n_shards = count_partitions(n_vectors)
    n_blocks = count_partitions(queries.count())
    vector_groups = assign_partitions(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    query_groups = assign_partitions(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    matches = vector_groups.cogroup(query_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    deduplicated = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.where(is_valid).select(
        col("vec_id").cast("bigint"), col("embedding").alias("embedding")
    )


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dim)
        .astype(np.float64)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, quantizer: BinaryCodes, k: int
) -> pa.Table:
    vectors = _to_embedding_matrix(shard, len(quantizer.centre))
    ids = shard["vec_id"].to_numpy()
    queries = _to_embedding_matrix(block, len(quantizer.centre))
    query_ids = block["vec_id"].to_numpy()
    tables = SubstringTables(quantizer.encode(vectors))
    min_candidates = max(
        CANDIDATES_PER_RESULT * k, math.ceil(quantizer.reach * len(ids))
    )
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, code in zip(
        query_ids, queries, quantizer.encode(queries), strict=True
    ):
        rows = tables.ball(code, min_candidates)
        rows = rows[ids[rows] != query_id]
        candidate_ids = ids[rows]
        distances = np.linalg.norm(vectors[rows] - query, axis=1)
        order = np.lexsort((candidate_ids, distances))
        top_k = order[
            np.sort(np.unique(candidate_ids[order], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )
