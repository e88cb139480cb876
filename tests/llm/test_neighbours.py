import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pacetally.llm.corpus import EMBEDDINGS
from pacetally.llm.neighbours import (
    SUBSTRINGS,
    SubstringTables,
    hamming_distance,
    nearest_neighbours,
)
from pacetally.llm.queries import nearest_embeddings
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def compute_recall(results, ids, vectors):
    """Return recall@10 against brute-force search, asserting that the scores are exact and correctly ordered."""
    hits = []
    for query_id in sorted({row[0] for row in results}):
        distances = dict(
            zip(
                ids,
                np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1),
                strict=True,
            )
        )
        del distances[query_id]
        neighbours = [
            (score, vec_id)
            for row_query_id, _, vec_id, score in results
            if row_query_id == query_id
        ]
        assert neighbours == sorted(neighbours) and len(neighbours) == 10
        assert all(
            math.isclose(score, distances[vec_id], rel_tol=1e-12)
            for score, vec_id in neighbours
        )
        hits += [
            vec_id
            in sorted(distances, key=lambda other_id: (distances[other_id], other_id))[
                :10
            ]
            for _, vec_id in neighbours
        ]
    return np.mean(hits)


@pytest.mark.parametrize("wanted", [1, 20, 400, 900])
def test_probing_retrieves_every_code_within_hamming_radius(wanted):
    rng = np.random.default_rng(wanted)
    bits = rng.random((600, 16 * SUBSTRINGS)) < rng.uniform(0, 0.5, (600, 1))
    codes = np.packbits(bits, axis=1).view(np.uint16)
    distances = hamming_distance(codes, codes[0])
    radius = np.sort(distances)[min(wanted, 600) - 1]
    assert (
        sorted(SubstringTables(codes).ball(codes[0], wanted))
        == np.flatnonzero(distances <= radius).tolist()
    )


def test_recall_on_stored_embeddings(spark, large_dir):
    table = pq.read_table(EMBEDDINGS.path(large_dir))
    ids = table["vec_id"].to_pylist()
    results = collect_sorted_rows(nearest_embeddings(spark, large_dir))
    assert {row[0] for row in results} == {
        vec_id for vec_id in ids if vec_id % 100 == 0
    }
    assert compute_recall(results, ids, np.array(table["embedding"].to_pylist())) >= 0.9


def test_recall_across_shards_and_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(30, 24)).repeat(100, axis=0)
        + 0.3 * rng.normal(size=(3000, 24))
    ).astype("f4")
    vectors[::3] = vectors[0]
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS.schema)
    results = nearest_neighbours(
        embeddings,
        embeddings.where("vec_id % 5 = 0"),
        sample_rows=1000,
        shard_values=20_000,
    )
    results = collect_sorted_rows(results.where("query_id % 50 = 0"))
    assert compute_recall(results, list(range(3000)), vectors.astype(float)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [1.0, 1.0]),
        (4, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])],
            EMBEDDINGS.schema,
        )
    )
    results = nearest_neighbours(
        embeddings, embeddings.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(results, [(0, 1, 4, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)])
