import itertools
import random

import numpy as np
import pytest

from pacetally.llm.minhash import SKETCH_BITS, MinHashScheme
from pacetally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_substitutions,
)
from tests.support import assert_rows_equal, collect_sorted_rows

BIGRAM_SCHEME = MinHashScheme(shingle_words=2)


def groups_by_brute_force(texts, shingle_size):
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        }
        - {()}
        for words in word_lists
    ]
    roots = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarity_and_stay_within_max_distance(similarity):
    scheme = MinHashScheme(shingle_words=1)
    distances = []
    for start in range(0, 100_000, 500):
        texts = (
            make_number_text(start, start + 500),
            make_number_text(start, start + round(500 * similarity)),
        )
        _, sketches = scheme.summaries(
            np.stack([scheme.samples(scheme.shingles(text.encode())) for text in texts])
        )
        distances.append(
            np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum()
        )
    estimates = 1 + SKETCH_BITS / (4 * 384) * np.log1p(
        -2 * np.array(distances, float) / SKETCH_BITS
    )
    assert abs(estimates.mean() - similarity) < 0.005
    assert estimates.std() < 0.03
    assert max(distances) <= scheme.max_sketch_distance


@pytest.mark.parametrize("block_shingles", [2000, 500_000])
def test_groups_near_similarity_threshold_match_brute_force(spark, block_shingles):
    rng = random.Random(block_shingles)
    texts = [generate_text(seed, 60) for seed in range(6)]
    for seed in range(200):
        texts.append(
            with_substitutions(
                rng.choice(texts), rng.sample(range(60), rng.randint(2, 5)), seed
            )
        )
    texts += [
        f"{generate_text('shared', 80)} {generate_text(seed, rng.randint(5, 30))}"
        for seed in range(60)
    ]
    texts += [
        make_number_text(0, 11),
        make_number_text(0, 9),
        make_number_text(0, 7),
        "One",
        "one\n",
        "É é",
        "é é",
        "a b",
        "",
        " ",
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), BIGRAM_SCHEME, block_shingles
    )
    assert_rows_equal(groups, groups_by_brute_force(texts, 2))


def test_large_clusters_of_exact_and_near_duplicates_form_one_group_each(spark):
    near_duplicates = [
        with_substitutions(generate_text("near", 300), [i % 300], i)
        for i in range(1500)
    ]
    groups = near_duplicate_groups(
        create_documents_df(
            spark, enumerate([generate_text("exact")] * 1500 + near_duplicates)
        )
    )
    assert_rows_equal(groups.groupBy("component_id").count(), [(0, 1500), (1500, 1500)])


def test_keeps_one_full_row_per_group_and_rows_without_words_or_id(spark):
    duplicates = [
        (9100, generate_text("repeated", 30).upper()),
        (9101, with_substitutions(generate_text("long", 40_000), [39_000])),
    ]
    expected = collect_sorted_rows(
        create_documents_df(spark, dict.fromkeys(EDGE_CASE_TEXTS))
    )
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, EDGE_CASE_TEXTS + duplicates)),
        expected,
    )
