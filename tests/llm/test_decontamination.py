import itertools
import random
import re

import pytest

from pacetally.llm import corpus
from pacetally.llm.corpus import BENCHMARK
from pacetally.llm.decontamination import (
    DEFAULT_SEEDS,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_substitutions,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

BENCHMARK_ITEM = generate_text("item", 40)


def create_benchmark_df(spark, items):
    return with_conflicting_columns(create_df(spark, items, BENCHMARK.schema))


def overlaps_by_brute_force(text, item):
    windows = [
        [tokens[start : start + 13] for start in range(len(tokens) - 12)]
        for tokens in (text.split(), item.split())
    ]
    return any(
        sum(map(str.__ne__, left, right)) <= 3
        for left, right in itertools.product(*windows)
    )


def test_seed_masks_tolerate_any_three_substitutions():
    mask_pattern = re.compile(
        "|".join(mask.replace("0", ".") for mask in DEFAULT_SEEDS.masks)
    )
    for substituted in itertools.combinations(
        range(DEFAULT_SEEDS.window), DEFAULT_SEEDS.substitutions
    ):
        assert mask_pattern.search(
            "".join(
                "0" if i in substituted else "1" for i in range(DEFAULT_SEEDS.window)
            )
        )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    texts, items = (
        [" ".join(rng.choices("abc", k=rng.randint(13, 30))) for _ in range(n)]
        for n in (60, 12)
    )
    overlaps = find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    pairs = itertools.product(range(len(texts)), range(len(items)))
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if overlaps_by_brute_force(texts[doc_id], items[item_id])
    ]
    assert 10 < len(expected) < 300
    assert_rows_equal(overlaps.select("key.doc_id", "item_id").distinct(), expected)


def test_flags_contamination_despite_position_case_punctuation_and_substitutions(spark):
    short_item = generate_text("short", 8)
    texts = [
        (1, f"{generate_text(1, 30_000)} {BENCHMARK_ITEM}"),
        (2, BENCHMARK_ITEM.upper().replace(" ", ",\n")),
        (3, with_substitutions(BENCHMARK_ITEM, range(2, 40, 5))),
        (4, f"{generate_text(4)} {short_item}"),
        (6, with_substitutions(short_item, [4])),
        (5, with_substitutions(BENCHMARK_ITEM, range(0, 40, 3))),
        (8, with_substitutions(short_item, [2, 4])),
        (7, f"too short {generate_text(7)}"),
    ]
    items = create_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, short_item),
            (3, "too short"),
            (4, None),
            (5, ""),
        ],
    )
    contaminated = [
        (1, True, 1, 40),
        (2, True, 1, 40),
        (3, True, 1, 40),
        (4, True, 1, 8),
        (6, True, 1, 8),
    ]
    clean = [(doc_id, False, 0, 0) for doc_id, _ in texts[5:] + EDGE_CASE_TEXTS]
    assert_rows_equal(
        flag_contaminated(create_documents_df(spark, texts + EDGE_CASE_TEXTS), items),
        contaminated + clean,
    )


def test_finds_overlaps_across_benchmark_blocks_and_item_chunks(spark):
    items = [generate_text(i, 1100) for i in range(2)]
    texts = [(i, " ".join(item.split()[1015:1028])) for i, item in enumerate(items)]
    overlaps = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        block_words=1300,
    )
    assert_rows_equal(
        overlaps.select("key.doc_id", "item_id", "first_word", "end_word"),
        [(0, 0, 0, 13), (1, 1, 0, 13)],
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_drops_only_contaminated_rows_for_null_or_duplicate_ids(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", broadcast_keys)
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (None, BENCHMARK_ITEM),
            (9005, BENCHMARK_ITEM),
            (9005, BENCHMARK_ITEM),
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])),
        collect_sorted_rows(create_documents_df(spark, EDGE_CASE_TEXTS)),
    )


def test_empty_benchmark_flags_nothing(spark):
    assert_rows_equal(
        flag_contaminated(
            create_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            create_benchmark_df(spark, []),
        ),
        [(1, False, 0, 0)],
    )


def test_short_items_match_with_one_substitution_but_not_two(spark):
    items = [(size, generate_text(size, size)) for size in range(8, 13)]
    cases = [
        (size, positions)
        for size, _ in items
        for count in (1, 2)
        for positions in itertools.combinations(range(size), count)
    ]
    texts = [
        with_substitutions(generate_text(size, size), positions)
        for size, positions in cases
    ]
    overlaps = find_overlaps(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    expected = [
        (doc_id, size, 0, size)
        for doc_id, (size, positions) in enumerate(cases)
        if len(positions) == 1
    ]
    assert_rows_equal(
        overlaps.select("key.doc_id", "item_id", "first_word", "end_word"), expected
    )
