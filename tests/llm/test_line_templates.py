import itertools
from collections import defaultdict

from pacetally.llm.line_templates import recurring_templates, remove_recurring_lines
from pacetally.llm.queries import texts_without_boilerplate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_document_texts,
    with_substitutions,
)
from tests.support import assert_rows_equal, collect_sorted_rows

NAMES = ["ada", "bo", "cy", "di"]


def make_page(doc_id):
    boilerplate = [
        f"Posted by {NAMES[doc_id]} in the garden forum",
        f"Page {doc_id} of 1{doc_id}",
        "Back to top",
    ]
    return doc_id, "\n".join(
        [generate_text(doc_id, 20), *boilerplate, "", generate_text(-doc_id - 1, 9)]
    )


PAGES = [make_page(doc_id) for doc_id in range(4)]


def test_removes_lines_that_differ_only_in_variable_tokens(spark):
    cleaned = remove_recurring_lines(create_documents_df(spark, PAGES)).select(
        "doc_id", "text", "lines_removed"
    )
    assert_rows_equal(
        cleaned,
        [
            (
                doc_id,
                f"{generate_text(doc_id, 20)}\n\n{generate_text(-doc_id - 1, 9)}",
                3,
            )
            for doc_id in range(4)
        ],
    )


def test_templates_replace_variable_tokens_with_wildcards(spark):
    expected = [
        ("Posted by <*> in the garden forum", 4),
        ("Page <*> of <*>", 4),
        ("Back to top", 4),
    ]
    assert_rows_equal(recurring_templates(create_documents_df(spark, PAGES)), expected)


def test_keep_first_retains_long_passage_in_first_document(spark):
    passages = [
        with_substitutions(generate_text("passage", 60), [10 + i]) for i in range(3)
    ]
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id)}\n{passage}")
            for doc_id, passage in enumerate(passages)
        ],
    )
    cleaned = remove_recurring_lines(docs, keep_first=True).select("doc_id", "text")
    assert_rows_equal(
        cleaned,
        [
            (0, f"{generate_text(0)}\n{passages[0]}"),
            (1, generate_text(1)),
            (2, generate_text(2)),
        ],
    )


def test_preserves_edge_cases_duplicate_documents_and_lines_sharing_only_a_prefix(
    spark,
):
    same_prefix = [
        (doc_id, f"It was {generate_text(doc_id, 8)}\n{doc_id} 12 13")
        for doc_id in range(5)
    ]
    duplicates = [
        (doc_id, "Said twice here\nSaid twice here") for doc_id in range(10, 15)
    ]
    docs = create_documents_df(spark, same_prefix + duplicates + EDGE_CASE_TEXTS)
    assert_rows_equal(
        remove_recurring_lines(docs), [(*row, 0) for row in collect_sorted_rows(docs)]
    )


def find_similar_pairs(lines):
    """Yield ordered pairs of similar lines by brute force.

    After masking tokens that contain digits, similar lines have the same token count, the same first two tokens and
    equal tokens in at least 70% of positions.
    """
    buckets = defaultdict(list)
    for line in lines:
        tokens = [
            "<*>" if any(map(str.isdigit, token)) else token for token in line.split()
        ]
        buckets[len(tokens), *tokens[:2]].append((line, tokens))
    for bucket in buckets.values():
        for (line, tokens), (other, other_tokens) in itertools.permutations(bucket, 2):
            if 10 * sum(map(str.__eq__, tokens, other_tokens)) >= 7 * len(tokens):
                yield line, other


def test_removes_lines_shared_by_three_texts_and_retains_most_unique_lines(
    spark, medium_dir
):
    texts = dict(read_document_texts(medium_dir))
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in filter(str.strip, text.split("\n")):
            texts_by_line[line].add(text)
    remaining_lines = set()
    for doc_id, text, num_removed in collect_sorted_rows(
        texts_without_boilerplate(spark, medium_dir)
    ):
        lines = texts.pop(doc_id).split("\n")
        retained_lines = [line for line in lines if line in set(text.split("\n"))]
        assert (text, num_removed) == (
            "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
        remaining_lines.update(retained_lines)
    assert not texts
    assert not [line for line in remaining_lines if len(texts_by_line[line]) >= 3]
    assert not [
        line
        for line in remaining_lines
        if len(texts_by_line[line]) == 2 and len(line.split()) > 50
    ]
    unique_lines = {
        line for line, source_texts in texts_by_line.items() if len(source_texts) == 1
    }
    similar_pairs = [
        (line, other)
        for line, other in find_similar_pairs(texts_by_line)
        if line in unique_lines
    ]
    assert unique_lines - remaining_lines <= {line for line, _ in similar_pairs}
    passages = {
        line
        for line, other in similar_pairs
        if len(line.split()) > 50 and texts_by_line[line] != texts_by_line[other]
    }
    assert passages and not passages & remaining_lines
    unique_lines -= passages
    assert len(unique_lines & remaining_lines) >= 0.98 * len(unique_lines)


def count_removed_lines(spark, texts, **options):
    cleaned = remove_recurring_lines(
        create_documents_df(spark, enumerate(texts)), **options
    )
    return [
        count
        for _, count in sorted(
            collect_sorted_rows(cleaned.select("doc_id", "lines_removed"))
        )
    ]


def test_long_lines_are_compared_token_by_token(spark):
    edit_positions = [
        range(5, 100, 20),
        range(5, 100, 10),
        range(5, 95, 3),
        range(5, 98, 3),
    ]
    assert list(map(len, edit_positions)) == [5, 10, 30, 31]
    texts = [
        with_substitutions(generate_text(positions), positions, seed)
        for positions in edit_positions
        for seed in range(3)
    ]
    assert count_removed_lines(spark, texts) == [1] * 9 + [0] * 3


def test_detects_template_despite_frequent_dissimilar_lines(spark):
    names = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=3)]
    posts = [f"Posted by {name} in the garden forum" for name in names]
    assert count_removed_lines(
        spark,
        posts + [f"Posted by staff in the main office\n{name}" for name in NAMES[:2]],
    ) == ([1] * 1000 + [0] * 2)


def test_detects_template_despite_many_higher_ranked_lines_in_every_token_run(spark):
    line = generate_text("hidden", 20)
    shared_spans = [range(2, 9), range(7, 14), range(12, 20)]
    distractors = [
        with_substitutions(line, set(range(2, 20)) - set(shared_spans[i % 3]), i)
        for i in range(180)
    ]
    texts = [with_substitutions(line, [9], name) for name in NAMES[:3]] + [
        f"{distractor}\n{distractor}" for distractor in distractors
    ]
    assert count_removed_lines(spark, texts) == [1] * 3 + [0] * 180


def test_variants_similar_only_to_original_share_its_template(spark):
    lines = [generate_text(seed, 10) for seed in range(12)]
    texts = [
        with_substitutions(line, positions)
        for line in lines
        for positions in ([], [2, 3, 4], [7, 8, 9])
    ]
    assert count_removed_lines(spark, texts) == [1] * 36


def test_removes_long_passages_shared_by_two_distinct_texts(spark):
    pairs = [
        [generate_text("long", 51)] * 2,
        [
            generate_text("varied"),
            with_substitutions(generate_text("varied"), range(5, 100, 10)),
        ],
    ]
    passages = itertools.chain(*pairs, [generate_text("short", 50)] * 2)
    texts = [f"{generate_text(i)}\n{passage}" for i, passage in enumerate(passages)] + [
        generate_text("copied")
    ] * 2
    assert count_removed_lines(spark, texts) == [1, 1, 1, 1, 0, 0, 0, 0]
    assert count_removed_lines(spark, texts, keep_first=True) == [
        0,
        1,
        0,
        1,
        0,
        0,
        0,
        0,
    ]
