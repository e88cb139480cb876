import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacetally.llm.queries import token_counts
from pacetally.llm.tokens import Vocabulary, count_merges, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    read_document_texts,
)
from tests.support import assert_rows_equal, collect_sorted_rows

FRAGMENTS = [
    *"ab1.,'\"- \n\t\r\x00\x1c\x85  　é字😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    assert count_merges("", {}) == 0


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
    )
)
def test_token_counts_and_ids_match_reference_tokenizer(vocabulary, texts):
    expected = [reference_token_ids(text) for text in texts]
    batch = pa.array(texts, pa.string())
    assert vocabulary.count(batch).tolist() == [len(ids) for ids in expected]
    assert [
        np.frombuffer(ids, vocabulary.id_type).tolist()
        for ids in vocabulary.encode(batch).to_pylist()
    ] == expected


def test_count_tokens_handles_edge_cases_and_very_long_word(spark):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, (1, "ab" * 50_000)])
    assert_rows_equal(
        count_tokens(docs),
        [(*row, len(reference_token_ids(row[1]))) for row in collect_sorted_rows(docs)],
    )


def test_token_counts_query_matches_reference_tokenizer(spark, medium_dir):
    expected_counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in read_document_texts(medium_dir)
    ]
    assert_rows_equal(
        token_counts(spark, medium_dir),
        [(*row, row[2] > 1024) for row in expected_counts],
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
