import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from pacetally.llm.packing import pack_documents, build_training_sequences
from pacetally.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    read_document_texts,
)
from tests.support import assert_rows_equal, collect_sorted_rows

TOPICS = [
    "apple pear plum cherry grape melon",
    "engine wheel brake clutch pedal motor",
    "violin piano drum horn song",
]


def sequence_lengths(pieces):
    """Return each sequence's token count, asserting that its pieces are non-empty and contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_packs_every_token_exactly_once_with_minimal_padding(spark, medium_dir):
    token_ids = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in read_document_texts(medium_dir)
    }
    pieces = packed_pieces(spark, medium_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_packs_documents_by_topic_regardless_of_input_partitioning(spark):
    rng = random.Random(1)
    texts = [
        " " + " ".join(rng.choices(TOPICS[i % 3].split(), k=12)) for i in range(300)
    ]
    pieces = pack_documents(create_documents_df(spark, enumerate(texts)), window=64)
    topics_by_sequence = defaultdict(set)
    for piece in pieces.collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert sum(len(topics) > 1 for topics in topics_by_sequence.values()) <= 2
    assert_rows_equal(
        pack_documents(
            create_documents_df(spark, enumerate(texts)).repartition(5), window=64
        ),
        collect_sorted_rows(pieces),
    )


def test_packs_edge_cases_and_skewed_topic_across_shards_without_token_loss(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [(doc_id, "the same few words") for doc_id in range(1000)]
        + [(7, "one row")] * 500
    )
    pieces = pack_documents(
        create_documents_df(spark, texts), window=128, shard_tokens=10_000
    ).collect()
    token_counts = Counter(
        (piece.doc_id, token)
        for piece in pieces
        for token in np.frombuffer(piece.ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in texts
        for token in [*reference_token_ids(text), 1]
    )
    assert max(sequence_lengths(pieces)) == 128
    pieces_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.doc_tokens == 5
    )
    assert max(pieces_per_shard.values()) < 150


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    for text, padding in (("a b c", []), ("a b", [0] * 5)):
        (row,) = build_training_sequences(
            pack_documents(create_documents_df(spark, [(1, text)]), window=8), window=8
        ).collect()
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            *reference_token_ids(text),
            1,
            *padding,
        ]


def test_finds_neighbour_sharing_only_a_low_weight_term_with_seed_document(spark):
    high_weight_text = " " + generate_text("heavy", 40)
    texts = [f"{high_weight_text * 3} violin", " engine", high_weight_text, " violin"]
    pieces = (
        pack_documents(create_documents_df(spark, enumerate(texts)))
        .orderBy("offset")
        .collect()
    )
    assert [piece.doc_id for piece in pieces] == [0, 2, 3, 1]
