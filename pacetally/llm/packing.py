"""Pack documents into training sequences, using BM25 retrieval to place lexically similar documents together.

Token ids serve as the index terms, so each text is tokenized only once, and the corpus-wide statistics shared by all
shards are bounded by the vocabulary size.

Documents are sharded by their highest-weighted term to co-locate related documents; a term with too many documents for
one shard is spread across several. Within a shard, a seed document starts a window and queries the inverted index, and
unused documents fill the window in descending score order. The document that overflows is split, and its remainder
seeds the next window. Only the last window of a shard needs padding. Retrieval never crosses shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacetally.llm.tokens import broadcast_vocabulary
from pacetally.llm.workers import to_binary_array, flatten_bytes, concat_ranges
from pacetally.sources.scratch import cut_lineage

WINDOW_TOKENS = 2048
END_ID = 1
SHARD_TOKENS = 2_500_000
# Per-document overhead, in tokens, added when sizing shards so that a shard can't get too many tiny documents.
DOCUMENT_LOAD = 128
# Terms in more than this fraction of a shard's documents are faster to score as dense rows than as posting lists.
DENSE_SHARE = 1 / 16
K1, B = 1.2, 0.75
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "relevance double, ids binary"
)


class TermCounts:
    """Token ids for a batch of documents, with their distinct ``(doc, term, count)`` entries sorted by document."""

    def __init__(self, encoded: pa.Array, id_type: np.dtype):
        data, offsets = flatten_bytes(encoded)
        self.ids = data.view(id_type)
        self.edges = offsets // id_type.itemsize
        self.lengths = np.diff(self.edges)
        id_bits = 8 * id_type.itemsize
        doc_indices = np.arange(
            len(encoded),
            dtype=np.uint32 if len(encoded) < 1 << (32 - id_bits) else np.uint64,
        )
        pairs, self.count = np.unique(
            np.repeat(doc_indices << id_bits, self.lengths) | self.ids,
            return_counts=True,
        )
        self.doc = (pairs >> id_bits).astype(np.int32)
        self.term = pairs.astype(id_type)
        self.doc_edges = np.searchsorted(
            self.doc, np.arange(len(encoded) + 1, dtype=np.int32)
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per term (0 for terms in only one document) and mean document length."""

    idf: np.ndarray
    mean_length: float
    id_type: np.dtype

    def weights(self, terms: TermCounts) -> np.ndarray:
        """Return the BM25 weight of each ``(doc, term)`` pair."""
        tf = terms.count.astype(np.float32)
        length_norm = (K1 * (1 - B + B * terms.lengths / self.mean_length)).astype(
            np.float32
        )
        return self.idf[terms.term] * tf * (K1 + 1) / (tf + length_norm[terms.doc])


class InvertedIndex:
    """BM25-weighted posting lists for one shard."""

    def __init__(self, terms: TermCounts, statistics: CorpusStatistics):
        self._terms = terms
        self._sizes = np.bincount(terms.term)
        self._starts = np.cumsum(self._sizes) - self._sizes
        postings = np.argsort(terms.term, kind="stable")
        self._docs = terms.doc[postings]
        self._weights = statistics.weights(terms)[postings]
        dense_terms = np.flatnonzero(
            self._sizes > max(DENSE_SHARE * len(terms.lengths), 1)
        )
        self._rows = np.full(len(self._sizes), -1)
        self._rows[dense_terms] = np.arange(len(dense_terms))
        self._dense = np.zeros((len(dense_terms), len(terms.lengths)), np.float32)
        for row, start, size in zip(
            self._dense,
            self._starts[dense_terms],
            self._sizes[dense_terms],
            strict=True,
        ):
            row[self._docs[start : start + size]] = self._weights[start : start + size]

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using all the terms of ``seed_doc`` as the query."""
        query_terms = self._terms.term[
            slice(*self._terms.doc_edges[seed_doc : seed_doc + 2])
        ]
        dense_rows = self._rows[query_terms]
        sparse_terms = query_terms[dense_rows < 0]
        postings = concat_ranges(self._starts[sparse_terms], self._sizes[sparse_terms])
        sparse_scores = np.bincount(
            self._docs[postings], self._weights[postings], len(self._terms.lengths)
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW_TOKENS,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A piece covers
    ``length`` tokens from ``start``, stored as little-endian 32-bit ``ids``, at ``offset`` in its sequence.
    ``relevance`` is the BM25 score the document was selected with, or 0 if no related document was available.
    Sequence ids aren't consecutive.

    Null or empty text encodes to just ``end_id``. Rows with null or duplicate ids are still packed. Ties are broken by
    the smaller id, and the result is independent of input partitioning. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    id_type = vocabulary.value.id_type

    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        return vocabulary.value.encode(texts)

    ids = concat(tokenize("text"), lit(np.array(end_id, id_type).tobytes()))
    encoded = cut_lineage(docs.select(col("doc_id").cast("bigint"), ids.alias("ids")))
    statistics = spark.sparkContext.broadcast(
        _compute_corpus_statistics(encoded, vocabulary.value.size, id_type, end_id)
    )

    def pack(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = key[0].as_py() << 32
        for batch in _iter_shard_batches(batches, 2 * shard_tokens, id_type):
            pieces = _pack_shard(batch, statistics.value, window, sequence_id)
            sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return (
        _with_shard(encoded, statistics, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack, PIECE_SCHEMA)
    )


def build_training_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    return sequences.withColumn(
        "ids", rpad("ids", 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    )


def _compute_corpus_statistics(
    encoded: DataFrame, vocab_size: int, id_type: np.dtype, end_id: int
) -> CorpusStatistics:
    """Compute BM25 statistics, pre-aggregating per partition. The driver collects only one row per term."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(vocab_size, np.int64)
        term_freq = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts = TermCounts(batch["ids"], id_type)
            doc_freq += np.bincount(counts.term, minlength=vocab_size)
            term_freq += np.bincount(counts.term, counts.count, vocab_size).astype(
                np.int64
            )
        seen = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {"term": seen, "documents": doc_freq[seen], "tokens": term_freq[seen]}
        )

    partials = encoded.select("ids").mapInArrow(
        count_terms, "term bigint, documents bigint, tokens bigint"
    )
    terms, doc_freq, term_freq = map(
        np.asarray,
        partials.groupBy("term").sum("documents", "tokens").toArrow().columns,
    )
    n_docs = max(doc_freq[terms == end_id].sum(), 1)
    idf = np.zeros(vocab_size, np.float32)
    idf[terms] = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)) * (doc_freq > 1)
    return CorpusStatistics(idf, term_freq.sum() / n_docs, id_type)


def _with_shard(
    encoded: DataFrame, statistics: Broadcast, shard_tokens: int
) -> DataFrame:
    """Assign each document a ``shard`` by range-partitioning on its topic (its highest-weighted term).

    Each topic gets a contiguous range sized by its documents' total load. Documents are hashed to a position in their
    topic's range, and a new shard starts every ``shard_tokens`` positions.
    """

    @arrow_udf("bigint")
    def get_top_term(ids: pa.Array) -> pa.Array:
        terms = TermCounts(ids, statistics.value.id_type)
        # Non-negative floats sort the same as their bit patterns, so one max over packed keys finds weight and term.
        sort_keys = (
            statistics.value.weights(terms).view(np.int32).astype(np.int64) << 32
            | terms.term
        )
        return pa.array(
            np.maximum.reduceat(sort_keys, terms.doc_edges[:-1]) & 0xFFFFFFFF
        )

    load = floor(length("ids") / statistics.value.id_type.itemsize) + DOCUMENT_LOAD
    with_topic = encoded.withColumn("topic", get_top_term("ids"))
    # Safe to collect: the number of topics is bounded by the vocabulary size.
    topics = (
        with_topic.groupBy("topic")
        .agg(F.sum(load).alias("load"))
        .toArrow()
        .sort_by("topic")
    )
    loads = np.asarray(topics["load"])
    ranges = encoded.sparkSession.createDataFrame(
        topics.append_column("before", pa.array(np.cumsum(loads) - loads))
    )
    position = col("before") + pmod(xxhash64("doc_id", "ids"), "load")
    return with_topic.join(broadcast(ranges), "topic", "left").select(
        "doc_id", "ids", floor(position / shard_tokens).alias("shard")
    )


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], limit: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's rows as one batch, or as several if a heavily duplicated row pushes its load past ``limit``."""
    buffered, load = [], 0
    for batch in batches:
        if load > limit:
            yield pa.concat_batches(buffered)
            buffered, load = [], 0
        buffered.append(batch)
        load += batch["ids"].nbytes // id_type.itemsize + DOCUMENT_LOAD * len(batch)
    yield pa.concat_batches(buffered)


def _retrieval_order(
    index: InvertedIndex, lengths: list[int], window: int
) -> Iterator[tuple[int, float]]:
    """Yield each document's index and relevance score in packing order."""
    used = np.zeros(len(lengths), bool)
    scores, offset = np.zeros(len(lengths)), 0
    for _ in lengths:
        doc = int(scores.argmax())
        yield doc, scores[doc]
        used[doc], scores[doc] = True, -1
        starts_window = offset == 0 or offset + lengths[doc] >= window
        offset = (offset + lengths[doc]) % window
        if starts_window:
            scores = np.where(used, -1, index.scores(doc))


def _pack_shard(
    batch: pa.RecordBatch, statistics: CorpusStatistics, window: int, first_id: int
) -> pa.RecordBatch:
    batch = batch.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    terms = TermCounts(batch["ids"], statistics.id_type)
    ordered_docs = _retrieval_order(
        InvertedIndex(terms, statistics), terms.lengths.tolist(), window
    )
    order, relevance = map(np.array, zip(*ordered_docs, strict=True))

    data, offsets = flatten_bytes(batch["ids"].take(order))
    token_ids = data.view(statistics.id_type).astype("<u4")
    doc_offsets = offsets // statistics.id_type.itemsize
    boundaries = np.union1d(doc_offsets, np.arange(0, len(token_ids), window))
    starts = boundaries[:-1]
    doc_positions = np.searchsorted(doc_offsets, starts, side="right") - 1
    pieces = {
        "doc_id": batch["doc_id"].take(order[doc_positions]),
        "start": starts - doc_offsets[doc_positions],
        "length": np.diff(boundaries),
        "doc_tokens": terms.lengths[order[doc_positions]],
        "sequence_id": first_id + starts // window,
        "offset": starts % window,
        "relevance": relevance[doc_positions],
        "ids": to_binary_array(token_ids, boundaries),
    }
    return pa.record_batch(pieces)
