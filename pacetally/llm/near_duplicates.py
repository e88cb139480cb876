"""Group near-duplicate documents: find candidates by MinHash LSH, filter by odd sketch, and verify by exact Jaccard.

Groups are the connected components of the similarity graph, computed without materializing all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one other: the nearest of its buckets' most central members. This connects a cluster of
   near-duplicates of any size in linear work.
3. Buckets that still span multiple components are searched exhaustively, in tiles of bounded size. Nodes in the same
   component are not compared, and each tile emits only the links that merge components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacetally.llm.corpus import temp_column_name, row_key, drop_rows_by_key
from pacetally.llm.minhash import SKETCH_WORDS, MinHashScheme
from pacetally.llm.workers import prepare_workers, concat_ranges
from pacetally.operators.graphs import connected_components
from pacetally.sources.scratch import Workspace, cut_lineage

DEFAULT_SCHEME = MinHashScheme()
BLOCK_SHINGLES = 500_000
# Fixed per-member overhead added to its shingle count, which limits how many tiny documents fit in a block.
MEMBER_LOAD = 256
SKETCH_BATCH_ROWS = 2048
_SKETCH_SCHEMA = (
    "key struct<doc_id bigint, text_hash bigint>, n_shingles bigint, digest binary, "
    "buckets array<bigint>, sketch array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true for rows with that id.
    Null, empty and blank texts are never linked. Rows with a null id are not linked either; they are kept and have a
    null component. Rows that share an id are grouped independently, each by its own text.
    """
    groups = _compute_duplicate_groups(docs, scheme, block_shingles)
    return groups.select(
        "key.doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each group's representative row with all its columns, deduplicating rows with the same id and text."""
    key_counts = (
        _compute_duplicate_groups(docs, scheme, BLOCK_SHINGLES)
        .groupBy("key", _is_representative().alias("kept"))
        .count()
    )
    duplicate_keys = cut_lineage(key_counts.where("count > 1 OR NOT kept"))
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    key_col = temp_column_name()
    keys_to_restore = duplicate_keys.where("kept").select(col("key").alias(key_col))
    if keys_to_restore.isEmpty():
        return unique_docs
    return unique_docs.union(
        cut_lineage(
            docs.join(keys_to_restore, row_key() == col(key_col))
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    )


def _is_representative() -> Column:
    return col("key.doc_id").eqNullSafe(col("component_id"))


def _compute_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme, block_shingles: int
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = texts.select(row_key().alias("key"), col("text").cast("binary"))
    with Workspace(docs.sparkSession, "near_duplicates") as workspace:
        sketches = workspace.save(_compute_sketches(texts, scheme))
        by_digest = sketches.where(col("digest").isNotNull()).groupBy(
            "digest", "buckets", "sketch"
        )
        nodes = workspace.save(
            by_digest.agg(F.min("key").alias("key")).withColumn(
                "node", monotonically_increasing_id()
            )
        )

        candidates = workspace.save(_find_candidates(nodes, texts, scheme, workspace))
        roots = _find_tree_roots(
            _link_to_bucket_centres(candidates, scheme, workspace), workspace
        )
        cross_links = workspace.save(
            _find_cross_component_links(
                candidates, roots, scheme, block_shingles, workspace
            )
        )
        if not cross_links.isEmpty():
            merged_roots = connected_components(cross_links)
            roots = workspace.save(
                _jump_pointers(roots, merged_roots).drop("moved").union(merged_roots)
            )

        node_roots = nodes.join(roots, "node", "left").select(
            "digest", "key", coalesce("root", "node").alias("root")
        )
        component_ids = workspace.save(
            node_roots.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
        )
        digest_components = node_roots.join(component_ids, "root").select(
            "digest", "component_id"
        )
        linkable_docs = sketches.join(digest_components, "digest").select(
            "key", "n_shingles", "component_id"
        )
        unlinkable_docs = sketches.where(col("digest").isNull()).select(
            "key", "n_shingles", "key.doc_id"
        )
        return cut_lineage(linkable_docs.union(unlinkable_docs))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Compute each text's band keys, odd sketch and shingle set ``digest``, which is null if it cannot be linked."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = [scheme.shingles(text) for text in batch["text"].to_pylist()]
        buckets, sketches = scheme.summaries(
            np.stack([scheme.samples(shingles) for shingles in shingle_sets])
        )
        columns = {
            "key": batch["key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": _to_list_array(buckets),
            "sketch": _to_list_array(sketches),
        }
        return pa.record_batch(columns)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                sketch_batch(batch.slice(i, SKETCH_BATCH_ROWS))
                for i in range(0, len(batch), SKETCH_BATCH_ROWS)
            )

    can_link = (col("n_shingles") > 0) & col("key.doc_id").isNotNull()
    return texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA).withColumn(
        "digest", when(can_link, col("digest"))
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme, workspace: Workspace
) -> DataFrame:
    """Return the nodes that may have a link, with their shared ``buckets``, full ``shingles`` and ``centrality``.

    Uses prefix filtering. A linked pair shares more than ``spare_bands`` buckets and all nodes rank buckets in the same
    order, so each node can drop that many of its largest and the pair still shares its smallest common bucket. This
    prunes the large buckets caused by a common passage in otherwise dissimilar documents.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.join(
        workspace.save(members.groupBy("bucket").count().where("count > 1")), "bucket"
    ).groupBy("node")
    shared_buckets = shared_buckets.agg(
        F.sum("count").alias("centrality"),
        sort_array(collect_list(struct("count", "bucket"))).alias("ranked"),
    )
    prefix_len = size("ranked") - scheme.spare_bands
    pruned = shared_buckets.where(prefix_len > 0).select(
        "node", "centrality", F.slice("ranked.bucket", 1, prefix_len).alias("buckets")
    )

    @arrow_udf("array<bigint>")
    def compute_shingles(values: pa.Array) -> pa.Array:
        return pa.array(
            [scheme.shingles(text).view(np.int64) for text in values.to_pylist()],
            pa.list_(pa.int64()),
        )

    candidates = texts.join(
        pruned.join(nodes.select("node", "key", "sketch"), "node"), "key"
    ).dropDuplicates(["key"])
    return candidates.select(
        "node",
        "centrality",
        "buckets",
        "sketch",
        compute_shingles("text").alias("shingles"),
    )


def _link_to_bucket_centres(
    candidates: DataFrame, scheme: MinHashScheme, workspace: Workspace
) -> DataFrame:
    """Return at most one verified link per node, to the nearest of its bucket centres by sketch distance."""
    members = candidates.select(
        "centrality", "node", "sketch", explode("buckets").alias("bucket")
    )
    centres = workspace.save(
        members.groupBy("bucket").agg(
            F.max(struct("centrality", "node"))["node"].alias("centre")
        )
    )
    candidate_pairs = (
        members.drop("sketch")
        .join(centres, "bucket")
        .where("node != centre")
        .select("node", "centre")
        .distinct()
    )

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        centre_values = candidates.select(
            col("node").alias("centre"), col(column).alias("other")
        )
        return pairs.join(candidates.select("node", column), "node").join(
            centre_values, "centre"
        )

    distance = sum(
        bit_count(col("sketch")[i].bitwiseXOR(col("other")[i]))
        for i in range(SKETCH_WORDS)
    )
    filtered_pairs = join_pair_values(candidate_pairs, "sketch").where(
        distance <= scheme.max_sketch_distance
    )
    nearest = filtered_pairs.groupBy("node").agg(
        min_by("centre", distance).alias("centre")
    )
    sizes = (
        size(value).cast("bigint")
        for value in (array_intersect("shingles", "other"), "shingles", "other")
    )
    return (
        join_pair_values(nearest, "shingles")
        .where(scheme.is_link(*sizes))
        .select("node", "centre")
    )


def _find_tree_roots(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` by pointer jumping. Links to more central nodes form trees; each jump halves the depth."""
    pointers = workspace.save(links.toDF("node", "root"))
    while True:
        updated = workspace.save(_jump_pointers(pointers, pointers))
        pointers = updated.drop("moved")
        if updated.where("moved").isEmpty():
            return pointers


def _jump_pointers(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each ``root`` in ``pointers`` with its parent in ``parents``, if any, and flag those rows as ``moved``."""
    joined = pointers.join(parents.toDF("root", "next"), "root", "left")
    return joined.select(
        "node",
        coalesce("next", "root").alias("root"),
        col("next").isNotNull().alias("moved"),
    )


def _find_cross_component_links(
    candidates: DataFrame,
    roots: DataFrame,
    scheme: MinHashScheme,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Return enough verified links, as pairs of roots, to merge all components that are linked within a bucket.

    Buckets are pooled by the component of their most central member, so a shingle set is shuffled once per pool rather
    than once per band. Each pool is hash-partitioned into blocks: first the nodes external to that component
    (``guests``), then its own members (``hosts``). Tiles pair each external block with itself and all later blocks.
    """
    root = col("root")
    block = col("block")
    n_external_blocks = col("guests")
    labelled = candidates.select(
        "node", "centrality", "buckets", (size("shingles") + MEMBER_LOAD).alias("load")
    )
    labelled = workspace.save(
        labelled.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    members = labelled.select(
        "node", "root", "centrality", "load", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.max(struct("centrality", "root"))["root"].alias("pool"),
        (F.min(root) != F.max(root)).alias("is_mixed"),
    )
    pooled = members.join(workspace.save(buckets.where("is_mixed")), "bucket").select(
        "pool", "node", "root", "load"
    )
    pooled = workspace.save(pooled.distinct())

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load"))) / block_shingles)

    is_external = root != col("pool")
    node_hash = xxhash64("node")
    block_counts = workspace.save(
        pooled.groupBy("pool").agg(
            count_blocks(is_external).alias("guests"),
            count_blocks(~is_external).alias("hosts"),
        )
    )
    block_id = when(is_external, pmod(node_hash, n_external_blocks)).otherwise(
        n_external_blocks + pmod(node_hash, "hosts")
    )
    max_partner_id = (
        when(is_external, n_external_blocks + col("hosts")).otherwise(n_external_blocks)
        - 1
    )
    assignments = pooled.join(block_counts, "pool").join(
        candidates.select("node", "sketch", "shingles"), "node"
    )
    assignments = assignments.withColumns(
        {"block": block_id, "partner": explode(sequence(lit(0), max_partner_id))}
    )
    tiles = assignments.withColumns(
        {"low": least(block, "partner"), "high": greatest(block, "partner")}
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, scheme)

    tiles = tiles.select(
        "pool", "low", "high", "block", "root", "sketch", "shingles"
    ).groupBy("pool", "low", "high")
    return tiles.applyInArrow(find_links, "node bigint, root bigint")


def _search_tile(tile: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Find links between two blocks or within one. Components are merged once linked and are not compared again."""
    roots = tile["root"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SKETCH_WORDS)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    encoded = shingle_sets.flatten().dictionary_encode()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingle_ids = encoded.indices.to_numpy()
    offsets = np.cumsum(sizes) - sizes
    last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_same_block = tile["low"][0] == tile["high"][0]
    links = []
    for i, row in enumerate(low_rows):
        candidates = high_rows[i + 1 :] if is_same_block else high_rows
        candidates = candidates[roots[candidates] != roots[row]]
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            <= scheme.max_sketch_distance
        ]
        if not len(candidates):
            continue
        last_seen_in[shingle_ids[offsets[row] : offsets[row] + sizes[row]]] = row
        is_shared = (
            last_seen_in[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
        )
        linked_roots = np.unique(
            roots[
                candidates[
                    scheme.is_link(intersection_sizes, sizes[row], sizes[candidates])
                ]
            ]
        )
        links += [(root, roots[row]) for root in linked_roots]
        roots[np.isin(roots, linked_roots)] = roots[row]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )
