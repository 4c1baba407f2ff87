"""Near-duplicate clustering using MinHash LSH with tensored banding, verified on full shingle sets.

Each text gets two collections of ``m`` half keys. Each pair of halves is the key for one hash table,
so ``m * m`` tables need minhashes for only ``2 * m`` halves (Andoni and Indyk, 2006). Texts that
share a key are candidates. The full set of candidate pairs is never materialized:

1. Identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. The buckets of ``m`` tables are split into blocks, in which each node samples a few neighbors that
   pass the bitmap filter. The verified pairs connect most of a cluster in linear time, because a
   random k-out subgraph leaves few edges between its components (Holm et al., 2019).
3. In hot buckets (larger than one block) that still have multiple components, nodes are compared with
   the most representative node, and pairs ruled out by their rare shingles are pruned (see ``crowds``).
4. In the buckets of all tables that still have multiple components, nodes outside the largest one are
   compared with all other nodes, block by block. This finds every edge that could change a cluster.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.llm.crowds import (
    find_hubs,
    pair_with_hubs,
    find_rare_buckets,
    separate_outliers,
    with_size_bound,
)
from pawledger.llm.frames import (
    bloom_filter_join,
    map_batches,
    text_column,
    with_computed_columns,
    with_join_key,
    with_bloom_filter_flag,
)
from pawledger.llm.shingles import (
    SimilarityConfig,
    compute_half_keys,
    difference_lower_bounds,
    parity_bitmap,
    shingle_sets,
)
from pawledger.llm.words import HASH_MULTIPLIER, mix_hash, iter_text_slices
from pawledger.operators.columns import with_columns, make_unique_names
from pawledger.operators.components import connected_components
from pawledger.operators.relational import aggregate_by
from pawledger.session import run_concurrently
from pawledger.storage.scratch import materialize

BLOCK_NODES = 256
INITIAL_PAIRS_PER_NODE = 2
PAIRS_PER_BATCH = 2**16
NO_TABLE = -1


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Text is tokenized on ASCII whitespace, and only A to Z are lowercased.

    Null or blank text has no shingles and matches nothing. A row with a null id also matches nothing;
    it is kept, with a null component. Duplicate input rows are all returned, and different texts
    with the same id are evaluated independently. Other columns are ignored, and empty input
    produces an empty result.
    """
    return _cluster_documents(documents, similarity, key, text, block_nodes).drop(
        "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    join_key, flag_col = make_unique_names(["row", "doubt"], documents.columns)
    clustered_df = _cluster_documents(documents, similarity, key, text, BLOCK_NODES)
    counts_df = aggregate_by(
        clustered_df,
        ["doc_id", "fingerprint"],
        kept="bool_and(kept)",
        copies="count(*)",
    )
    duplicates_df = materialize(counts_df.filter("NOT kept OR copies > 1"))
    dropped_df = duplicates_df.filter("NOT kept").selectExpr(
        f"struct(doc_id, fingerprint) AS {join_key}"
    )

    keyed_df = with_join_key(
        documents, join_key, F.struct(*_document_key_columns(key, text))
    )
    flagged_df = with_bloom_filter_flag(
        keyed_df, key, duplicates_df.select("doc_id"), flag_col
    )
    deduplicated_df = (
        flagged_df.filter(flag_col)
        .join(dropped_df, join_key, "left_anti")
        .dropDuplicates([join_key])
    )
    return (
        flagged_df.filter(f"NOT {flag_col}")
        .unionByName(deduplicated_df)
        .drop(join_key, flag_col)
    )


def _document_key_columns(key: str, text: str) -> tuple[Column, Column]:
    """Return the ``doc_id`` column and a ``fingerprint`` that distinguishes different texts with the same id."""
    doc_id = F.col(identifier(key)).cast("long")
    return doc_id.alias("doc_id"), F.xxhash64(doc_id, text_column(text)).alias(
        "fingerprint"
    )


def _cluster_documents(
    documents: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    block_nodes: int,
) -> DataFrame:
    texts_df = documents.select(
        *_document_key_columns(key, text), text_column(text).alias("text")
    )
    signatures_df = materialize(
        _summarize_shingle_sets(texts_df, similarity).drop("text")
    )
    eligible_df = signatures_df.filter("size > 0 AND doc_id IS NOT NULL")
    signature_aggs = {
        name: f"any_value({name})" for name in ("size", "halves", "bitmap")
    }
    distinct_sets_df = aggregate_by(
        eligible_df,
        ["digest"],
        origin="min(struct(doc_id, fingerprint))",
        **signature_aggs,
    )
    # Materialize the node ids before they are read so that a task retry cannot change them.
    nodes = materialize(
        with_columns(distinct_sets_df, node="monotonically_increasing_id()")
    )

    components_df = _find_components(nodes, texts_df, similarity, block_nodes)
    min_ids_df = materialize(
        aggregate_by(components_df, ["component"], smallest="min(origin.doc_id)")
    )
    labeled_df = nodes.join(
        components_df.drop("origin").join(min_ids_df, "component"), "node", "left"
    )
    digest_labels_df = labeled_df.selectExpr(
        "digest", "coalesce(smallest, origin.doc_id) AS smallest"
    )
    clustered_df = signatures_df.join(digest_labels_df, "digest", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "size AS n_shingles",
        "if(smallest < doc_id, smallest, doc_id) AS component_id",
    )
    return with_columns(clustered_df, kept="doc_id <=> component_id")


def _summarize_shingle_sets(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarize_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.shingle_words)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return [
            list(map(len, sets)),
            digests,
            list(compute_half_keys(sets, similarity)),
            list(map(parity_bitmap, sets)),
        ]

    return with_computed_columns(
        texts_df,
        "text",
        summarize_batch,
        "size long, digest binary, halves array<long>, bitmap binary",
    )


def _find_components(
    nodes: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return ``node``, its source row key (``origin``) and ``component`` for every node that may share a bucket."""
    candidates_df = materialize(
        _filter_shared_half_keys(nodes, similarity.collection_size)
    )

    def sample_initial_pairs() -> DataFrame:
        diagonal_df = _build_bucket_keys(candidates_df).filter(
            f"table.second - table.first = {similarity.collection_size}"
        )
        members = bloom_filter_join(
            diagonal_df, _find_unresolved_buckets(diagonal_df, block_nodes), "bucket"
        )
        blocks_df = with_columns(
            members, block="pmod(xxhash64(bucket, node), outer_blocks)"
        )
        proposed_df = _generate_candidate_pairs(
            with_columns(blocks_df, met="block"),
            candidates_df,
            similarity,
            exhaustive=False,
        )
        rank_expr = "row_number() OVER (PARTITION BY a ORDER BY xxhash64(a, b), b)"
        sampled_df = with_columns(proposed_df.distinct(), choice=rank_expr).filter(
            f"choice <= {INITIAL_PAIRS_PER_NODE}"
        )
        distinct_pairs_df = sampled_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        return materialize(
            with_columns(distinct_pairs_df, component_a="a", component_b="b")
        )

    def load_candidate_texts() -> DataFrame:
        origins_df = candidates_df.selectExpr(
            "node", "origin.doc_id AS origin_id", "origin.fingerprint"
        )
        matched_df = bloom_filter_join(texts_df, origins_df, "fingerprint").filter(
            "doc_id = origin_id"
        )
        return materialize(matched_df.select("node", "text").distinct())

    pairs_df, texts_df = run_concurrently(
        nodes.sparkSession, sample_initial_pairs, load_candidate_texts
    )
    candidates_df = _merge_components(
        candidates_df, _verify_pairs(pairs_df, texts_df, similarity)
    )

    candidates_df, members = _reduce_hot_buckets(
        candidates_df, texts_df, similarity, block_nodes
    )
    pairs_df = materialize(
        _generate_candidate_pairs(
            _covering_tiles(members), candidates_df, similarity, exhaustive=True
        )
    )
    if not pairs_df.isEmpty():
        candidates_df = _merge_components(
            candidates_df, _verify_pairs(pairs_df.distinct(), texts_df, similarity)
        )
    return candidates_df.select("node", "origin", "component")


def _reduce_hot_buckets(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> tuple[DataFrame, DataFrame]:
    """Link hot-bucket nodes to their hubs; return the updated candidates and the bucket members left to compare."""
    keys_df = _build_bucket_keys(candidates_df)
    buckets_df = _find_unresolved_buckets(keys_df, block_nodes)
    hot_buckets_df = buckets_df.filter(f"nodes > {block_nodes}")
    if hot_buckets_df.isEmpty():
        return candidates_df, bloom_filter_join(keys_df, buckets_df, "bucket")

    popularity_df = materialize(
        aggregate_by(
            bloom_filter_join(keys_df, hot_buckets_df, "bucket"),
            ["node"],
            popularity="sum(nodes)",
        )
    )
    rare_buckets_df = find_rare_buckets(
        bloom_filter_join(texts_df, popularity_df.select("node"), "node"),
        similarity,
        block_nodes,
    )
    node_stats_df = popularity_df.join(
        aggregate_by(rare_buckets_df, ["node"], rarer="sum(shingles)"), "node", "left"
    ).fillna({"rarer": 0})
    hot_nodes_df = materialize(candidates_df.join(node_stats_df, "node"))

    # Rare shingles are computed only for hot-bucket nodes, so buckets containing any other node are left unchanged.
    hot_keys_df = with_size_bound(
        _build_bucket_keys(hot_nodes_df, "size", "rarer", "popularity"), similarity
    )
    hubs_df = materialize(
        find_hubs(hot_keys_df).join(buckets_df, ["bucket", "nodes"], "left_semi")
    )
    other_members_df = bloom_filter_join(
        keys_df, materialize(buckets_df.join(hubs_df, "bucket", "left_anti")), "bucket"
    )
    candidates_df = _merge_components(
        candidates_df,
        _verify_pairs(
            materialize(pair_with_hubs(hot_keys_df, hubs_df)), texts_df, similarity
        ),
    )

    hot_nodes_df = candidates_df.join(hot_nodes_df.select("node", "rarer"), "node")
    large_components_df = materialize(
        aggregate_by(
            hot_nodes_df, ["component"], settled=f"count(*) > {block_nodes}"
        ).filter("settled")
    )
    hot_nodes_df = materialize(
        hot_nodes_df.join(large_components_df, "component", "left").fillna(
            {"settled": False}
        )
    )
    table_keys_df = _build_bucket_keys(hot_nodes_df, "size", "rarer", "settled")
    shingle_keys_df = rare_buckets_df.filter("holders > 1").join(
        hot_nodes_df.drop("rarer"), "node"
    )
    shingle_keys_df = with_columns(
        shingle_keys_df, table=f"struct({NO_TABLE} AS first, {NO_TABLE} AS second)"
    )
    pruned_df = separate_outliers(
        with_size_bound(
            table_keys_df.union(shingle_keys_df.select(table_keys_df.columns)),
            similarity,
        )
    )
    return candidates_df, other_members_df.unionByName(
        bloom_filter_join(
            pruned_df, _find_unresolved_buckets(pruned_df, block_nodes), "bucket"
        )
    )


def _filter_shared_half_keys(nodes: DataFrame, collection_size: int) -> DataFrame:
    """Return the nodes that share a half key in both collections, with the indices of those halves.

    A full key can collide only if both halves do, so most texts are never expanded to m * m keys.
    """
    halves_df = nodes.selectExpr("node", "posexplode(halves) AS (place, half)")
    shared_halves_df = materialize(
        aggregate_by(halves_df, ["half"], nodes="count(*)")
        .filter("nodes > 1")
        .select("half")
    )
    indices_df = aggregate_by(
        bloom_filter_join(halves_df, shared_halves_df, "half"),
        ["node"],
        firsts=f"collect_set(place) FILTER (WHERE place < {collection_size})",
        seconds=f"collect_set(place) FILTER (WHERE place >= {collection_size})",
    )
    shared_in_both_df = materialize(
        indices_df.filter("size(firsts) > 0 AND size(seconds) > 0")
    )
    return with_columns(
        bloom_filter_join(nodes.drop("digest"), shared_in_both_df, "node"),
        component="node",
    )


def _build_bucket_keys(candidates_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each node's ``bucket`` in each hash ``table``. A table is identified by one index from each collection."""
    tables_df = with_columns(
        with_columns(candidates_df, first="explode(firsts)"), second="explode(seconds)"
    )
    bucket_expr = "xxhash64(halves[first], halves[second]) AS bucket"
    return tables_df.selectExpr(
        "node", "component", "struct(first, second) AS table", bucket_expr, *extra_cols
    )


def _find_unresolved_buckets(keys_df: DataFrame, block_nodes: int) -> DataFrame:
    """Materialize the buckets that contain more than one component.

    Each row has the node count (``nodes``), the ``largest`` component, and the number of blocks
    inside and outside that component.
    """
    membership_hash_expr = "bit_xor(xxhash64(node, component))"
    component_counts_df = aggregate_by(
        keys_df,
        ["bucket", "table", "component"],
        nodes="count(*)",
        company=membership_hash_expr,
    )
    buckets_df = aggregate_by(
        component_counts_df,
        ["bucket", "table"],
        company="bit_xor(company)",
        nodes="sum(nodes)",
        largest="max(struct(nodes, component)).component",
        inner_blocks=f"ceil(max(nodes) / {block_nodes})",
        outer_blocks=f"ceil((sum(nodes) - max(nodes)) / {block_nodes})",
    )
    # Near duplicates collide in many tables, so keep only the first bucket for each distinct set of members.
    dedup_cols = ["company", "nodes", "largest", "inner_blocks", "outer_blocks"]
    deduplicated_df = aggregate_by(
        buckets_df.filter("outer_blocks > 0"),
        dedup_cols,
        bucket="min_by(bucket, table)",
    )
    return materialize(deduplicated_df.drop("company"))


def _covering_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and emit one row per block it must be compared with (``met``).

    The resulting tiles cover all pairs except those within the largest component.
    """
    in_largest = "component = largest"
    return with_columns(
        members,
        block=f"if({in_largest}, outer_blocks + pmod(xxhash64(node), inner_blocks), pmod(xxhash64(node), outer_blocks))",
        met=f"explode(sequence(0, outer_blocks + if({in_largest}, 0, inner_blocks) - 1))",
    )


def _generate_candidate_pairs(
    tiles_df: DataFrame,
    candidates_df: DataFrame,
    similarity: SimilarityConfig,
    exhaustive: bool,
) -> DataFrame:
    """Return node pairs (``a``, ``b``) from different components that share a tile and pass the bitmap filter.

    A tile is a pair of blocks. If ``exhaustive``, each pair is emitted by the first table in which
    it collides, and by its rare-shingle buckets. Otherwise each tile emits one random ``b`` per ``a``.
    """
    collection_size = similarity.collection_size

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        *numeric_columns, halves, bitmaps = batch["entries"].flatten().flatten()
        sizes, nodes, components, blocks = (
            column.to_numpy() for column in numeric_columns
        )
        halves = halves.flatten().to_numpy().reshape(-1, 2, collection_size)
        node_hashes = mix_hash(nodes.view(np.uint64))
        offsets = batch["entries"].offsets.to_numpy()
        buffer = [np.empty((4, 0), np.int64)]
        num_buffered = 0
        for (start, end), tile in zip(
            pairwise((offsets - offsets[0]).tolist()), batch["tile"].to_pylist()
        ):
            rows = slice(start, end)
            tile_bitmaps = [
                np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps[rows].to_pylist()
            ]
            pair_mask = similarity.allows(
                difference_lower_bounds(sizes[rows], tile_bitmaps),
                sizes[rows, None] + sizes[rows],
            )
            pair_mask &= components[rows, None] != components[rows]
            if exhaustive:
                order_key = nodes[rows] if tile["low"] == tile["high"] else blocks[rows]
                a, b = start + np.array(
                    np.nonzero(pair_mask & (order_key[:, None] < order_key))
                )
                if tile["first"] != NO_TABLE:
                    first_table = (halves[a] == halves[b]).argmax(axis=2) + (
                        0,
                        collection_size,
                    )
                    a, b = np.array([a, b])[
                        :, (first_table == (tile["first"], tile["second"])).all(axis=1)
                    ]
            else:
                a = np.flatnonzero(pair_mask.any(axis=1))
                priorities = (
                    node_hashes[rows][a, None] ^ node_hashes[rows]
                ) * HASH_MULTIPLIER | 1
                a, b = start + a, start + (priorities * pair_mask[a]).argmax(axis=1)
            buffer.append([nodes[a], nodes[b], components[a], components[b]])
            if (num_buffered := num_buffered + len(a)) > PAIRS_PER_BATCH:
                yield np.hstack(buffer)
                buffer, num_buffered = buffer[:1], 0
        yield np.hstack(buffer)

    tile_expr = "struct(bucket, table.first, table.second, least(block, met) AS low, greatest(block, met) AS high) AS tile"
    entries_expr = (
        "sort_array(collect_list(struct(size, node, component, block, halves, bitmap)))"
    )
    grouped_df = aggregate_by(
        tiles_df.drop("component").join(candidates_df, "node"),
        [tile_expr],
        entries=entries_expr,
    )
    return map_batches(
        grouped_df, generate_pairs, "a long, b long, component_a long, component_b long"
    )


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges (``a``, ``b``) for the pairs whose full shingle sets meet the similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for rows in iter_text_slices(batch["text_a"]):
            chunk = batch[rows]
            sets = [
                shingle_sets(chunk[column], similarity.shingle_words)
                for column in ("text_a", "text_b")
            ]
            counts = [
                (len(np.setxor1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in zip(*sets)
            ]
            yield chunk.select(["component_a", "component_b"]).filter(
                similarity.allows(*np.array(counts).T)
            ).columns

    pair_texts_df = pairs_df.join(texts_df.toDF("a", "text_a"), "a").join(
        texts_df.toDF("b", "text_b"), "b"
    )
    return map_batches(pair_texts_df, verify_batch, "a long, b long")


def _merge_components(candidates_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges_df`` and return the relabeled candidates."""
    merged_df = candidates_df.join(
        connected_components(edges_df).toDF("component", "merged"), "component", "left"
    )
    return materialize(
        with_columns(merged_df, component="coalesce(merged, component)").drop("merged")
    )
