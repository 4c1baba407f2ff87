"""Candidate pair pruning for oversized buckets, using the positional prefix filter (Xiao et al., 2008).

Edited copies of one text, or pages built from one template, share buckets even though many of them
have no match. With shingles in a global order, rarest first, the overlap of two texts is at most the
number of shingles either has from their first shared shingle onward. This gives each text a ``reach``:
the maximum size of a shingle set it can match. If the first shared shingle is rare, the pair is found
in the small bucket of texts containing it. Oversized buckets can therefore treat a text's rare
shingles as unshared without losing any match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pawledger.llm.frames import map_batches
from pawledger.llm.shingles import SimilarityConfig, shingle_sets
from pawledger.llm.words import counts_to_bounds, iter_text_slices
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize


def find_rare_buckets(
    texts_df: DataFrame, similarity: SimilarityConfig, max_doc_frequency: int
) -> DataFrame:
    """Bucket nodes by rare shingles, meaning those that occur in at most ``max_doc_frequency`` texts.

    Returns one row per ``bucket`` and ``node``. ``holders`` is the bucket size, ``shingles`` counts the
    shingles found in exactly those nodes, and ``rarer`` counts the node's shingles that sort before them.
    """

    def build_inverted_index(batch: pa.RecordBatch) -> Iterator[list]:
        for row_slice in iter_text_slices(batch["text"]):
            shingles_per_text = shingle_sets(
                batch["text"][row_slice], similarity.shingle_words
            )
            shingles = np.concatenate(shingles_per_text).view(np.int64)
            nodes = np.repeat(
                batch["node"][row_slice].to_numpy(), list(map(len, shingles_per_text))
            )
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            yield [
                unique_shingles,
                pa.ListArray.from_arrays(
                    counts_to_bounds(counts), nodes[np.argsort(shingles)]
                ),
            ]

    index_df = materialize(
        map_batches(texts_df, build_inverted_index, "shingle long, nodes array<long>")
    )
    common_df = aggregate_by(index_df, ["shingle"], holders="sum(size(nodes))").filter(
        f"holders > {max_doc_frequency}"
    )
    rare_df = index_df.join(
        materialize(common_df.select("shingle")), "shingle", "left_anti"
    )
    postings_df = aggregate_by(
        rare_df, ["shingle"], nodes="sort_array(flatten(collect_list(nodes)))"
    )
    members_df = aggregate_by(postings_df, ["nodes"], shingles="count(*)").selectExpr(
        "xxhash64(nodes) AS bucket",
        "size(nodes) AS holders",
        "shingles",
        "explode(nodes) AS node",
    )
    running_total = "sum(shingles) OVER (PARTITION BY node ORDER BY holders, bucket ROWS UNBOUNDED PRECEDING)"
    return materialize(with_columns(members_df, rarer=f"{running_total} - shingles"))


def with_size_bound(keys_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``reach``, the largest set size a set of ``size`` shingles can match without sharing its ``rarer`` ones."""
    max_match_size = (
        f"({100 + similarity.percent} * (size - rarer)) DIV {similarity.percent} - size"
    )
    return with_columns(keys_df, reach=max_match_size)


def find_hubs(keys_df: DataFrame) -> DataFrame:
    """Return each bucket's node count (``nodes``) and its most representative member (``hub``)."""
    hub_expr = "max(struct(popularity, reach - size AS margin, size, node, component))"
    return aggregate_by(keys_df, ["bucket"], nodes="count(*)", hub=hub_expr)


def pair_with_hubs(keys_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the best hub ``b`` within its ``reach``, since many copies match only the original."""
    candidates_df = keys_df.join(hubs_df, "bucket").filter(
        "component != hub.component AND hub.size <= reach"
    )
    return aggregate_by(
        candidates_df, ["node", "component"], hub="max(hub)"
    ).selectExpr(
        "node AS a",
        "hub.node AS b",
        "component AS component_a",
        "hub.component AS component_b",
    )


def separate_outliers(keys_df: DataFrame) -> DataFrame:
    """Rebucket outliers, preserving every cross-component pair of nodes within each other's ``reach``.

    An outlier (``stray``) can only match sets smaller than its own, so no two outliers match. Outliers
    move to new buckets, where they form one ``component`` and the nodes within their reach form another.
    Nodes already in a large component (``settled``) stay in place, since that avoids more comparisons.
    """
    keys_df = with_columns(keys_df, stray="reach < size AND NOT settled")
    bounds_df = aggregate_by(
        keys_df,
        ["bucket"],
        low="min(size) FILTER (WHERE size <= reach)",
        high="max(reach + 1) FILTER (WHERE stray)",
    )
    bounded_df = keys_df.join(materialize(bounds_df.filter("low < high")), "bucket")
    in_range_df = bounded_df.filter(
        "if(stray, low <= reach, size <= reach AND size < high)"
    )

    # Turn the inequality into an equi-join key: x < y exactly when x has 0 at the highest bit where they differ.
    bit_positions = "filter(sequence(0, length(bin(low ^ high)) - 1), bit -> getbit(mark, bit) = int(stray))"
    rebucketed_df = with_columns(
        with_columns(in_range_df, mark="if(stray, reach + 1, size)"),
        bit=f"explode({bit_positions})",
    ).selectExpr(
        "node",
        "bigint(stray) AS component",
        "table",
        "xxhash64(bucket, bit, shiftright(mark, bit + 1)) AS bucket",
    )
    return (
        keys_df.filter("NOT stray")
        .select(rebucketed_df.columns)
        .union(materialize(rebucketed_df))
    )
