"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each iteration merges every node into the node with the lowest random rank within two hops, then
contracts the graph to the edges between those groups. Stars and cliques collapse in one iteration,
chains in a number logarithmic in their length. No step enumerates a group's pairs or collects its
members: each minimum is pre-aggregated, materialized and joined back, so Spark can split hot keys.
"""

from pyspark.sql import DataFrame

from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize


def components_by_shared_key(memberships_df: DataFrame) -> DataFrame:
    """Group the nodes that share a key, directly or transitively.

    Expects a materialized table of ``node`` and ``key``, both non-null. Returns ``node`` and
    ``component``, omitting isolated nodes. Each component is identified by one of its nodes.
    """
    node_bounds_df = aggregate_by(
        memberships_df, ["key"], hub="min(node)", last="max(node)"
    )
    hubs_df = materialize(node_bounds_df.filter("hub < last").drop("last"))
    edges_df = memberships_df.join(hubs_df, "key").filter("node != hub")
    return connected_components(edges_df.selectExpr("hub AS a", "node AS b"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another node by an edge ``a``-``b``."""
    edges_df = _deduplicate_edges(edges_df)
    leader_mappings = []
    while not edges_df.isEmpty():
        leaders_df = _assign_leaders(edges_df, seed=len(leader_mappings))
        leader_mappings.append(leaders_df)
        edges_df = _deduplicate_edges(
            edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
            .join(leaders_df.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )

    # Resolve the mappings in reverse order so each level is joined once, at its contracted size.
    components_df = (leader_mappings.pop() if leader_mappings else edges_df).toDF(
        "node", "component"
    )
    for leaders_df in reversed(leader_mappings):
        joined_df = leaders_df.join(
            components_df.toDF("leader", "component"), "leader", "left"
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges, and materialize the result."""
    canonical_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())


def _assign_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the node with the lowest rank within two hops."""

    def rank_expr(node_column: str) -> str:
        return f"struct(xxhash64({seed}, {node_column}) AS rank, {node_column} AS id)"

    directed_edges_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_min_expr = f"min(least({rank_expr('node')}, {rank_expr('neighbour')})).id"
    one_hop_min_df = materialize(
        aggregate_by(directed_edges_df, ["node"], best=one_hop_min_expr)
    )
    candidates_df = directed_edges_df.join(
        one_hop_min_df.toDF("neighbour", "best"), "neighbour"
    )
    return materialize(
        aggregate_by(candidates_df, ["node"], leader=f"min({rank_expr('best')}).id")
    )
