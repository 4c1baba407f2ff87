"""Split exact block quotas across shards using a binary tree of multivariate hypergeometric draws.

The root holds each source's block count. Each node samples, without replacement, enough blocks to
fill the left half of its shards and assigns the rest to the right half. The leaf counts are
distributed as if all blocks had been shuffled, without materialising individual blocks.
Every draw is determined by the seed and the node, so task retries produce the same result.
"""

from pyspark.sql import DataFrame

from pawledger.llm.expressions import let
from pawledger.operators.columns import with_columns, with_column_no_pushdown

LEVELS_PER_SHUFFLE = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split each source's ``blocks`` across the shards. ``source_no`` must be contiguous from 0.

    Returns ``shard``, ``source_no``, ``first`` and ``blocks``. A source's ranges cover its quota
    exactly once, and shard totals differ by at most one block.
    """
    root = quotas.selectExpr(
        "sort_array(collect_list(struct(source_no, bigint(blocks) AS n))).n AS counts"
    )
    nodes = root.selectExpr(
        "0 AS low",
        f"{num_shards} AS high",
        "counts",
        "transform(counts, n -> 0L) AS firsts",
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(2**level, quotas.sparkSession.sparkContext.defaultParallelism),
                "low",
            )
    leaves = nodes.selectExpr(
        "low AS shard", "firsts", "posexplode(counts) AS (source_no, blocks)"
    )
    return leaves.filter("blocks > 0").selectExpr(
        "shard", "source_no", "firsts[source_no] AS first", "blocks"
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's shard range ``[low, high)`` in half; single-shard nodes are unchanged."""
    nodes = with_columns(
        nodes,
        half="int((high - low) DIV 2)",
        total="aggregate(counts, 0L, (sum, n) -> sum + n)",
    )
    left_total = "half * (total DIV (high - low)) + least(half, total % (high - low))"
    nodes = with_column_no_pushdown(
        nodes,
        "drawn",
        _multivariate_draw("counts", "total", left_total, f"{seed}L, low, high"),
    )
    left = "struct(low, low + half AS high, drawn AS counts, firsts)"
    right_counts = "zip_with(counts, drawn, (n, k) -> n - k)"
    right_offsets = "zip_with(firsts, drawn, (n, k) -> n + k)"
    right = f"struct(low + half AS low, high, {right_counts} AS counts, {right_offsets} AS firsts)"
    return nodes.selectExpr(f"inline(array({left}, {right}))").filter("low < high")


def _multivariate_draw(counts: str, total: str, draws: str, salt: str) -> str:
    """Build SQL for a multivariate hypergeometric sample, drawing each category conditional on the previous ones."""
    category_draw = hypergeometric_draw(
        "urn.items", "kind", "urn.draws", f"{salt}, size(urn.drawn)"
    )
    next_state = "named_struct('items', urn.items - kind, 'draws', urn.draws - got, 'drawn', array_append(urn.drawn, got))"
    initial_state = f"named_struct('items', {total}, 'draws', {draws}, 'drawn', CAST(array() AS array<bigint>))"
    return f"aggregate({counts}, {initial_state}, (urn, kind) -> {let('got', category_draw, next_state)}).drawn"


def hypergeometric_draw(population: str, successes: str, draws: str, salt: str) -> str:
    """Build SQL that samples the number of ``successes`` in ``draws`` from ``population``, seeded by ``salt``.

    Computes log probabilities from the ratio of consecutive terms and picks a count with the
    Gumbel-max trick. The truncated tails have a probability mass below 1e-20.
    """
    mean = f"(double({draws}) * {successes} / greatest({population}, 1))"
    radius = f"(10 * sqrt({mean}) + 40)"
    lower_bound = (
        f"greatest(0, {draws} + {successes} - {population}, floor({mean} - {radius}))"
    )
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {radius}))"
    uniform = f"(shiftrightunsigned(xxhash64({salt}, k), 12) + 0.5D) / {2**52}"
    pmf_ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({population} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_p', 0D, 'best', named_struct('score', double('-inf'), 'k', 0L)),
        (walk, k) -> named_struct(
            'log_p', walk.log_p + ln({pmf_ratio}),
            'best', greatest(walk.best, named_struct('score', walk.log_p - ln(-ln({uniform})), 'k', k))
        )
    ).best.k"""
