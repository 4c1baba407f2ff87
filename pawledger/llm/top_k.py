"""Exact top-k search by inner product over a bit-sliced index.

The index is a table of blocks, each storing a few thousand vectors as bitmaps. Every query block
is joined to every index block to form a tile. Each tile is scored with bitmap arithmetic and emits
only ``k`` rows per query, so the full score matrix is never materialised.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.llm import bit_slices
from pawledger.llm.frames import map_batches
from pawledger.llm.words import positions_within_runs
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize

INDEX_BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
WORDS_PER_BATCH = 2**15
MAX_SEARCH_TASKS = 2**17


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``id`` and ``values``, quantising each component ``x`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    selected_df = vectors.select(
        F.col(identifier(key)).cast("long"),
        F.col(identifier(vector)).cast("array<double>"),
    )
    valid_df = selected_df.toDF("id", "vector").filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_df.selectExpr(
        "id", f"transform(vector, x -> floor({scale} * x)) AS values"
    )


def build_index(vectors: DataFrame, block_rows: int = INDEX_BLOCK_ROWS) -> DataFrame:
    """Materialise an index of quantised vectors, with sorted ``ids``, minima (``lows``) and ``slices`` per ``block``."""

    def encode_blocks(batch: pa.RecordBatch) -> Iterator[list]:
        for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
            ids, values = _to_matrix(rows)
            min_values = values.min(axis=0)
            slices = bit_slices.to_slices((values - min_values).view(np.uint64).T)
            yield [
                [block],
                [ids],
                [min_values],
                [[bit_slice.tobytes() for bit_slice in slices]],
            ]

    schema = "block long, ids array<long>, lows array<long>, slices array<binary>"
    return materialize(
        map_batches(
            _group_into_blocks(vectors, _count_blocks(vectors, block_rows)),
            encode_blocks,
            schema,
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = True,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each quantised query's top ``k`` matches.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. With
    ``exclude_self``, rows with the query's id are skipped. Shorter vectors are zero-padded.
    Duplicate index rows are separate candidates, and queries that share an id share one ranking.
    Either table may be empty. A score that overflows 64 bits raises an error instead of wrapping.
    """

    def search_tiles(batch: pa.RecordBatch) -> Iterator[list]:
        for ids, min_values, slices, query_rows in zip(
            *batch.select(["ids", "lows", "slices", "rows"]).columns
        ):
            attributes = [
                np.frombuffer(bit_slice, "<u8").reshape(len(min_values), -1)
                for bit_slice in slices.as_py()
            ]
            yield from _search_tile(
                ids.values.to_numpy(),
                min_values.values.to_numpy(),
                attributes,
                query_rows,
                k,
                exclude_self,
            )

    queries = materialize(queries.distinct())
    num_index_blocks = index.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    num_query_blocks = _count_blocks(queries, block_rows)
    # Tiles are small but compute-heavy, so set the partition count by tile count rather than data size.
    num_partitions = min(num_index_blocks * num_query_blocks, MAX_SEARCH_TASKS)
    index_tiles_df = with_columns(
        index,
        tile=f"explode(sequence(block * {num_query_blocks}, (block + 1) * {num_query_blocks} - 1))",
    )
    query_tiles_df = _group_into_blocks(queries, num_query_blocks).selectExpr(
        "rows",
        f"explode(sequence(block, {num_index_blocks * num_query_blocks - 1}, {num_query_blocks})) AS tile",
    )
    tiles_df = index_tiles_df.repartition(num_partitions, "tile").join(
        query_tiles_df.repartition(num_partitions, "tile").hint("merge"), "tile"
    )
    candidates_df = map_batches(
        tiles_df, search_tiles, "query_id long, vec_id long, score long"
    )
    ranked_df = with_columns(
        candidates_df,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked_df.filter(f"rank <= {k}").select(
        "query_id", "rank", "vec_id", "score"
    )


def _count_blocks(vectors: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(vectors.count() / block_rows))


def _group_into_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    block_expr = f"pmod(xxhash64(id, values), {num_blocks}) AS block"
    return aggregate_by(
        vectors, [block_expr], rows="sort_array(collect_list(struct(id, values)))"
    )


def _to_matrix(
    rows: pa.ListScalar, min_width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and vectors, zero-padded to whole attribute groups and at least ``min_width`` columns."""
    ids, vectors = rows.values.flatten()
    lengths = pc.list_value_length(vectors).to_numpy()
    num_groups = math.ceil(
        max(min_width, lengths.max()) / bit_slices.ATTRIBUTE_GROUP_SIZE
    )
    matrix = np.zeros(
        (len(ids), num_groups * bit_slices.ATTRIBUTE_GROUP_SIZE), np.int64
    )
    matrix[np.repeat(np.arange(len(ids)), lengths), positions_within_runs(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return ids.to_numpy(), matrix


def _search_tile(
    ids: np.ndarray,
    min_values: np.ndarray,
    attributes: bit_slices.Slices,
    query_rows: pa.ListScalar,
    k: int,
    exclude_self: bool,
) -> Iterator[list]:
    sums = bit_slices.subset_sums(attributes)
    query_ids, all_weights = _to_matrix(query_rows, len(min_values))
    batch_size = max(
        1, WORDS_PER_BATCH * bit_slices.ATTRIBUTE_GROUP_SIZE // attributes[0].size
    )
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        weights = all_weights[start : start + batch_size, : len(min_values)]
        scores, bias = bit_slices.weighted_sums(sums, weights)
        candidates = bit_slices.to_bitmaps(
            (batch_ids[:, None] != ids) | (not exclude_self)
        )
        query_idx, row_idx = bit_slices.top_k_rows(scores, candidates, k)
        score_offsets = weights.astype(object) @ min_values.astype(object) - bias
        yield [
            batch_ids[query_idx],
            ids[row_idx],
            bit_slices.values_at(scores, query_idx, row_idx) + score_offsets[query_idx],
        ]
