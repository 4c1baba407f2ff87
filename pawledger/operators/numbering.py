"""Row numbering from 1 to n in a deterministic pseudorandom order, without sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize

BUCKET_BITS = 12


def with_hashed_row_number(
    df: DataFrame,
    id_column: str,
    within: Sequence[str] = (),
    seed: int = 0,
    keep: str = "group_rows",
) -> DataFrame:
    """Add ``row_no`` and ``group_rows``, the size of the row's group.

    Rows are ordered by a hash of ``id_column``, which must be unique within a group. The hash's
    leading bits split each group into buckets; a row's number is its rank in its bucket plus the
    sizes of the preceding buckets. ``keep`` is a SQL expression over ``group_rows`` that limits the
    rows returned per group; buckets beyond the limit are pruned before ranking.

    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    hashed_df = with_columns(
        df,
        __group=f"struct({', '.join(within) or 0})",
        __hash=f"xxhash64({seed}L, {id_column})",
    )
    hashed_df = with_columns(
        hashed_df, __bucket=f"shiftright(__hash, {64 - BUCKET_BITS})"
    )
    bucket_offsets_df = with_columns(
        aggregate_by(hashed_df, ["__group", "__bucket"], __rows="count(*)"),
        __earlier="sum(__rows) OVER (PARTITION BY __group ORDER BY __bucket) - __rows",
        group_rows="sum(__rows) OVER (PARTITION BY __group)",
    )
    pruned_df = hashed_df.join(
        materialize(bucket_offsets_df.filter(f"__earlier < {keep}")),
        ["__group", "__bucket"],
    )
    rank_expr = f"row_number() OVER (PARTITION BY __group, __bucket ORDER BY __hash, {id_column})"
    numbered_df = pruned_df.selectExpr(
        *df.columns, f"__earlier + {rank_expr} AS row_no", "group_rows"
    )
    return numbered_df.filter(f"row_no <= {keep}")
