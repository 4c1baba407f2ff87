"""Bin-pack documents into shards using best-fit decreasing, never splitting a group across shards.

Spark computes a histogram of group sizes. ``best_fit`` packs that histogram, and Spark joins the
assignments back to the groups by their rank within each size. Sizes are rounded up to ``SIZE_BITS``
significant bits, by less than 0.05%, which keeps the histogram under 110,000 rows for any corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.llm.best_fit import find_min_capacity, pack
from pawledger.llm.expressions import permute_index
from pawledger.llm.frames import text_column, with_join_key, with_offsets
from pawledger.operators.columns import (
    with_columns,
    make_unique_names,
    rename_conflicting_columns,
)
from pawledger.operators.relational import create_local_df, aggregate_by
from pawledger.storage.scratch import materialize

SIZE_BITS = 12
ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    group: str | None = None,
) -> DataFrame:
    """Add each row's ``size``, its zero-based ``shard``, and its ``slot`` in that shard, contiguous from 0.

    Pass ``capacity`` in bytes to use as few shards as best-fit decreasing needs. Pass ``shards`` to
    search for the smallest capacity that fits within that many shards, which balances their sizes.
    Rows with the same ``group`` value (by default, the same text) share a shard. A group that exceeds
    the capacity gets its own shard, and trailing shards stay empty if there are too few groups.

    A row's size is the UTF-8 length of its text plus one separator, so a null text has size 1.
    Nulls form one group. Duplicate rows and null ids are kept, each in its own slot. Ties are
    broken by a hash, never by row order. Conflicting input columns get a numeric suffix, and
    empty input gives an empty result.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, of 1 or more")
    row_key = F.struct(
        F.coalesce(F.unhex(F.sha2(text_column(group or text), 256)), F.lit(b"")).alias(
            "digest"
        ),
        (
            F.coalesce(F.octet_length(text_column(text)), F.lit(0)).cast("long") + 1
        ).alias("size"),
        F.col(identifier(key)).alias("id"),
    )
    entries_df = materialize(
        aggregate_by(
            documents.select(row_key.alias("entry")), ["entry"], copies="count(*)"
        )
    )
    groups_df = aggregate_by(
        entries_df, ["entry.digest AS digest"], size="sum(entry.size * copies)"
    )
    assigned_df = entries_df.join(
        _pack_groups(groups_df, capacity, shards), F.expr("entry.digest = digest")
    )
    slots_df = with_offsets(
        materialize(assigned_df.drop("digest")), "shard", "entry", "copies"
    )

    [join_key] = make_unique_names(["entry"], documents.columns)
    keyed_df = rename_conflicting_columns(
        with_join_key(documents, join_key, row_key), ADDED_COLUMNS
    )
    slots_df = slots_df.selectExpr(
        f"entry AS {join_key}",
        "entry.size",
        "shard",
        "struct(offset, group_total) AS slot",
    )
    slot_index = (
        f"slot.offset + row_number() OVER (PARTITION BY {join_key} ORDER BY shard) - 1"
    )
    # Duplicate rows get consecutive indices, so permute the slots to avoid reading them back to back.
    return with_columns(
        keyed_df.join(slots_df, join_key),
        slot=permute_index(slot_index, "slot.group_total", "shard"),
    ).drop(join_key)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, one Parquet file per shard, sorted by slot."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _pack_groups(
    groups_df: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Bin-pack the groups and return each group's ``digest`` and ``shard``."""
    shift_bits = f"greatest(length(bin(size)) - {SIZE_BITS}, 0)"
    groups_df = materialize(
        with_columns(
            groups_df,
            size=f"shiftleft(shiftright(size - 1, {shift_bits}) + 1, {shift_bits})",
        )
    )
    size_counts = dict(aggregate_by(groups_df, ["size"], groups="count(*)").collect())
    runs = pack(size_counts, capacity or find_min_capacity(size_counts, shards))
    runs = create_local_df(
        groups_df.sparkSession,
        runs,
        "size long, first long, end long, bin int, each long",
    )
    ranked_df = (
        with_offsets(groups_df, "size", "digest", "1L")
        .join(runs, "size")
        .filter("offset >= first AND offset < end")
    )
    return materialize(
        ranked_df.selectExpr("digest", "int(bin + (offset - first) DIV each) AS shard")
    )
