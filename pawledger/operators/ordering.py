"""Preserve row order and assign line numbers for sorted results with any number of partitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pawledger.functions.quoting import literal
from pawledger.operators.columns import with_columns, make_unique_names
from pawledger.operators.relational import union_by_name, aggregate_by
from pawledger.storage.scratch import materialize

# This ID holds the row index within a partition in its low bits and the partition ID in its high bits.
_POSITION_EXPR = "monotonically_increasing_id() AS position"
_ROW_BITS = 33


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Materialize ``df``, preserving row order and allowing duplicate column names."""
    materialized_df = materialize(
        _rename_columns_by_position(df).selectExpr("*", _POSITION_EXPR)
    )
    return materialized_df.orderBy("position").drop("position").toDF(*df.columns)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``line_no`` in the current row order and make the column names unique."""
    names = make_unique_names(df.columns, ["line_no"])
    return (
        union_with_line_numbers({"": _rename_columns_by_position(df)})
        .drop("report")
        .toDF("line_no", *names)
    )


def union_with_line_numbers(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union sorted DataFrames with the same columns, prepending ``report`` and a 1-based ``line_no`` per report."""
    tagged_df = union_by_name(
        df.selectExpr(f"{literal(name)} AS report", _POSITION_EXPR, "*")
        for name, df in reports.items()
    )
    materialized_df = with_columns(
        materialize(tagged_df), part=f"shiftright(position, {_ROW_BITS})"
    )
    partition_stats_df = aggregate_by(
        materialized_df, ["report", "part"], lines="count(*)"
    )
    partition_stats_df = with_columns(
        partition_stats_df,
        earlier="sum(lines) OVER (PARTITION BY report ORDER BY part) - lines",
    )
    line_no_expr = f"earlier + position % {2**_ROW_BITS} + 1 AS line_no"
    return materialized_df.join(partition_stats_df, ["report", "part"]).selectExpr(
        "report", line_no_expr, *tagged_df.columns[2:]
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
