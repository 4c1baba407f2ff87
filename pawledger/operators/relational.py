"""Grouping, ranking, pivoting and join helpers, parameterized by keys and measures."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.functions.quoting import identifier, literal
from pawledger.storage.scratch import materialize


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few Python rows. It has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def aggregate_by(
    frame: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys``, which may be aliased expressions, and compute SQL aggregates."""
    return frame.groupBy(*map(F.expr, keys)).agg(*to_named_columns(**aggregates))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table in a single query."""
    return union_by_name(
        table.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, table in tables.items()
    )


def parse_sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert column names to sort keys; a leading ``-`` means descending. Null sorts as the smallest value."""
    return [F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in order]


def top_k(frame: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order`` without a full sort."""
    return frame.orderBy(*parse_sort_keys(order)).limit(k)


def last_k(frame: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Return the last ``k`` rows by ``order``, in reverse order."""
    return top_k(
        frame, [name[1:] if name.startswith("-") else f"-{name}" for name in order], k
    )


def with_position(
    frame: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``.

    Each window partition is processed by one task, so use this on small report outputs, or follow
    it with an upper bound on ``position``, which Spark applies in every task before the shuffle.
    """
    window = Window.partitionBy(*within).orderBy(*parse_sort_keys(order))
    return frame.withColumn("position", F.row_number().over(window))


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``recency_columns`` values.

    Spark plans a partial window group limit before the shuffle, so each input task emits at most
    one row per key regardless of skew.
    """
    order_by = ", ".join(f"{name} DESC" for name in recency_columns)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        frame.selectExpr("*", f"{rank_expr} AS __recency")
        .where("__recency = 1")
        .drop("__recency")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_aliases = {name: f"__right_{name}" for name in keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    delete_when: str = "false",
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df``, replacing all rows with matching ``keys`` (null-safe).

    Changes that satisfy ``delete_when`` remove the matching rows without being inserted.
    """
    inserts_df = changes_df.where(f"({delete_when}) IS NOT TRUE").selectExpr(
        *map(identifier, target_df.columns)
    )
    return join_null_safe(target_df, changes_df.select(*keys), keys, "anti").union(
        inserts_df
    )


def with_global_aggregates(
    frame: DataFrame, source_df: DataFrame, /, **aggregates: str
) -> DataFrame:
    """Add aggregates over all of ``source_df`` as constant columns, using scalar subqueries."""
    return frame.withColumns(
        {
            name: source_df.selectExpr(expression).scalar()
            for name, expression in aggregates.items()
        }
    )


def with_group_aggregates(
    frame: DataFrame, group_column: str, /, **aggregates: str
) -> DataFrame:
    """Add per-group aggregates to each row with a join, since a group may be too large for a window."""
    frame = materialize(frame)
    aggregates_df = materialize(aggregate_by(frame, [group_column], **aggregates))
    return frame.join(aggregates_df, group_column).selectExpr(
        *frame.columns, *aggregates
    )


def pivot_fill_zero(
    frame: DataFrame,
    index: Sequence[str],
    pivot_column: str,
    value_column: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot from long to wide, filling missing cells with 0. ``columns`` maps pivot values to column names."""
    aggregates = {
        name: f"coalesce(sum({value_column}) FILTER (WHERE {pivot_column} = {literal(pivot_value)}), 0)"
        for pivot_value, name in columns.items()
    }
    return aggregate_by(frame, index, **aggregates)
