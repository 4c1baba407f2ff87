"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.functions.quoting import identifier
from pawledger.llm.words import SLICE_BYTES, iter_text_slices
from pawledger.operators.columns import (
    with_columns,
    make_unique_names,
    rename_conflicting_columns,
)
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize

ORDER_BUCKET_BITS = 12
SUM_BLOCK_VALUES = 2**14
SUM_FAN_IN = 512
FILTER_WORDS = 2**20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def text_column(name: str) -> Column:
    """Return the column cast to string, with invalid UTF-8 replaced by U+FFFD. ``name`` may contain any characters."""
    return F.make_valid_utf8(F.col(identifier(name)).cast("string"))


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few slices unless the session sets a size; the JVM and Python both buffer whole batches."""
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def with_computed_columns(
    df: DataFrame, source: str, compute: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``compute`` to slices of the ``source`` text column.

    Only the text column is sent to Python. Existing columns with conflicting names are renamed with a number.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute(texts[row_slice]), arrow_schema)
            for row_slice in iter_text_slices(texts)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    renamed_df = rename_conflicting_columns(_limit_arrow_batch_size(df), schema.names)
    source = dict(zip(df.columns, renamed_df.columns)).get(source, source)
    # The generator blocks predicate pushdown, so filtering on a new column does not evaluate the UDF twice.
    return renamed_df.select("*", F.inline(F.array(compute_udf(text_column(source)))))


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``df``. It must yield lists of columns matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for batch in batches
            for columns in compute(batch)
        )

    return _limit_arrow_batch_size(df).mapInArrow(map_partition, schema)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_bloom_filter_flag(
    df: DataFrame, key: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if ``key`` is definitely not in the single-column DataFrame ``ids``.

    The Bloom filter has at most ``FILTER_WORDS`` 64-bit words regardless of the number of ids. It lets a
    selective join shuffle only the candidate rows instead of the whole table.
    """

    def build_bloom_exprs(column: str) -> tuple[str, str]:
        hash_expr = f"xxhash64(bigint({identifier(column)}))"
        return (
            f"pmod(shiftright({hash_expr}, 6), {FILTER_WORDS})",
            f"shiftleft(1L, int({hash_expr} & 63))",
        )

    word_col, bits_col = make_unique_names(["word", "bits"], [*df.columns, flag_col])
    (build_word, build_mask), (probe_word, probe_mask) = build_bloom_exprs(
        ids.columns[0]
    ), build_bloom_exprs(key)
    bloom_df = aggregate_by(
        ids, [f"{build_word} AS {word_col}"], **{bits_col: f"bit_or({build_mask})"}
    )
    joined_df = df.join(
        F.broadcast(bloom_df), F.expr(f"{probe_word} = {word_col}"), "left"
    )
    return with_columns(
        joined_df, **{flag_col: f"({bits_col} & {probe_mask} != 0) IS TRUE"}
    ).drop(word_col, bits_col)


def bloom_filter_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join with a materialized table that matches few rows, Bloom-filtering ``df`` before the shuffle."""
    return (
        with_bloom_filter_flag(df, key, lookup_df.select(key), "likely")
        .where("likely")
        .drop("likely")
        .join(lookup_df, key)
    )


def anti_join_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in the materialized ``ids`` (null-safe), shuffling only Bloom filter hits."""
    [candidate_col] = make_unique_names(["doubt"], df.columns)
    flagged_df = with_bloom_filter_flag(df, key, ids, candidate_col)
    false_positives_df = flagged_df.where(candidate_col).join(
        ids, flagged_df[identifier(key)].eqNullSafe(ids[0]), "left_anti"
    )
    return (
        flagged_df.where(f"NOT {candidate_col}")
        .union(false_positives_df)
        .drop(candidate_col)
    )


def sum_over_texts(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate a single-column DataFrame of texts into a fixed-shape array, which ``accumulate`` updates in place.

    Each task builds a partial array. These are summed block by block in a two-level tree aggregation,
    so the driver collects only one copy regardless of the number of tasks.
    """

    def serialize_blocks(
        blocks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"first": [offset], "values": [values.tobytes()]})
            for offset, values in blocks
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape, dtype)
        for batch in batches:
            for row_slice in iter_text_slices(batch[0]):
                accumulate(partial_sum, batch[0][row_slice])
        offsets = range(0, partial_sum.size, SUM_BLOCK_VALUES)
        blocks = zip(offsets, np.split(partial_sum.ravel(), offsets[1:]))
        return serialize_blocks(
            (offset, values) for offset, values in blocks if values.any()
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, values in zip(batch["first"].to_pylist(), batch["values"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        return serialize_blocks(sums.items())

    schema = "first long, values binary"
    partials_df = _limit_arrow_batch_size(texts).mapInArrow(aggregate_partition, schema)
    grouped_df = with_columns(
        partials_df, team=f"spark_partition_id() DIV {SUM_FAN_IN}"
    )
    merged_df = grouped_df.repartition("first", "team").mapInArrow(merge_blocks, schema)
    total = np.zeros(shape, dtype)
    for offset, values in (
        merged_df.repartition("first").mapInArrow(merge_blocks, schema).collect()
    ):
        total.ravel()[offset : offset + SUM_BLOCK_VALUES] = np.frombuffer(values, dtype)
    return total


def with_join_key(df: DataFrame, name: str, key: Column) -> DataFrame:
    """Add a struct key with the nullable type it has once materialized, so joins need no cast and can reuse the shuffle."""
    return df.withColumn(name, key.cast(df.select(key).schema.toNullable()[0].dataType))


def with_offsets(
    rows: DataFrame, group_col: str, id_col: str, weight: str, seed: int = 0
) -> DataFrame:
    """Add each row's cumulative offset within its group, in a deterministic pseudo-random order.

    ``offset`` is the sum of ``weight`` over the preceding rows, and ``group_total`` the sum over the group.
    ``id_col`` must be unique within a group. Its hash splits the group into buckets, so no task
    sorts a whole group. ``rows`` is read twice and should be materialized.
    """
    hashed_df = with_columns(rows, order_hash=f"xxhash64({seed}L, {id_col})")
    bucket_key = F.expr(
        f"struct({group_col} AS of, shiftright(order_hash, {64 - ORDER_BUCKET_BITS}) AS no)"
    )
    hashed_df = with_join_key(hashed_df, "bucket", bucket_key)
    bucket_offsets_df = aggregate_by(
        hashed_df, ["bucket", group_col], total=f"sum({weight})"
    ).selectExpr(
        "bucket",
        f"sum(total) OVER (PARTITION BY {group_col} ORDER BY bucket.no) - total AS earlier",
        f"sum(total) OVER (PARTITION BY {group_col}) AS group_total",
    )
    running_total = f"sum({weight}) OVER (PARTITION BY bucket ORDER BY order_hash, {id_col} ROWS UNBOUNDED PRECEDING)"
    joined_df = hashed_df.join(materialize(bucket_offsets_df), "bucket")
    return joined_df.selectExpr(
        *rows.columns, f"earlier + {running_total} - {weight} AS offset", "group_total"
    )
