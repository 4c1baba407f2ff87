"""Skew-tolerant running totals, lag and lead over each key's ordered rows.

A plain window sends all rows of a key to one task, which fails when a placeholder ID or a large
portal accounts for a third of the data. This module samples the input to detect skewed keys and
range-partitions them into blocks of similar size. Windows run per block, and a table with one row
per block carries values across block boundaries. Sampling affects only partitioning, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.numbers import deterministic_uniform
from pawledger.operators.columns import break_codegen_stage, with_columns
from pawledger.operators.relational import aggregate_by, with_position

BLOCK_ROWS_SETTING = "spark.pawledger.sequenceBlockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Caps the number of boundaries, and therefore the size of both broadcasts. Larger inputs get larger blocks.
MAX_BLOCK_BOUNDARIES = 8192
SAMPLES_PER_BLOCK = 8

# An oversized sample is downsampled across this many buckets so that no task processes all of it.
SAMPLE_BUCKETS = 256


class KeyedSequences:
    """A table viewed as one ordered sequence of rows per key.

    Key and order columns must be non-null, and the order must be unique within a key. The last
    order column should be a row number or similar identifier, since sampling is based on it.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order: Sequence[str]):
        self._key = list(key)
        self._order = ", ".join(order)
        self._place = f"struct({self._order})"
        boundaries_df = self._choose_cuts(rows, order[-1])
        boundaries_table = boundaries_df.toArrow()
        self._long_keys = sorted(set(boundaries_table[self._key[0]].to_pylist()))
        self.rows = rows
        if self._long_keys:
            self._cuts = F.broadcast(
                rows.sparkSession.createDataFrame(
                    boundaries_table, boundaries_df.schema
                )
            )
            self.rows = self._with_block(
                rows, most_cuts=max(map(len, boundaries_table["__cuts"]))
            )

    def scan(
        self,
        rows: DataFrame | None = None,
        totals: Mapping[str, str] | None = None,
        before: Mapping[str, str] | None = None,
        after: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns, each specified as an output name and a SQL expression.

        ``totals`` are running sums of a non-null number, including the current row. ``before`` and
        ``after`` take the nearest non-null value from the preceding or following rows. The result may
        include a helper column that lets it, or a subset, be scanned again as ``rows`` without a shuffle.
        """
        rows = self.rows if rows is None else rows
        column_specs = totals, before, after = totals or {}, before or {}, after or {}
        if not self._long_keys:
            return with_columns(
                rows, **_build_window_exprs(self._key, self._order, *column_specs)
            )

        block_key = [*self._key, "__block"]
        windowed_df = with_columns(
            rows, **_build_window_exprs(block_key, self._order, *column_specs)
        )
        merged_df = with_columns(
            windowed_df.join(
                F.broadcast(self._carried_in(rows, *column_specs)), block_key, "left"
            ),
            **{name: f"{name} + coalesce(__carried.{name}, 0)" for name in totals},
            **{
                name: f"coalesce({name}, __carried.{name})"
                for name in (*before, *after)
            },
        )
        return merged_df.drop("__carried")

    def _choose_cuts(self, rows: DataFrame, row_id_column: str) -> DataFrame:
        """Return each skewed key with ``__cuts``, the ascending sort keys at which its blocks start."""
        block_rows = int(
            rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        random_expr = deterministic_uniform(*self._key, row_id_column)
        candidates_df = rows.selectExpr(
            *self._key, f"{self._place} AS __place", f"{random_expr} AS draw"
        )
        bucketed_df = with_columns(
            candidates_df.filter(f"draw < {SAMPLES_PER_BLOCK} / {block_rows}"),
            lot=f"pmod(hash(draw), {SAMPLE_BUCKETS})",
        )
        max_samples_per_bucket = (
            MAX_BLOCK_BOUNDARIES * SAMPLES_PER_BLOCK // SAMPLE_BUCKETS
        )
        sample_df = with_position(bucketed_df, ["draw"], within=["lot"]).filter(
            f"position <= {max_samples_per_bucket}"
        )
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY __place)"
        )
        block_starts_df = with_columns(sample_df, number=row_number_expr).filter(
            f"number % {SAMPLES_PER_BLOCK} = 0"
        )
        return aggregate_by(
            block_starts_df, self._key, __cuts="sort_array(collect_list(__place))"
        )

    def _with_block(self, rows: DataFrame, most_cuts: int) -> DataFrame:
        """Add ``__block``, the row's block index, by binary search over its key's boundaries; null if the key has none."""
        indexed_df = with_columns(
            rows.join(self._cuts, self._key, "left"),
            __block="nvl2(__cuts, 0, NULL)",
            __place=self._place,
        )
        indexed_df = break_codegen_stage(indexed_df)
        for bit in reversed(range(most_cuts.bit_length())):
            probe_expr = f"__block + {1 << bit}"
            indexed_df = with_columns(
                indexed_df,
                __block=f"IF(get(__cuts, {probe_expr} - 1) <= __place, {probe_expr}, __block)",
            )
        return indexed_df.drop("__cuts", "__place")

    def _carried_in(
        self,
        rows: DataFrame,
        totals: Mapping[str, str],
        before: Mapping[str, str],
        after: Mapping[str, str],
    ) -> DataFrame:
        """Compute the totals and lag/lead values that each block of a skewed key carries over from other blocks."""

        def boundary_value_expr(agg_function: str, expression: str) -> str:
            return f"{agg_function}({expression}, {self._place}) FILTER (WHERE ({expression}) IS NOT NULL)"

        # The key filter is pushed down to the scan, so only the skewed keys are computed twice.
        skewed_df = rows.filter(F.col(self._key[0]).isin(self._long_keys))
        block_aggregates_df = aggregate_by(
            skewed_df.join(self._cuts.select(self._key), self._key, "semi"),
            ["__block", *self._key],
            **{name: f"sum({expression})" for name, expression in totals.items()},
            **{
                name: boundary_value_expr("max_by", expression)
                for name, expression in before.items()
            },
            **{
                name: boundary_value_expr("min_by", expression)
                for name, expression in after.items()
            },
        )
        block_specs = [
            {name: name for name in spec} for spec in (totals, before, after)
        ]
        carry_exprs = _build_window_exprs(self._key, "__block", *block_specs)
        carry_exprs.update({name: f"{carry_exprs[name]} - {name}" for name in totals})
        fields = ", ".join(
            f"{expression} AS {name}" for name, expression in carry_exprs.items()
        )
        return block_aggregates_df.selectExpr(
            *self._key, "__block", f"struct({fields}) AS __carried"
        )


def _build_window_exprs(
    key: Sequence[str],
    order: str,
    totals: Mapping[str, str],
    before: Mapping[str, str],
    after: Mapping[str, str],
) -> dict[str, str]:
    window = f"PARTITION BY {', '.join(key)} ORDER BY {order}"
    cumulative_window = f"{window} ROWS UNBOUNDED PRECEDING"
    return {
        **{
            name: f"sum({expression}) OVER ({cumulative_window})"
            for name, expression in totals.items()
        },
        **{
            name: f"lag({expression}) IGNORE NULLS OVER ({window})"
            for name, expression in before.items()
        },
        **{
            name: f"lead({expression}) IGNORE NULLS OVER ({window})"
            for name, expression in after.items()
        },
    }
