"""Raking (iterative proportional fitting): weight each group to match the overall marginal distributions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pawledger.operators.columns import with_columns
from pawledger.operators.relational import join_null_safe, aggregate_by


def rake(
    cells_df: DataFrame,
    group_column: str,
    covariates: Sequence[str],
    num_iterations: int,
) -> DataFrame:
    """Add a ``weight`` to ``cells_df``, which holds the ``size`` of each combination of group and covariates.

    Each iteration rescales a group's weights one covariate at a time so that every value, including
    null, matches its marginal total across all groups. Only the ratios of weights within a group
    are meaningful. ``cells_df`` is read several times, so it should be materialized.

    Rows with equal covariates always get equal weights, so a cell can represent any number of rows.
    Task memory per group is bounded by the cardinality of the covariates, not by the row count.
    """

    def rake_group(group_table: pa.Table) -> pa.Table:
        weights = group_table["weight"].to_numpy()
        codes = {
            covariate: group_table[covariate]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            for covariate in covariates
        }
        for covariate in list(covariates) * num_iterations:
            marginal_totals = np.bincount(codes[covariate], weights)[codes[covariate]]
            weights = (
                weights
                * group_table[f"target_{covariate}"].to_numpy()
                / marginal_totals
            )
        return group_table.set_column(
            group_table.column_names.index("weight"), "weight", pa.array(weights)
        )

    weighted_df = with_columns(cells_df, weight="double(size)")
    for covariate in covariates:
        targets_df = aggregate_by(
            cells_df, [covariate], **{f"target_{covariate}": "double(sum(size))"}
        )
        weighted_df = join_null_safe(weighted_df, targets_df, [covariate], "inner")
    raked_df = weighted_df.groupBy(group_column).applyInArrow(
        rake_group, weighted_df.schema.toNullable()
    )
    return raked_df.select(*cells_df.columns, "weight")
