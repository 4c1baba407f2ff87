"""Gap filling for time series."""

from pyspark.sql import DataFrame

from pawledger.operators.relational import with_global_aggregates


def fill_date_gaps(
    counts: DataFrame, date_col: str, interval: str, series_col: str
) -> DataFrame:
    """Add missing dates so that every series has one row per interval over the global date range.

    All other columns are treated as counts and filled with 0. ``interval`` is a SQL interval such
    as ``1 DAY``. ``counts`` is read several times, so it should be materialized first.
    """
    date_ranges = with_global_aggregates(
        counts.select(series_col).distinct(),
        counts,
        span=f"array(min({date_col}), max({date_col}))",
    )
    timestamps_expr = f"sequence(cast(span[0] AS timestamp_ntz), cast(span[1] AS timestamp_ntz), INTERVAL {interval})"
    date_spine = date_ranges.selectExpr(
        f"explode(cast({timestamps_expr} AS array<date>)) AS {date_col}", series_col
    )
    return date_spine.join(counts, [date_col, series_col], "left").fillna(0)
