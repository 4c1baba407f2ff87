"""Monthly intake forecast that distributes the previous year's total over a seasonal profile."""

from pyspark.sql import DataFrame

from pawledger.functions.times import month_start
from pawledger.operators.relational import aggregate_by

# Exponential decay in the seasonal profile: each year's weight relative to the following year.
YEARLY_DECAY = 0.75


def forecast_monthly_intake(monthly_df: DataFrame, year: int = 2025) -> DataFrame:
    """Return forecast and actual intakes for each month of ``year``, for every species seen before it.

    The forecast uses earlier years only. Add-one smoothing per month keeps the seasonal profile of
    a rare species from being dominated by spikes.
    """
    month_stats_df = aggregate_by(
        monthly_df.filter(f"year <= {year}"),
        ["animal_type", "month"],
        first_year="min(year)",
        usual=f"sum(IF(year < {year}, intake_count * pow({YEARLY_DECAY}, {year - 1} - year), 0))",
        last_year=f"sum(IF(year = {year - 1}, intake_count, 0))",
        actual=f"sum(IF(year = {year}, intake_count, 0))",
    )
    species_stats_df = aggregate_by(
        month_stats_df,
        ["animal_type"],
        first_year="min(first_year)",
        scale="sum(last_year) / (sum(usual) + 12)",
        by_month="map_from_entries(collect_list(struct(month, struct(usual, actual))))",
    )
    species_months_df = species_stats_df.filter(f"first_year < {year}").selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    )
    return species_months_df.selectExpr(
        "animal_type",
        f"{month_start(str(year), 'month')} AS month_start",
        "coalesce(by_month[month].actual, 0) AS actual_count",
        "scale * (coalesce(by_month[month].usual, 0) + 1) AS forecast_count",
    )
