"""Datasets for the dashboard's six charts, each derived from one report."""

from pyspark.sql import DataFrame

from pawledger.functions.animals import CATEGORY_COLUMNS
from pawledger.functions.quoting import is_in
from pawledger.functions.times import month_start
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import pivot_fill_zero, top_k, with_position
from pawledger.plans.reports import PETS, REPORTS

# Minimum live outcome rate, in percent, for a shelter to qualify as no-kill.
LIVE_RATE_TARGET = 90

_IS_PET = is_in("animal_type", PETS)


def monthly_series(trend: DataFrame) -> DataFrame:
    """Return monthly dog and cat intake counts, keyed by the first day of the month."""
    date_expr = month_start("year", "month")
    return trend.filter(_IS_PET).selectExpr(
        f"{date_expr} AS date", "animal_type", "intake_count"
    )


def outcome_matrix(distribution: DataFrame) -> DataFrame:
    """Pivot dog and cat outcome counts by category and add the chart's stacking order."""
    counts = with_columns(
        distribution.filter(_IS_PET),
        total="sum(outcome_count) OVER (PARTITION BY outcome_category)",
    )
    sorted_categories_expr = (
        "sort_array(collect_set(struct(-total, outcome_category)) OVER ())"
    )
    counts = with_columns(
        counts, category_order=f"{sorted_categories_expr}.outcome_category"
    )
    index_columns = ["animal_type", "category_order"]
    pivoted_df = pivot_fill_zero(
        counts, index_columns, "outcome_category", "outcome_count", CATEGORY_COLUMNS
    )
    return pivoted_df.select(
        "animal_type", *CATEGORY_COLUMNS.values(), "category_order"
    )


def live_rate_target(rates: DataFrame, target: float = LIVE_RATE_TARGET) -> DataFrame:
    """Return the yearly live outcome rate and whether the rounded rate meets ``target``."""
    return rates.selectExpr(
        "year",
        "animal_type",
        "live_outcome_rate_pct",
        f"live_outcome_rate_pct >= {target} AS meets_target",
    )


def top_dog_breeds(volumes: DataFrame, top: int = 15) -> DataFrame:
    """Return the top dog breeds by intake volume, numbered in ascending order of intakes."""
    top_breeds = top_k(
        volumes.filter("animal_type = 'Dog'"),
        REPORTS["top_breeds_by_volume"].order,
        top,
    )
    ranked_df = with_position(top_breeds, ["total_intakes", "primary_breed"])
    return ranked_df.select("position", "primary_breed", "total_intakes")


def adoption_bands(rates: DataFrame, target: float = 50) -> DataFrame:
    """Number breeds by ascending adoption rate and flag those below ``target``."""
    return with_position(rates, ["adoption_rate_pct", "primary_breed"]).selectExpr(
        "position",
        "primary_breed",
        "adoption_rate_pct",
        f"adoption_rate_pct < {target} AS below_target",
    )


def los_matrix(stays: DataFrame) -> DataFrame:
    """Pivot mean length of stay per intake type into cat and dog columns, numbered by the dog value."""
    pivot_columns = {"Cat": "cat", "Dog": "dog"}
    pivoted_df = pivot_fill_zero(
        stays.filter(_IS_PET),
        ["intake_type"],
        "animal_type",
        "avg_los_days",
        pivot_columns,
    )
    return with_position(pivoted_df, ["dog", "intake_type"]).select(
        "position", "intake_type", "cat", "dog"
    )


# Maps each chart dataset to its source report and transformation.
DATASETS = {
    "dash_monthly_series": ("monthly_intake_trend", monthly_series),
    "dash_outcome_matrix": ("outcome_distribution", outcome_matrix),
    "dash_live_rate_target": ("live_outcome_rate_by_year", live_rate_target),
    "dash_top_dog_breeds": ("top_breeds_by_volume", top_dog_breeds),
    "dash_adoption_bands": ("dog_breed_adoption_rate", adoption_bands),
    "dash_los_matrix": ("los_by_intake_type", los_matrix),
}
