"""Standard reports built on the warehouse tables. All thresholds are parameters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pawledger.functions.animals import UNKNOWN
from pawledger.functions.numbers import percent
from pawledger.functions.quoting import literal, is_in
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import parse_sort_keys, aggregate_by, top_k
from pawledger.plans.warehouse import FACT, MONTHLY_INTAKE, OUTCOME_SUMMARY, SCHEMAS

PETS = ("Dog", "Cat")

IS_KNOWN_BREED = f"primary_breed != '{UNKNOWN}'"
IS_ADOPTED = "outcome_category = 'Adoption'"
MEAN_STAY_EXPR = "round(avg(length_of_stay_days), 1)"

_INTAKE_VOLUME_ORDER = ("-total_intakes", "primary_breed", "animal_type")
_ADOPTION_RATE_ORDER = ("-adoption_rate_pct", "primary_breed")


def monthly_intake_trend(monthly: DataFrame, first_year: int = 2018) -> DataFrame:
    """Return intake counts per month and species from ``first_year`` onwards."""
    return monthly.filter(f"year >= {first_year}")


def monthly_intake_rolling(
    monthly: DataFrame, first_year: int = 2018, window_size: int = 3
) -> DataFrame:
    """Return the monthly intake trend with a rolling sum per species.

    BI workbooks depend on the column name ``rolling_3mo_avg``, but the value is a sum, and the window
    spans rows rather than months. See ``trends.monthly_intake_change`` for the true average.
    """
    window_spec = f"PARTITION BY animal_type ORDER BY year, month ROWS {window_size - 1} PRECEDING"
    trend_df = monthly_intake_trend(monthly, first_year)
    return with_columns(
        trend_df, rolling_3mo_avg=f"sum(intake_count) OVER ({window_spec})"
    )


def outcome_distribution(summary: DataFrame) -> DataFrame:
    """Compute each outcome category's percentage of the outcomes for its species."""
    pct_expr = percent(
        "outcome_count", "sum(outcome_count) OVER (PARTITION BY animal_type)"
    )
    return with_columns(summary.drop("avg_los_days"), pct_of_type=pct_expr)


def los_by_intake_type_range(
    fact: DataFrame, max_days: int = 730, min_animals: int = 50
) -> DataFrame:
    """Compute mean, min and max length of stay per intake type and species, excluding outliers and small groups."""
    filtered_df = fact.filter(
        f"intake_type IS NOT NULL AND length_of_stay_days <= {max_days}"
    )
    stay_stats_df = aggregate_by(
        filtered_df,
        ["intake_type", "animal_type"],
        animal_count="count(*)",
        avg_los_days=MEAN_STAY_EXPR,
        min_los_days="double(min(length_of_stay_days))",
        max_los_days="double(max(length_of_stay_days))",
    )
    return stay_stats_df.filter(f"animal_count >= {min_animals}")


def los_by_intake_type(
    fact: DataFrame, max_days: int = 730, min_animals: int = 50
) -> DataFrame:
    """Return ``los_by_intake_type_range`` without the min and max columns."""
    return los_by_intake_type_range(fact, max_days, min_animals).drop(
        "min_los_days", "max_los_days"
    )


def top_breeds_by_volume(
    fact: DataFrame, species: Sequence[str] = PETS, top: int = 20
) -> DataFrame:
    """Return the top breeds by animal count, ranked across all the given species."""
    known_breeds_df = fact.filter(is_in("animal_type", species)).filter(IS_KNOWN_BREED)
    breed_counts_df = aggregate_by(
        known_breeds_df, ["primary_breed", "animal_type"], total_intakes="count(*)"
    )
    return top_k(breed_counts_df, _INTAKE_VOLUME_ORDER, top)


def dog_breed_adoption_rate(
    fact: DataFrame, species: str = "Dog", min_animals: int = 100, top: int = 15
) -> DataFrame:
    """Return the top breeds by adoption rate, among those with at least ``min_animals`` animals."""
    breed_counts_df = aggregate_by(
        fact.filter(f"animal_type = {literal(species)}").filter(IS_KNOWN_BREED),
        ["primary_breed"],
        total="count(*)",
        adoptions=f"count_if({IS_ADOPTED})",
    ).filter(f"total >= {min_animals}")
    return top_k(
        with_columns(breed_counts_df, adoption_rate_pct=percent("adoptions", "total")),
        _ADOPTION_RATE_ORDER,
        top,
    )


def seasonal_intake(fact: DataFrame, species: Sequence[str] = PETS) -> DataFrame:
    """Count animals by species and calendar month of their latest intake, across all years."""
    group_keys = ["intake_season", "intake_month", "animal_type"]
    return aggregate_by(
        fact.filter(is_in("animal_type", species)), group_keys, intake_count="count(*)"
    )


def live_outcome_rate_by_year(
    fact: DataFrame,
    species: Sequence[str] = PETS,
    first_year: int = 2015,
    last_year: int = 2025,
) -> DataFrame:
    """Compute the percentage of live outcomes per outcome year and species."""
    period_df = fact.filter(
        f"outcome_year >= {first_year} AND outcome_year <= {last_year}"
    )
    yearly_counts_df = aggregate_by(
        period_df.filter(is_in("animal_type", species)),
        ["outcome_year AS year", "animal_type"],
        total_outcomes="count(*)",
        live_outcomes="sum(is_live_outcome)",
    )
    return with_columns(
        yearly_counts_df,
        live_outcome_rate_pct=percent("live_outcomes", "total_outcomes"),
    )


def named_vs_unnamed(fact: DataFrame, max_days: int = 365) -> DataFrame:
    """Compare outcome counts and mean length of stay for animals with and without a name at intake."""
    filtered_df = fact.filter(f"length_of_stay_days <= {max_days}")
    return aggregate_by(
        filtered_df,
        ["has_name", "outcome_category"],
        count="count(*)",
        avg_los_days=MEAN_STAY_EXPR,
    )


@dataclass(frozen=True)
class Report:
    """Definition of an exported report: build function, source table, sort order, schema and key."""

    build: Callable[[DataFrame], DataFrame]
    table: str
    order: tuple[str, ...]
    schema: str
    key: tuple[str, ...]

    def run(self, source_df: DataFrame) -> DataFrame:
        return self.sort(self.build(source_df))

    def sort(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*parse_sort_keys(self.order))


REPORTS = {
    "monthly_intake_trend": Report(
        monthly_intake_trend,
        MONTHLY_INTAKE,
        ("year", "month", "animal_type"),
        SCHEMAS[MONTHLY_INTAKE],
        ("year", "month", "animal_type"),
    ),
    "outcome_distribution": Report(
        outcome_distribution,
        OUTCOME_SUMMARY,
        ("animal_type", "-outcome_count", "outcome_category"),
        "animal_type string, outcome_category string, outcome_count bigint, pct_of_type double",
        ("animal_type", "outcome_category"),
    ),
    "los_by_intake_type": Report(
        los_by_intake_type,
        FACT,
        ("-avg_los_days", "intake_type", "animal_type"),
        "intake_type string, animal_type string, animal_count bigint, avg_los_days double",
        ("intake_type", "animal_type"),
    ),
    "top_breeds_by_volume": Report(
        top_breeds_by_volume,
        FACT,
        _INTAKE_VOLUME_ORDER,
        "primary_breed string, animal_type string, total_intakes bigint",
        ("primary_breed", "animal_type"),
    ),
    "dog_breed_adoption_rate": Report(
        dog_breed_adoption_rate,
        FACT,
        _ADOPTION_RATE_ORDER,
        "primary_breed string, total bigint, adoptions bigint, adoption_rate_pct double",
        ("primary_breed",),
    ),
    "seasonal_intake": Report(
        seasonal_intake,
        FACT,
        ("intake_month", "animal_type"),
        "intake_season string, intake_month int, animal_type string, intake_count bigint",
        ("intake_month", "animal_type"),
    ),
    "live_outcome_rate_by_year": Report(
        live_outcome_rate_by_year,
        FACT,
        ("year", "animal_type"),
        "year int, animal_type string, total_outcomes bigint, live_outcomes bigint, live_outcome_rate_pct double",
        ("year", "animal_type"),
    ),
    "named_vs_unnamed": Report(
        named_vs_unnamed,
        FACT,
        ("has_name", "-count", "outcome_category"),
        "has_name int, outcome_category string, count bigint, avg_los_days double",
        ("has_name", "outcome_category"),
    ),
}
