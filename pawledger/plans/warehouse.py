"""Schemas and builders for the warehouse's fact table, two aggregate tables and three dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.functions.animals import is_live_outcome
from pawledger.functions.text import null_if_missing
from pawledger.operators.numbering import with_hashed_row_number
from pawledger.operators.relational import (
    aggregate_by,
    with_global_aggregates,
    with_position,
)
from pawledger.storage.scratch import materialize

FACT = "fact_animal"
MONTHLY_INTAKE = "agg_monthly_intake"
OUTCOME_SUMMARY = "agg_outcome_summary"
SPECIES_DIM = "dim_animal_type"
BREED_DIM = "dim_breed"
CATEGORY_DIM = "dim_outcome_category"

FACT_COLUMNS = {
    "animal_id": "string",
    "name": "string",
    "has_name": "int",
    "intake_date": "date",
    "intake_year": "int",
    "intake_month": "int",
    "intake_season": "string",
    "intake_dow": "string",
    "intake_type": "string",
    "intake_condition": "string",
    "found_location": "string",
    "animal_type": "string",
    "primary_breed": "string",
    "is_mix": "int",
    "color": "string",
    "sex": "string",
    "neuter_status_intake": "string",
    "age_group": "string",
    "age_years_intake": "double",
    "age_days_intake": "double",
    "outcome_date": "date",
    "outcome_year": "int",
    "outcome_month": "int",
    "outcome_season": "string",
    "outcome_dow": "string",
    "outcome_type": "string",
    "outcome_subtype": "string",
    "outcome_category": "string",
    "is_live_outcome": "int",
    "neuter_status_outcome": "string",
    "length_of_stay_days": "int",
}

SCHEMAS = {
    FACT: ", ".join(f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()),
    MONTHLY_INTAKE: "year int, month int, animal_type string, intake_count bigint",
    OUTCOME_SUMMARY: (
        "animal_type string, outcome_category string, outcome_count bigint, avg_los_days double"
    ),
    SPECIES_DIM: "animal_type_id bigint, animal_type string",
    BREED_DIM: "breed_id bigint, primary_breed string",
    CATEGORY_DIM: "outcome_category_id bigint, outcome_category string, is_live_outcome int",
}


def fact_animal(stays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the fact columns present in ``stays``.

    Flags are cast to 0 or 1, and remaining missing-value markers are replaced with null.
    """
    column_exprs = {
        name: null_if_missing(name) if data_type == "string" else f"{data_type}({name})"
        for name, data_type in FACT_COLUMNS.items()
    }
    return stays.selectExpr(
        *keep,
        *(
            f"{expr} AS {name}"
            for name, expr in column_exprs.items()
            if name in stays.columns
        ),
    )


def build_monthly_intake(intakes: DataFrame) -> DataFrame:
    """Count cleaned intakes per month and species, including repeat visits."""
    group_keys = ["intake_year AS year", "intake_month AS month", "animal_type"]
    # Drop null species by their zero count; filtering on animal_type would evaluate its cleaning expression twice.
    return aggregate_by(intakes, group_keys, intake_count="count(animal_type)").filter(
        "intake_count > 0"
    )


def build_outcome_summary(fact: DataFrame) -> DataFrame:
    """Count non-null animal IDs and compute mean stay (rounded half to even) per species and outcome category."""
    return aggregate_by(
        fact.filter("animal_type IS NOT NULL"),
        ["animal_type", "outcome_category"],
        outcome_count="count(animal_id)",
        avg_los_days="bround(avg(length_of_stay_days), 1)",
    )


def get_new_dimension_rows(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return fact values missing from an (id, value) dimension, with surrogate keys continuing from its maximum ID."""
    key_col, value_col = dimension.columns
    distinct_values = (
        fact.select(value_col).filter(f"{value_col} IS NOT NULL").distinct()
    )
    new_values = materialize(distinct_values.join(dimension, value_col, "anti"))
    numbered = with_global_aggregates(
        with_hashed_row_number(new_values, value_col),
        dimension,
        last_id=f"max({key_col})",
    )
    return numbered.selectExpr(f"coalesce(last_id, 0) + row_no AS {key_col}", value_col)


def build_species_dimension(fact: DataFrame) -> DataFrame:
    """Build the species dimension, with surrogate keys that start at 1 and depend only on the species names."""
    species = materialize(fact.select("animal_type").dropna().distinct())
    return with_hashed_row_number(species, "animal_type").selectExpr(
        "row_no AS animal_type_id", "animal_type"
    )


def build_category_dimension(fact: DataFrame) -> DataFrame:
    """Build the outcome category dimension (at most six rows), with surrogate keys assigned in name order."""
    numbered = with_position(
        fact.select("outcome_category").distinct(), ["outcome_category"]
    )
    return numbered.selectExpr(
        "bigint(position) AS outcome_category_id",
        "outcome_category",
        f"int({is_live_outcome('outcome_category')}) AS is_live_outcome",
    )
