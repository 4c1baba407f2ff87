"""Show how the cleaning rules parse each distinct feed value, so they can be validated against the data.

Values are grouped and counted first, so each rule runs once per distinct value rather than once per record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.functions import animals, text
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by


def age_readings(ages: DataFrame) -> DataFrame:
    """Parse each distinct value of a single-column DataFrame into age in days, age in years and age group."""
    value_counts_df = with_columns(
        _count_distinct_values(ages, "age_text"),
        words=text.normalize_whitespace("age_text"),
    )
    return with_columns(value_counts_df, age_days=animals.age_days("words")).selectExpr(
        "age_text",
        "age_days",
        f"{animals.age_years('age_days')} AS age_years",
        f"{animals.age_group('age_days')} AS age_group",
        "record_count",
    )


def sex_readings(sexes: DataFrame) -> DataFrame:
    """Parse each distinct value of a single-column DataFrame into neuter status and sex."""
    return with_columns(
        _count_distinct_values(sexes, "sex_text"),
        words=text.normalize_whitespace("sex_text"),
    ).selectExpr(
        "sex_text",
        f"{animals.neuter_status('words')} AS neuter_status",
        f"{animals.parse_sex('words')} AS sex",
        "record_count",
    )


def breed_readings(breeds: DataFrame) -> DataFrame:
    """Parse each distinct value of a single-column DataFrame into primary breed and mixed-breed flag."""
    return with_columns(
        _count_distinct_values(breeds, "breed"),
        named_first=animals.first_breed("breed"),
    ).selectExpr(
        "breed",
        f"{animals.primary_breed('named_first')} AS primary_breed",
        f"{animals.is_mix('breed')} AS is_mix",
        "record_count",
    )


def outcome_readings(wordings: DataFrame) -> DataFrame:
    """Map each distinct value of a single-column DataFrame to its outcome category and live outcome flag."""
    category_expr = animals.outcome_category("lower(outcome_type)")
    return with_columns(
        _count_distinct_values(wordings, "outcome_type"), outcome_category=category_expr
    ).selectExpr(
        "outcome_type",
        "outcome_category",
        f"{animals.is_live_outcome('outcome_category')} AS is_live_outcome",
        "record_count",
    )


def normalize_label_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the title-cased form and record count of each distinct non-missing value in the given feed columns."""
    unpivoted_df = raw_df.unpivot([], list(columns), "column_name", "raw_value")
    return aggregate_by(
        unpivoted_df.filter(f"NOT {text.is_missing_marker('raw_value')}"),
        ["column_name", "raw_value"],
        clean_value=text.title_case("raw_value"),
        record_count="count(*)",
    )


def _count_distinct_values(df: DataFrame, alias: str) -> DataFrame:
    """Count the records for each distinct value, grouping all missing values under null."""
    (column,) = df.columns
    return aggregate_by(
        df, [f"{text.null_if_missing(column)} AS {alias}"], record_count="count(*)"
    )
