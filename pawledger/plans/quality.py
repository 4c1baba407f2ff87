"""Data quality checks on the raw feeds and the warehouse for missing, duplicate, dropped and conflicting records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.feeds import Feed
from pawledger.functions.animals import UNKNOWN, age_group
from pawledger.functions.quoting import literal
from pawledger.functions.text import is_missing_marker, null_if_missing
from pawledger.operators.columns import with_columns, with_parsed_timestamp
from pawledger.operators.relational import create_local_df, union_by_name, aggregate_by
from pawledger.plans.stays import merge_stays

# Fields present in both feeds, mapped to their column names in the cleaned outcomes.
SHARED_FIELDS = {
    "animal_type": "animal_type",
    "primary_breed": "primary_breed",
    "sex": "sex_outcome",
}


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each text column: missing-value counts, plus distinct count, max length and mode of the other values."""
    unpivoted_df = raw_df.unpivot([], list(columns), "column_name", "value")
    value_counts_df = aggregate_by(
        unpivoted_df, ["column_name", "value"], uses="count(*)"
    )
    # Zero-count placeholder rows keep every column in the result, even for an empty feed.
    placeholder_df = create_local_df(
        raw_df.sparkSession,
        [(name, None, 0) for name in columns],
        value_counts_df.schema.toNullable(),
    )
    non_marker_filter = "FILTER (WHERE NOT marker)"
    mode_expr = f"(min(struct(-uses AS rarity, value)) {non_marker_filter})"
    return aggregate_by(
        with_columns(
            value_counts_df.union(placeholder_df), marker=is_missing_marker("value")
        ),
        ["column_name"],
        row_count="sum(uses)",
        null_count="sum(IF(value IS NULL, uses, 0))",
        marker_count="sum(IF(marker, uses, 0))",
        distinct_count=f"count(*) {non_marker_filter}",
        max_length=f"max(length(value)) {non_marker_filter}",
        top_value=f"{mode_expr}.value",
        top_count=f"-{mode_expr}.rarity",
    )


def find_duplicate_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Find animal id and timestamp pairs with multiple records; a ``variant_count`` of 1 means exact duplicates."""
    variants_df = aggregate_by(
        raw_df.filter(f"NOT {is_missing_marker('animal_id')}"),
        feed.columns,
        copies="count(*)",
        last_seq="max(source_seq)",
    )
    event_counts_df = aggregate_by(
        with_parsed_timestamp(variants_df, "datetime", "event_time").filter(
            "event_time IS NOT NULL"
        ),
        ["animal_id", "event_time"],
        record_count="sum(copies)",
        variant_count="count(*)",
        kept_seq="max(last_seq)",
    )
    return event_counts_df.filter("record_count > 1")


def audit_pairing_losses(raw_intakes: DataFrame, raw_outcomes: DataFrame) -> DataFrame:
    """Return every animal in the raw feeds with a ``status`` explaining why it does or does not have a stay."""
    records_df = union_by_name(
        raw_df.selectExpr(
            f"{null_if_missing('animal_id')} AS animal_id",
            "datetime",
            f"{is_intake} AS is_intake",
        )
        for raw_df, is_intake in ((raw_intakes, "true"), (raw_outcomes, "false"))
    )
    animal_stats_df = aggregate_by(
        with_parsed_timestamp(records_df, "datetime", "event_time"),
        ["animal_id"],
        raw_records="count(*)",
        intake_count="count(event_time) FILTER (WHERE is_intake)",
        outcome_count="count(event_time) FILTER (WHERE NOT is_intake)",
        last_intake="max(event_time) FILTER (WHERE is_intake)",
        last_outcome="max(event_time) FILTER (WHERE NOT is_intake)",
    )
    status_expr = """CASE
        WHEN intake_count + outcome_count = 0 THEN 'no_valid_event'
        WHEN intake_count = 0 THEN 'no_intake'
        WHEN outcome_count = 0 THEN 'no_outcome'
        WHEN last_outcome < last_intake THEN 'outcome_before_intake'
        ELSE 'kept'
    END"""
    return with_columns(animal_stats_df, status=status_expr)


def find_feed_conflicts(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find the fields where a stay's cleaned intake and outcome have different known values."""
    outcome_aliases = {
        f"retyped_{field}": column for field, column in SHARED_FIELDS.items()
    }
    stack_args = ", ".join(
        f"{literal(field)}, {field}, retyped_{field}" for field in SHARED_FIELDS
    )
    comparison_df = merge_stays(
        intakes, outcomes, more_from_outcome=outcome_aliases
    ).selectExpr(
        "animal_id",
        f"stack({len(outcome_aliases)}, {stack_args}) AS (field_name, intake_value, outcome_value)",
    )
    unknown_literal = literal(UNKNOWN.lower())
    return comparison_df.filter(
        "intake_value != outcome_value AND lower(intake_value) != lower(outcome_value) "
        f"AND lower(intake_value) != {unknown_literal} AND lower(outcome_value) != {unknown_literal}"
    )


def find_age_conflicts(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find stays whose age group differs from the one derived from the outcome's date of birth.

    Most have an unparseable age, in which case ``age_group_by_birth`` is the corrected value.
    """
    stays_df = merge_stays(
        intakes, outcomes, more_from_outcome={"date_of_birth": "date_of_birth"}
    )
    stays_df = with_columns(
        with_parsed_timestamp(stays_df, "date_of_birth", "born"),
        age_days_by_birth="date_diff(intake_date, date(born))",
    )
    problem_expr = f"""CASE
        WHEN age_days_by_birth < 0 THEN 'born_after_intake'
        WHEN age_group = '{UNKNOWN}' THEN 'age_unreadable'
        ELSE 'other_age_group'
    END"""
    comparison_df = stays_df.filter("born IS NOT NULL").selectExpr(
        "animal_id",
        "age_upon_intake",
        "age_group",
        "date(born) AS birth_date",
        f"IF(age_days_by_birth >= 0, {age_group('age_days_by_birth')}, NULL) AS age_group_by_birth",
        f"{problem_expr} AS problem",
    )
    return comparison_df.filter("NOT age_group <=> age_group_by_birth")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return ``rows_checked`` and ``violations``, the number of rows where ``column`` is null."""
    return aggregate_by(
        df, [], rows_checked="count(*)", violations=f"count_if({column} IS NULL)"
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``rows_checked`` and ``violations``, the number of rows with a null or duplicate key in ``columns``."""
    key_counts_df = aggregate_by(df, columns, uses="count(*)")
    return _count_violations(
        key_counts_df,
        " OR ".join(["uses > 1", *(f"{column} IS NULL" for column in columns)]),
    )


def check_foreign_key(df: DataFrame, column: str, dimension_df: DataFrame) -> DataFrame:
    """Return ``rows_checked`` and ``violations``, the number of rows whose non-null key is not in ``dimension_df``."""
    dimension_keys_df = aggregate_by(dimension_df, [column], listed="count(*)")
    key_counts_df = aggregate_by(df, [column], uses="count(*)").join(
        dimension_keys_df, column, "left"
    )
    return _count_violations(key_counts_df, f"{column} IS NOT NULL AND listed IS NULL")


def _count_violations(key_counts_df: DataFrame, violation_condition: str) -> DataFrame:
    return aggregate_by(
        key_counts_df,
        [],
        rows_checked="coalesce(sum(uses), 0)",
        violations=f"coalesce(sum(uses) FILTER (WHERE {violation_condition}), 0)",
    )
