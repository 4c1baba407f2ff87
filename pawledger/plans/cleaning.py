"""Clean raw feed records into events with derived features. No step requires a shuffle.

The functions accept both batch and streaming DataFrames. Optional columns may be missing, and
unknown columns are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.feeds import INTAKES, OUTCOMES, Feed
from pawledger.functions import animals, text
from pawledger.functions.quoting import identifier
from pawledger.functions.times import calendar_parts
from pawledger.operators.columns import (
    break_codegen_stage,
    with_columns,
    rename_conflicting_columns,
    nullify_missing_markers,
    with_parsed_timestamp,
)

INTAKE_FEATURES = (
    "neuter_status_intake",
    "sex",
    "age_days_intake",
    "age_years_intake",
    "age_group",
    "primary_breed",
    "is_mix",
    "has_name",
)

OUTCOME_FEATURES = (
    "neuter_status_outcome",
    "sex_outcome",
    "outcome_category",
    "is_live_outcome",
    "primary_breed",
)


def clean_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Clean raw records as intakes or outcomes, depending on ``feed``."""
    return clean_intakes(raw) if feed == INTAKES else clean_outcomes(raw)


def clean_intakes(raw: DataFrame) -> DataFrame:
    """Return intakes with a valid timestamp, adding calendar, sex, age, breed and name features."""
    events, output_columns = _apply_common_cleaning(raw, INTAKES, INTAKE_FEATURES)
    events = with_columns(
        events,
        name=f"coalesce({text.title_case('name')}, '')",
        __sex=text.normalize_whitespace("sex_upon_intake"),
        __age=text.normalize_whitespace("age_upon_intake"),
        __breed=animals.first_breed("breed"),
    )
    events = with_columns(
        events,
        neuter_status_intake=animals.neuter_status("__sex"),
        sex=animals.parse_sex("__sex"),
        age_days_intake=animals.age_days("__age"),
        primary_breed=animals.primary_breed("__breed"),
        is_mix=animals.is_mix("breed"),
        has_name="name != ''",
    )
    events = with_columns(
        events,
        age_years_intake=animals.age_years("age_days_intake"),
        age_group=animals.age_group("age_days_intake"),
    )
    return events.selectExpr(*output_columns)


def clean_outcomes(raw: DataFrame) -> DataFrame:
    """Return outcomes with a valid timestamp, adding calendar, sex, breed and category features."""
    events, output_columns = _apply_common_cleaning(
        raw, OUTCOMES, OUTCOME_FEATURES, __wording="lower(outcome_type)"
    )
    events = with_columns(
        events,
        outcome_category=animals.outcome_category("__wording"),
        __sex=text.normalize_whitespace("sex_upon_outcome"),
        __breed=animals.first_breed("breed"),
    )
    events = with_columns(
        events,
        neuter_status_outcome=animals.neuter_status("__sex"),
        sex_outcome=animals.parse_sex("__sex"),
        is_live_outcome=animals.is_live_outcome("outcome_category"),
        primary_breed=animals.primary_breed("__breed"),
    )
    return events.selectExpr(*output_columns)


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, unchanged, with a rejection ``reason``."""
    raw = rename_conflicting_columns(raw, ["reason"])
    rejected_df = (
        with_parsed_timestamp(raw, "datetime", "__time")
        .filter("__time IS NULL")
        .drop("__time")
    )
    has_datetime = f"{text.strip(text.null_if_missing('datetime'))} != ''"
    return with_columns(
        rejected_df,
        reason=f"IF({has_datetime}, 'invalid_datetime', 'missing_datetime')",
    )


def _apply_common_cleaning(
    raw: DataFrame, feed: Feed, features: Sequence[str], **raw_label_exprs: str
) -> tuple[DataFrame, list[str]]:
    """Apply the steps shared by both feeds: missing values, event time, calendar columns and labels.

    Returns the events and the column list of the final table, which ends with ``features``.
    ``raw_label_exprs`` define helper columns computed from the labels before they are title-cased.
    """
    missing_columns = [name for name in feed.required if name not in raw.columns]
    if missing_columns:
        raise ValueError(
            f"the {feed.name} feed lacks the columns {', '.join(missing_columns)}"
        )

    renames = {"datetime": feed.time_column, "monthyear": f"{feed.event}_monthyear"}
    calendar_exprs = calendar_parts(feed.time_column, feed.event)
    events = rename_conflicting_columns(
        raw, [*renames.values(), *calendar_exprs, *features]
    ).withColumnsRenamed(renames)
    output_columns = [*map(identifier, events.columns), *calendar_exprs, *features]
    label_exprs = {
        name: text.label(name) for name in feed.labels if name in events.columns
    }

    events = with_parsed_timestamp(events, feed.time_column, feed.time_column)
    events = nullify_missing_markers(events.filter(f"{feed.time_column} IS NOT NULL"))
    return (
        break_codegen_stage(
            with_columns(events, **label_exprs, **calendar_exprs, **raw_label_exprs)
        ),
        output_columns,
    )
