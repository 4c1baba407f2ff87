"""Reconstruct the stays of animals with a missing or placeholder id using record linkage.

Similar events share a blocking key and are paired like parentheses: an outcome closes the latest
open intake. This matches a whole litter without enumerating all its pairs, and an intake with no
recorded outcome stays open without shifting the other pairs. Each event gets several blocking keys,
based on appearance and birth date. Candidate pairs are validated against name, age and time, then
resolved to one-to-one matches. Unmatched events get a second pass in which one appearance field may differ.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from pawledger.functions.animals import DAYS_PER_UNIT, age_unit_days
from pawledger.functions.text import normalize_whitespace, strip_column
from pawledger.operators.columns import (
    break_codegen_stage,
    with_columns,
    with_parsed_timestamp,
)
from pawledger.operators.relational import latest_per_key, union_by_name
from pawledger.operators.sequences import KeyedSequences
from pawledger.plans.linkage import normalize_name
from pawledger.plans.stays import LENGTH_OF_STAY_EXPR
from pawledger.plans.visits import EVENT_ORDER, IS_UNREGISTERED
from pawledger.storage.scratch import materialize

APPEARANCE_COLUMNS = ("animal_type", "breed", "color", "sex")


def match_visits(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return every unregistered cleaned intake with its most likely outcome, if any.

    There is no limit on length of stay, and each outcome is matched at most once. ``evidence`` is
    ``birth_date`` if the outcome's date of birth is consistent with the age at intake, ``looks`` if
    either is unknown, and null for unmatched intakes.
    """
    events = materialize(_build_unregistered_events(intakes, outcomes))
    strict_matches_df = _match_one_to_one(
        _filter_plausible_pairs(
            _pair_by_nesting_depth(_explode_blocking_keys(events, [APPEARANCE_COLUMNS]))
        )
    )

    matched_keys_df = strict_matches_df.selectExpr(
        "stack(2, intake_seq, false, outcome_seq, true) AS (source_seq, is_outcome)"
    )
    unmatched_df = materialize(
        events.filter("born_by IS NOT NULL").join(
            matched_keys_df, ["source_seq", "is_outcome"], "anti"
        )
    )
    relaxed_pairs_df = _filter_plausible_pairs(
        _pair_by_nesting_depth(
            _explode_blocking_keys(
                unmatched_df,
                list(combinations(APPEARANCE_COLUMNS, len(APPEARANCE_COLUMNS) - 1)),
            )
        )
    )
    matches_df = strict_matches_df.union(
        _match_one_to_one(relaxed_pairs_df.filter("birth_fits"))
    )

    intake_events_df = events.filter("NOT is_outcome").selectExpr(
        "source_seq AS intake_seq",
        "animal_type",
        "primary_breed",
        "event_time AS intake_datetime",
    )
    return intake_events_df.join(matches_df, "intake_seq", "left").selectExpr(
        *intake_events_df.columns,
        "outcome_seq",
        "outcome_datetime",
        "outcome_category",
        f"{LENGTH_OF_STAY_EXPR} AS length_of_stay_days",
        "CASE birth_fits WHEN true THEN 'birth_date' WHEN false THEN 'looks' END AS evidence",
    )


def _build_unregistered_events(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build events with hashed appearance fields (``looks``) and a birth range in epoch days (``born_from`` to ``born_by``)."""
    appearance_hashes = ", ".join(
        f"xxhash64(lower({strip_column(field)})) AS {field}"
        for field in APPEARANCE_COLUMNS
    )
    name_expr = f"nullif({normalize_name('name')}, '')"
    shared_columns = (
        "source_seq",
        "animal_type",
        "primary_breed",
        f"{name_expr} AS called",
        f"struct({appearance_hashes}) AS looks",
    )

    # Ages are recorded in whole units, so the animal may be up to one unit older.
    with_age_df = with_columns(
        break_codegen_stage(intakes.filter(IS_UNREGISTERED)),
        age=normalize_whitespace("age_upon_intake"),
    )
    intake_events_df = with_columns(
        with_age_df,
        age_unit=age_unit_days("age"),
        born_by="unix_date(intake_date) - age_days_intake",
    )
    outcome_events_df = with_parsed_timestamp(
        outcomes.filter(IS_UNREGISTERED), "date_of_birth", "born"
    )
    outcome_events_df = with_columns(
        outcome_events_df, sex="sex_outcome", born_by="unix_date(date(born))"
    )
    return union_by_name(
        [
            intake_events_df.selectExpr(
                *shared_columns,
                "intake_datetime AS event_time",
                "false AS is_outcome",
                "born_by",
                "age_unit",
            ),
            outcome_events_df.selectExpr(
                *shared_columns,
                "outcome_datetime AS event_time",
                "true AS is_outcome",
                "born_by",
                "outcome_category",
            ),
        ]
    ).selectExpr("*", "born_by - age_unit + 1 AS born_from")


def _explode_blocking_keys(
    events: DataFrame, field_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode events to one row per blocking key (``queue``): each field set, alone and with each birth date bin."""

    # Birth dates are binned by age unit, so an intake's birth range overlaps at most two bins.
    def build_birth_bin_expr(day_column: str, unit_days: str | int) -> str:
        return f"xxhash64({unit_days}, floor({day_column} / {unit_days}))"

    outcome_bins = ", ".join(
        build_birth_bin_expr("born_by", unit_days)
        for unit_days in DAYS_PER_UNIT.values()
    )
    intake_bins = ", ".join(
        build_birth_bin_expr(day_column, "age_unit")
        for day_column in ("born_from", "born_by")
    )
    bins_expr = f"IF(born_by IS NULL, array(), IF(is_outcome, array({outcome_bins}), array({intake_bins})))"
    blocking_key_exprs = (
        f"xxhash64(birth, {', '.join(f'looks.{field}' for field in fields)})"
        for fields in field_sets
    )
    binned_df = events.selectExpr(
        "*", f"explode(array_union(array(0L), {bins_expr})) AS birth"
    )
    keyed_df = binned_df.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(blocking_key_exprs)}))) AS queue"
    )
    return keyed_df.drop("animal_type", "primary_breed", "looks", "birth")


def _pair_by_nesting_depth(keyed_df: DataFrame) -> DataFrame:
    """Pair each intake with the next event (``closer``) with the same blocking key and nesting depth, if it is an outcome."""
    count_exprs = {"opened": "int(NOT is_outcome)", "closed": "int(is_outcome)"}
    running_counts_df = (
        KeyedSequences(keyed_df, ["queue"], EVENT_ORDER)
        .scan(totals=count_exprs)
        .filter("opened > 0")
    )
    with_depth_df = materialize(
        running_counts_df.selectExpr(
            *keyed_df.columns, "opened - closed + int(is_outcome) AS depth"
        )
    )
    next_event_expr = (
        "struct(is_outcome, source_seq, event_time, outcome_category, called, born_by)"
    )
    paired_df = KeyedSequences(with_depth_df, ["queue", "depth"], EVENT_ORDER).scan(
        after={"closer": next_event_expr}
    )
    return paired_df.filter("NOT is_outcome AND closer.is_outcome")


def _filter_plausible_pairs(pairs_df: DataFrame) -> DataFrame:
    """Drop candidate pairs with conflicting names or birth dates, and add the columns used to rank the rest."""
    flagged_df = with_columns(
        pairs_df,
        name_fits="called = closer.called",
        birth_fits="closer.born_by >= born_from AND closer.born_by <= born_by",
    )
    return flagged_df.filter(
        "name_fits IS NOT FALSE AND birth_fits IS NOT FALSE"
    ).selectExpr(
        "source_seq AS intake_seq",
        "closer.source_seq AS outcome_seq",
        "closer.event_time AS outcome_datetime",
        "closer.outcome_category AS outcome_category",
        "name_fits IS TRUE AS name_fits",
        "birth_fits IS TRUE AS birth_fits",
        "bigint(event_time - closer.event_time) AS closeness",
    )


def _match_one_to_one(pairs_df: DataFrame) -> DataFrame:
    """Match greedily: keep the best pair per intake, then per outcome, and repeat until no candidates remain."""
    ranking_columns = [
        "name_fits",
        "birth_fits",
        "closeness",
        "intake_seq",
        "outcome_seq",
    ]
    candidates_df = materialize(pairs_df.distinct())
    match_dfs = [candidates_df.limit(0)]
    while not candidates_df.isEmpty():
        matched_df = materialize(
            latest_per_key(
                latest_per_key(candidates_df, ["intake_seq"], ranking_columns),
                ["outcome_seq"],
                ranking_columns,
            )
        )
        match_dfs.append(matched_df)
        candidates_df = materialize(
            candidates_df.join(matched_df, "intake_seq", "anti").join(
                matched_df, "outcome_seq", "anti"
            )
        )
    return union_by_name(match_dfs)
