"""Build each animal's current stay by joining its latest intake to its latest outcome."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pawledger.feeds import INTAKES, OUTCOMES, Feed
from pawledger.functions.quoting import identifier
from pawledger.functions.times import elapsed_days
from pawledger.operators.columns import rename_conflicting_columns
from pawledger.operators.relational import latest_per_key

# Stay columns sourced from the outcome. All others, including species and breed, come from the intake.
OUTCOME_COLUMNS = (
    "outcome_datetime",
    "outcome_date",
    "outcome_year",
    "outcome_month",
    "outcome_season",
    "outcome_dow",
    "outcome_type",
    "outcome_category",
    "is_live_outcome",
    "neuter_status_outcome",
    "outcome_subtype",
)

LENGTH_OF_STAY_EXPR = elapsed_days("intake_datetime", "outcome_datetime")


def merge_stays(
    intakes: DataFrame,
    outcomes: DataFrame,
    entry_order: Sequence[str] = ("source_seq",),
    more_from_outcome: Mapping[str, str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per animal whose latest cleaned outcome is at or after its latest cleaned intake.

    An animal readmitted since its last outcome has no stay; there is no fallback to earlier visits.
    All null ids are treated as one animal. Timestamp ties go to the last record by the
    ``entry_order`` columns, which are retained for both events: ``source_seq`` becomes
    ``intake_seq`` and ``outcome_seq``. ``more_from_outcome`` maps aliases to extra outcome columns.
    ``within`` lists non-null columns that form a composite key with the animal id.
    """
    outcome_aliases = {
        name: name for name in OUTCOME_COLUMNS if name in outcomes.columns
    }
    outcome_aliases.update(more_from_outcome or {})
    intake_order_aliases, outcome_order_aliases = (
        {f"{feed.event}_{name.removeprefix('source_')}": name for name in entry_order}
        for feed in (INTAKES, OUTCOMES)
    )
    intakes = rename_conflicting_columns(
        intakes,
        [
            *outcome_aliases,
            "length_of_stay_days",
            *intake_order_aliases,
            *outcome_order_aliases,
        ],
    )

    latest_outcomes_df = _get_latest_events(
        outcomes, OUTCOMES, entry_order, within
    ).selectExpr(
        *within,
        "__animal",
        *(
            f"{column} AS {alias}"
            for alias, column in (outcome_aliases | outcome_order_aliases).items()
        ),
    )
    # The windows leave both sides partitioned and sorted by animal, so a sort-merge join needs no extra shuffle or sort.
    joined_df = _get_latest_events(intakes, INTAKES, entry_order, within).join(
        latest_outcomes_df.hint("merge"), [*within, "__animal"]
    )
    return joined_df.filter("outcome_datetime >= intake_datetime").selectExpr(
        *(identifier(name) for name in intakes.columns if name not in entry_order),
        *outcome_aliases,
        f"{LENGTH_OF_STAY_EXPR} AS length_of_stay_days",
        *(f"{column} AS {alias}" for alias, column in intake_order_aliases.items()),
        *outcome_order_aliases,
    )


def _get_latest_events(
    events: DataFrame, feed: Feed, entry_order: Sequence[str], within: Sequence[str]
) -> DataFrame:
    # Cleaned ids are never empty, so '' can represent null. Unlike a null-safe join, this join key reuses the shuffle.
    keyed_df = events.selectExpr("*", "coalesce(animal_id, '') AS __animal")
    return latest_per_key(
        keyed_df, [*within, "__animal"], [feed.time_column, *entry_order]
    )
