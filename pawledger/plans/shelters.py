"""Benchmark shelters across portals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS
from pawledger.functions.numbers import percent
from pawledger.functions.quoting import string_array, is_in
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by, with_group_aggregates
from pawledger.operators.sequences import KeyedSequences
from pawledger.plans.dashboard import LIVE_RATE_TARGET
from pawledger.plans.paging import IS_COMPLETE
from pawledger.plans.reports import PETS
from pawledger.sources.pages import FEED_KEY


def compare(
    facts: DataFrame,
    species: Sequence[str] = PETS,
    max_days: int = 730,
    target_rate: float = LIVE_RATE_TARGET,
) -> DataFrame:
    """Rank portals by live outcome rate per species, with the pooled rate of all other portals and mean length of stay."""
    shelter_stats_df = aggregate_by(
        facts.filter(is_in("animal_type", species)),
        ["portal_id", "animal_type"],
        animal_count="count(*)",
        live_outcomes="sum(is_live_outcome)",
        live_outcome_rate_pct=percent("sum(is_live_outcome)", "count(*)"),
        avg_los_days=f"round(avg(length_of_stay_days) FILTER (WHERE length_of_stay_days <= {max_days}), 1)",
    )
    with_totals_df = with_group_aggregates(
        shelter_stats_df,
        "animal_type",
        all_live="sum(live_outcomes)",
        all_animals="sum(animal_count)",
    )
    with_sort_keys_df = with_columns(
        with_totals_df,
        best_first="0 - live_outcome_rate_pct",
        largest_first="-animal_count",
    )
    ranked_df = KeyedSequences(
        with_sort_keys_df, ["animal_type"], ["best_first", "largest_first", "portal_id"]
    ).scan(totals={"no": "1"})
    return ranked_df.selectExpr(
        "portal_id",
        "animal_type",
        "int(no) AS position",
        "animal_count",
        "live_outcomes",
        "live_outcome_rate_pct",
        f"{percent('all_live - live_outcomes', 'all_animals - animal_count')} AS peer_rate_pct",
        f"live_outcome_rate_pct >= {target_rate} AS meets_target",
        "avg_los_days",
    )


def find_incomplete_feeds(progress_df: DataFrame) -> DataFrame:
    """Return each portal's incomplete feeds with their ``state``, which is ``absent`` if no pages were received."""
    expected_feeds_df = with_columns(
        progress_df.select("portal_id").distinct(),
        feed=f"explode({string_array(feed.name for feed in FEEDS)})",
    )
    feed_states_df = expected_feeds_df.join(progress_df, FEED_KEY, "left").selectExpr(
        *FEED_KEY, "coalesce(state, 'absent') AS state"
    )
    return feed_states_df.filter(f"NOT {IS_COMPLETE}")
