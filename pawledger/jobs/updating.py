"""Incremental updates of the stored feeds and the warehouse from change records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS, Feed
from pawledger.operators.relational import union_by_name
from pawledger.plans import changes, warehouse
from pawledger.plans.changes import FeedUpdate
from pawledger.plans.cleaning import clean_intakes, clean_outcomes
from pawledger.plans.stays import merge_stays
from pawledger.plans.warehouse import FACT, MONTHLY_INTAKE, OUTCOME_SUMMARY
from pawledger.session import map_concurrently
from pawledger.storage.scratch import materialize
from pawledger.storage.store import Store


def tracked_table_name(feed: Feed) -> str:
    return f"{feed.name}_tracked"


def init_tracked_feed(
    store: Store, feed: Feed, raw_df: DataFrame, afresh: bool = False
) -> None:
    """Store a raw feed as the baseline for later changes. Overwrite an existing table only if ``afresh``."""
    if afresh or not store.exists(tracked_table_name(feed)):
        store.replace(tracked_table_name(feed), changes.to_tracked_feed(raw_df))


def apply_changes(store: Store, feed: Feed, changes_df: DataFrame) -> DataFrame:
    """Merge changes into a tracked feed and return its active rows. Idempotent and order-independent."""
    update = FeedUpdate.plan(store.read(tracked_table_name(feed)), changes_df)
    return changes.get_active_rows(
        store.merge(tracked_table_name(feed), update.winners, ["source_seq"])
    )


def upsert_fact(
    store: Store, intake_update: FeedUpdate, outcome_update: FeedUpdate
) -> DataFrame:
    """Rebuild and merge the fact rows of only the animals affected by the updates.

    Returns every animal in the old or new fact table with its ``action``.
    """
    old_fact_df = store.read(FACT)
    affected_df = materialize(
        union_by_name(
            [intake_update.touched_animals(), outcome_update.touched_animals()]
        ).distinct()
    )
    stays_df = merge_stays(
        clean_intakes(intake_update.result_for(affected_df)),
        clean_outcomes(outcome_update.result_for(affected_df)),
    )
    diff_df = materialize(
        changes.diff_facts(
            changes.filter_by_animals(old_fact_df, affected_df),
            warehouse.fact_animal(stays_df),
        )
    )
    store.merge(
        FACT,
        diff_df.filter("action != 'unchanged'"),
        ["animal_id"],
        delete_when="action = 'delete'",
    )
    return diff_df.union(
        changes.filter_by_animals(old_fact_df, affected_df, "anti").selectExpr(
            "*", "'unchanged' AS action"
        )
    )


def restate_monthly_intake(store: Store, intake_update: FeedUpdate) -> DataFrame:
    """Merge changed counts into the monthly summary and return the old and new counts.

    Counts are recomputed from two columns of the feed. Applying deltas to the stored counts would
    scan as much data to find the replaced rows, and would not be idempotent.
    """
    recomputed_df = warehouse.build_monthly_intake(
        clean_intakes(intake_update.result())
    )
    diff_df = materialize(
        changes.diff_monthly_intake(store.read(MONTHLY_INTAKE), recomputed_df)
    )
    changed_df = diff_df.filter("difference != 0").withColumnRenamed(
        "new_count", "intake_count"
    )
    store.merge(
        MONTHLY_INTAKE,
        changed_df,
        ["year", "month", "animal_type"],
        delete_when="intake_count = 0",
    )
    return diff_df


def apply_incremental_update(
    store: Store, changes_by_feed: Mapping[Feed, DataFrame]
) -> None:
    """Update the fact table, both summaries and both tracked feeds, but not the cleaning stage's tables.

    The feeds are merged last, so a retry after a failure still detects the pending changes and
    completes the update.
    """
    intake_update, outcome_update = updates = map_concurrently(
        store.spark,
        lambda feed: FeedUpdate.plan(
            store.read(tracked_table_name(feed)), changes_by_feed[feed]
        ),
        FEEDS,
    )
    upsert_fact(store, intake_update, outcome_update)
    store.replace(OUTCOME_SUMMARY, warehouse.build_outcome_summary(store.read(FACT)))
    restate_monthly_intake(store, intake_update)
    for feed, update in zip(FEEDS, updates):
        store.merge(tracked_table_name(feed), update.winners, ["source_seq"])
