"""Queries that load, audit and update the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES, RECORD_COLUMNS, Feed
from pawledger.jobs import loading, reporting, stages, updating
from pawledger.operators.relational import with_global_aggregates
from pawledger.plans import warehouse
from pawledger.plans.changes import FeedUpdate, to_tracked_feed
from pawledger.plans.warehouse import (
    BREED_DIM,
    CATEGORY_DIM,
    MONTHLY_INTAKE,
    OUTCOME_SUMMARY,
    SPECIES_DIM,
)
from pawledger.queries import inputs
from pawledger.session import map_concurrently, run_concurrently
from pawledger.sources.tables import read_feed, read_table
from pawledger.storage.store import Store


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse from the raw feeds and return the row count of each step."""
    return loading.refresh_warehouse(
        Store.scratch(spark), {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    )


def load_fact_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table used by the reports, with one row per animal with a completed stay."""
    return loading.load_fact(Store.scratch(spark), inputs.whole_stays(spark, data_dir))


def agg_monthly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write intake counts per month and species."""
    return Store.scratch(spark).replace(
        MONTHLY_INTAKE, inputs.load_monthly_intake(spark, data_dir)
    )


def agg_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write animal counts and mean length of stay per species and outcome category."""
    return Store.scratch(spark).replace(
        OUTCOME_SUMMARY, inputs.load_outcome_summary(spark, data_dir)
    )


def dim_animal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the species dimension with surrogate keys."""
    return Store.scratch(spark).replace(
        SPECIES_DIM, warehouse.build_species_dimension(inputs.fact(spark, data_dir))
    )


def dim_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new breeds from the fact table to the breed dimension, preserving existing keys and flagging new rows."""
    store = Store.scratch(spark)
    known_breeds = store.replace(BREED_DIM, read_table(spark, data_dir, "known_breeds"))
    breeds = loading.extend_dimension(store, BREED_DIM, inputs.fact(spark, data_dir))
    return with_global_aggregates(
        breeds, known_breeds, last_known="max(breed_id)"
    ).selectExpr(
        "breed_id",
        "primary_breed",
        "last_known IS NULL OR breed_id > last_known AS is_new",
    )


def dim_outcome_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcome category dimension with surrogate keys and the live outcome flag."""
    return Store.scratch(spark).replace(
        CATEGORY_DIM, warehouse.build_category_dimension(inputs.fact(spark, data_dir))
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then count violations of each key, not-null and referential integrity constraint."""
    store = inputs.build_report_warehouse(spark, data_dir)
    store.replace("known_breeds", read_table(spark, data_dir, "known_breeds"))
    loading.load_dimensions(store)
    return loading.audit_constraints(store, breeds="known_breeds")


def apply_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both raw feeds, merge their change records and return the resulting rows."""
    store = Store.scratch(spark)

    def update_feed(feed: Feed) -> DataFrame:
        updating.init_tracked_feed(
            store, feed, inputs.read_raw_feed(spark, data_dir, feed)
        )
        return updating.apply_changes(
            store, feed, read_table(spark, data_dir, feed.changes_table)
        )

    updated_feeds = dict(zip(FEEDS, map_concurrently(spark, update_feed, FEEDS)))
    return inputs.union_per_feed(updated_feeds.get).selectExpr(
        "feed", "source_seq", "changed_at", *RECORD_COLUMNS
    )


def upsert_fact_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, upsert the feed changes and return the action taken for each animal."""
    store = Store.scratch(spark)
    _, intake_update, outcome_update = run_concurrently(
        spark,
        lambda: loading.load_fact(store, inputs.whole_stays(spark, data_dir)),
        lambda: _plan_feed_update(spark, data_dir, INTAKES),
        lambda: _plan_feed_update(spark, data_dir, OUTCOMES),
    )
    return updating.upsert_fact(store, intake_update, outcome_update)


def restate_monthly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly intake counts, merge the feed changes and report how the counts changed."""
    store = Store.scratch(spark)
    _, intake_update = run_concurrently(
        spark,
        lambda: store.replace(
            MONTHLY_INTAKE, inputs.load_monthly_intake(spark, data_dir)
        ),
        lambda: _plan_feed_update(spark, data_dir, INTAKES),
    )
    return updating.restate_monthly_intake(store, intake_update)


def changes_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, propagate the feed changes to new exports and return the report values that changed."""
    store = inputs.build_report_warehouse(spark, data_dir)
    map_concurrently(
        spark,
        lambda feed: updating.init_tracked_feed(
            store, feed, inputs.read_raw_feed(spark, data_dir, feed)
        ),
        FEEDS,
    )
    reporting.export_reports(store)
    stages.run_update(
        store,
        {feed: read_table(spark, data_dir, feed.changes_table) for feed in FEEDS},
        run_id="first",
    )
    return store.read(stages.REPORT_CHANGES)


def _plan_feed_update(spark: SparkSession, data_dir: str, feed: Feed) -> FeedUpdate:
    return FeedUpdate.plan(
        to_tracked_feed(inputs.read_raw_feed(spark, data_dir, feed)),
        read_table(spark, data_dir, feed.changes_table),
    )
