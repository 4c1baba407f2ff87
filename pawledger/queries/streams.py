"""Streaming queries. Each processes the available input files and returns its output table.

Pass a ``store`` to resume from the checkpoint in that store. Pass a trigger ``interval``, such as
``"5 minutes"``, to keep polling for new files instead of terminating.
"""

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import INTAKES, OUTCOMES, Feed
from pawledger.plans.cleaning import clean_feed
from pawledger.plans.visits import build_event_log
from pawledger.queries import inputs
from pawledger.sources.tables import stream_table
from pawledger.storage.store import Store
from pawledger.streaming import bursts, ingest, long_stays, summaries
from pawledger.streaming.running import (
    SMALL_STATE_SETTINGS,
    await_streams,
    get_large_state_settings,
    clone_session,
)


def stream_land_pages(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Land portal pages as they arrive, keeping the latest valid version of each page."""
    store = store or Store.scratch(spark)
    await_streams(
        ingest.start_page_landing(
            store, stream_table(spark, data_dir, "feed_pages"), interval
        )
    )
    return ingest.landed_records(store)


def stream_clean_intakes(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean intakes as they arrive, quarantining records with invalid timestamps."""
    store = store or Store.scratch(spark)
    raw_stream = stream_table(spark, data_dir, INTAKES.raw_table)
    await_streams(*ingest.start_cleaning(store, INTAKES, raw_stream, interval))
    return spark.read.parquet(ingest.get_clean_path(store, INTAKES))


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge change records into the outcome feed, handling duplicate and out-of-order delivery."""
    store = store or Store.scratch(spark)
    changes = stream_table(spark, data_dir, OUTCOMES.changes_table)
    await_streams(
        ingest.start_change_merge(
            store,
            OUTCOMES,
            inputs.read_raw_feed(spark, data_dir, OUTCOMES),
            changes,
            interval,
        )
    )
    return ingest.read_current_feed(store, OUTCOMES)


def stream_monthly_intake(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update intake counts per month and species, including late-arriving records."""
    store = store or Store.scratch(spark)
    intakes = _clean_stream(
        clone_session(spark, SMALL_STATE_SETTINGS), data_dir, INTAKES
    )
    await_streams(summaries.start_monthly_intake(store, intakes, interval))
    return store.read(summaries.MONTHLY_INTAKE_TABLE)


def stream_live_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the four-week live outcome rate for dogs and cats and flag windows below 90%."""
    store = store or Store.scratch(spark)
    outcomes = _clean_stream(
        clone_session(spark, SMALL_STATE_SETTINGS), data_dir, OUTCOMES
    )
    await_streams(summaries.start_live_rates(store, outcomes, interval))
    return store.read(summaries.LIVE_RATES_TABLE)


def stream_stays(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each animal's current stay from both feeds."""
    store = store or Store.scratch(spark)
    session = clone_session(spark, get_large_state_settings(spark))
    intakes = _clean_stream(session, data_dir, INTAKES)
    outcomes = _clean_stream(session, data_dir, OUTCOMES)
    await_streams(summaries.start_stays(store, intakes, outcomes, interval))
    return store.read(summaries.STAYS_TABLE)


def stream_long_stay_alerts(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each intake with no outcome within 30 days; a late-arriving outcome retracts it."""
    store = store or Store.scratch(spark)
    events = build_event_log(
        _clean_stream(spark, data_dir, INTAKES),
        _clean_stream(spark, data_dir, OUTCOMES),
    )
    await_streams(long_stays.start_alerts(store, events, interval))
    return store.read(long_stays.ALERTS_TABLE)


def stream_group_intakes(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect litters and mass intakes as bursts of three or more animals with the same species and location."""
    store = store or Store.scratch(spark)
    await_streams(
        bursts.start_bursts(store, _clean_stream(spark, data_dir, INTAKES), interval)
    )
    return bursts.intake_groups(store)


def _clean_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return clean_feed(stream_table(spark, data_dir, feed.raw_table), feed)
