"""Analyze each portal's shelter independently and compare the results."""

import logging

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS
from pawledger.jobs.landing import LANDING_REPORT, read_landed_feed
from pawledger.plans import shelters, warehouse
from pawledger.plans.cleaning import clean_feed
from pawledger.plans.stays import merge_stays
from pawledger.storage.store import Store

log = logging.getLogger(__name__)

PORTAL_FACTS = "fact_animal_by_portal"
MISSING_FEEDS = "portals_lacking_feeds"
COMPARISON = "shelter_comparison"


def compare_portals(store: Store) -> DataFrame:
    """Overwrite the per-portal fact table, the missing feeds table and the CSV comparison.

    Ids are only matched within a portal. A portal with a missing feed has no stays and does not block the others.
    """
    if incomplete_count := store.replace(
        MISSING_FEEDS, shelters.find_incomplete_feeds(store.read(LANDING_REPORT))
    ).count():
        log.warning(
            "%d feeds are not complete; see the table %s",
            incomplete_count,
            MISSING_FEEDS,
        )
    clean_dfs = (clean_feed(read_landed_feed(store, feed), feed) for feed in FEEDS)
    stays_df = merge_stays(
        *clean_dfs, entry_order=["record_offset"], within=["portal_id"]
    )
    fact_df = store.replace(
        PORTAL_FACTS, warehouse.fact_animal(stays_df, keep=["portal_id"])
    )
    return store.replace(
        COMPARISON,
        shelters.compare(fact_df).orderBy("animal_type", "position"),
        csv=True,
    )
