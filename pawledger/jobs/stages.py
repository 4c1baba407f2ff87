"""The whole runs: from saved portal pages, or from feed changes, to exported reports and chart datasets.

Every stage reads what the stage before has stored, so stages can run in one application or each
in its own. After a stop, call a run with the same id to go on; a new id starts from the beginning.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS, Feed
from pawledger.jobs.cleaning import clean_feeds
from pawledger.jobs.landing import land_feeds, read_landed_feed
from pawledger.jobs.loading import load_cleaned
from pawledger.jobs.reporting import build_dashboard, export_reports, exported_lines
from pawledger.jobs.updating import apply_incremental_update
from pawledger.plans.changes import diff_exports
from pawledger.sources.records import IS_KNOWN_FEED
from pawledger.storage.store import Store

log = logging.getLogger(__name__)

EARLIER_EXPORTS = "earlier_exports"
REPORT_CHANGES = "report_changes"


def clean_landed(store: Store) -> dict[str, int]:
    """Clean and pair the landed feeds of all portals together."""
    raw = {feed: read_landed_feed(store, feed) for feed in FEEDS}
    return clean_feeds(store, raw, entry_order=("portal_id", "record_offset"))


def run_stages(
    store: Store, responses: DataFrame, run_id: str, record_cap: int | None = None
) -> list[str]:
    """Land, clean, load, export and chart the two known feeds. Returns the stages that were still to do."""
    stages = {
        "land": lambda store: land_feeds(
            store, responses.filter(IS_KNOWN_FEED), record_cap
        ),
        "clean": clean_landed,
        "load": load_cleaned,
        "export": export_reports,
        "dashboard": build_dashboard,
    }
    return _run_pending_stages(store, f"_runs/{run_id}", stages)


def run_update(
    store: Store, published: Mapping[Feed, DataFrame], run_id: str
) -> list[str]:
    """Carry changes through the tracked feeds and the warehouse to new exports and ``REPORT_CHANGES``.

    The exports are replaced at once, after every table is up to date, so they never mix old and new.
    Returns the stages that were still to do.
    """

    def compare(store: Store) -> None:
        store.replace(
            REPORT_CHANGES,
            diff_exports(store.read(EARLIER_EXPORTS), exported_lines(store)),
        )

    stages = {
        "remember": lambda store: store.replace(EARLIER_EXPORTS, exported_lines(store)),
        "absorb": lambda store: apply_incremental_update(store, published),
        "export": export_reports,
        "dashboard": build_dashboard,
        "compare": compare,
    }
    return _run_pending_stages(store, f"_updates/{run_id}", stages)


def _run_pending_stages(
    store: Store, run: str, stages: Mapping[str, Callable[[Store], object]]
) -> list[str]:
    done_now = []
    for name, stage in stages.items():
        marker = f"{store.root}/{run}/{name}.done"
        if store.files.exists(marker):
            log.info("%s has finished the stage %s before", run, name)
            continue
        stage(store)
        store.files.write_text(marker, "")
        done_now.append(name)
    return done_now
