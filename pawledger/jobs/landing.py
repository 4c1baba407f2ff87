"""Landing stage: write portal pages as raw CSV feeds, in a single batch or incrementally."""

import logging

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS, Feed
from pawledger.functions.quoting import literal
from pawledger.operators.columns import (
    with_columns,
    make_unique_names,
    add_missing_string_columns,
)
from pawledger.operators.relational import union_by_name
from pawledger.plans import paging
from pawledger.session import map_concurrently, run_concurrently
from pawledger.sources.pages import FEED_KEY, PAGE_KEY
from pawledger.sources.portal import Paging, Transport, fetch_pages, http_get
from pawledger.sources.records import (
    IS_KNOWN_FEED,
    fields_to_columns,
    collect_field_names,
)
from pawledger.sources.tables import SCHEMAS
from pawledger.storage.csv_format import write_csv
from pawledger.storage.scratch import materialize
from pawledger.storage.store import Store

log = logging.getLogger(__name__)

DOWNLOADED_PAGES = "feed_pages"
LANDING_REPORT = "landing_report"
OTHER_FEEDS = "other_feeds_raw"
PROGRESS = "landing_progress"
LANDED_PAGES = "landed_pages"
UNFINISHED_PAGES = "unfinished_pages"

RECORD_KEY = [*FEED_KEY, "record_offset"]

# Feed names are untrusted input, so partition directories use a sanitized prefix plus a hash of the full name.
_FEED_FOLDER = (
    "left(regexp_replace(lower(feed), '[^a-z0-9]', ''), 40) || '-' || md5(feed)"
)


def download_feeds(
    store: Store,
    endpoints_df: DataFrame,
    config: Paging,
    transport: Transport = http_get,
) -> DataFrame:
    """Download the feeds and store the responses with their record cap. A failed request leaves existing data intact."""
    responses_df = with_columns(
        fetch_pages(endpoints_df, config, transport),
        record_cap=f"{config.record_cap or 0}L",
    )
    return store.replace(DOWNLOADED_PAGES, responses_df)


def land_feeds(
    store: Store, responses_df: DataFrame, record_cap: int | None = None
) -> dict[str, DataFrame]:
    """Overwrite each known feed's CSV dataset with the records from all portals where that feed is complete.

    Unknown feeds are written to ``OTHER_FEEDS``, partitioned by feed name. The columns are
    ``RECORD_KEY`` plus every field found in the records. An incomplete feed is skipped without
    blocking the others; ``LANDING_REPORT`` records where it stopped. ``record_cap`` truncates each
    feed at a page boundary and defaults to the download's cap. Returns the stored datasets by name.
    """
    if record_cap is None and "record_cap" in responses_df.columns:
        record_cap = responses_df.selectExpr("max(record_cap)").first()[0]
    parsed_df = paging.parse_latest_pages(responses_df, record_cap)
    progress_df = store.replace(
        LANDING_REPORT, paging.compute_feed_progress(parsed_df, record_cap)
    )
    pages_df = paging.get_accepted_pages(
        parsed_df, progress_df.filter(paging.IS_COMPLETE)
    )
    incomplete_count, field_names = run_concurrently(
        store.spark,
        progress_df.filter(f"NOT {paging.IS_COMPLETE}").count,
        lambda: collect_field_names(pages_df),
    )
    if incomplete_count:
        log.warning(
            "%d feeds landed nothing; see the table %s",
            incomplete_count,
            LANDING_REPORT,
        )

    def land_feed(feed: Feed | None) -> tuple[str, DataFrame]:
        feed_pages_df = pages_df.filter(
            f"feed = {literal(feed.name)}" if feed else f"NOT {IS_KNOWN_FEED}"
        )
        records_df = fields_to_columns(
            paging.extract_feed_records(feed_pages_df),
            RECORD_KEY,
            field_names[feed and feed.name],
        )
        if feed:
            return feed.name, store.replace(feed.raw_table, records_df, csv=True)
        [partition_column] = make_unique_names(["feed_name"], records_df.columns)
        with store.publish(OTHER_FEEDS, records_df.schema) as (folder, version):
            version.csv = True
            write_csv(
                with_columns(records_df, **{partition_column: _FEED_FOLDER}),
                folder,
                [partition_column],
            )
        return OTHER_FEEDS, store.read(OTHER_FEEDS)

    return dict(map_concurrently(store.spark, land_feed, [*FEEDS, None]))


def read_landed_feed(store: Store, feed: Feed) -> DataFrame:
    """Read a landed feed for cleaning. Portals omit null fields, so missing columns are added as nulls."""
    return add_missing_string_columns(
        store.read(feed.raw_table).drop("feed"), feed.columns
    )


def resume_landing(store: Store, responses_df: DataFrame) -> DataFrame:
    """Resume each feed from its stored progress and return the updated progress of all feeds.

    Previously accepted pages are not reparsed and need not be in ``responses_df``. They are staged in
    ``UNFINISHED_PAGES`` until their feed is complete, then moved to ``LANDED_PAGES``, which is the
    input to ``land_feeds``. Pages are upserted by key and progress is committed last, so retrying
    the call after a failure at any point stores every page exactly once.
    """
    store.create(PROGRESS, paging.PROGRESS_SCHEMA)
    for table in (LANDED_PAGES, UNFINISHED_PAGES):
        store.create(table, SCHEMAS["feed_pages"])
    prior_progress_df = store.read(PROGRESS)
    staged_df = store.read(UNFINISHED_PAGES)

    # To avoid skew from large portals, the feed-level join carries only page keys; bodies are joined per page.
    page_keys_df = responses_df.select(*PAGE_KEY, "response_id").join(
        prior_progress_df, FEED_KEY, "left"
    )
    new_page_keys_df = page_keys_df.filter(
        f"({paging.IS_COMPLETE} OR page_offset <= last_offset) IS NOT TRUE"
    )
    parsed_df = paging.parse_latest_pages(
        paging.get_source_responses(responses_df, new_page_keys_df)
    )
    new_progress_df = materialize(
        paging.compute_feed_progress(
            parsed_df, so_far=prior_progress_df.filter(f"NOT {paging.IS_COMPLETE}")
        )
    )

    def get_accepted_responses(progress_df: DataFrame) -> DataFrame:
        return paging.get_source_responses(
            responses_df, paging.get_accepted_pages(parsed_df, progress_df)
        )

    complete_df = new_progress_df.filter(paging.IS_COMPLETE)
    incomplete_df = new_progress_df.filter(f"NOT {paging.IS_COMPLETE}")
    promoted_df = staged_df.join(complete_df, FEED_KEY, "semi")
    # An interrupted run may have staged pages that are now accepted again; the anti join drops those duplicates.
    store.merge(
        LANDED_PAGES,
        union_by_name(
            [
                promoted_df.join(parsed_df, PAGE_KEY, "anti"),
                get_accepted_responses(complete_df),
            ]
        ),
        PAGE_KEY,
    )
    staging_changes_df = union_by_name(
        [
            with_columns(promoted_df, released="true"),
            get_accepted_responses(incomplete_df),
        ]
    )
    store.merge(UNFINISHED_PAGES, staging_changes_df, PAGE_KEY, delete_when="released")
    return store.merge(PROGRESS, new_progress_df, FEED_KEY)
