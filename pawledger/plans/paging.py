"""Pagination tracking: determine which saved pages make up a complete feed.

Each feed is scanned in ascending offset order, using the latest response per offset. A page is
accepted if it is valid and contiguous with the preceding pages; the first partial page completes the
feed. The scan reads only per-page record counts, so records are never sorted or grouped by portal.
"""

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS
from pawledger.functions.quoting import is_in
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import union_by_name, aggregate_by
from pawledger.operators.sequences import KeyedSequences
from pawledger.sources.pages import (
    FEED_KEY,
    PAGE_KEY,
    RECENCY_COLUMNS,
    explode_records,
    with_records,
)
from pawledger.storage.scratch import materialize

PROGRESS_SCHEMA = "portal_id bigint, feed string, state string, pages_accepted bigint, next_offset bigint, last_offset bigint"
IS_COMPLETE = "state = 'complete'"


def parse_latest_pages(
    responses: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Parse the latest response for each page once and materialize the result.

    ``records``, ``record_count`` and ``names`` are null for invalid responses. Superseded responses
    are identified from the key columns and never parsed. Pages starting at or beyond
    ``max_records`` are not parsed either, since they can never be accepted.
    """
    recency_rank_expr = f"row_number() OVER (PARTITION BY {', '.join(PAGE_KEY)} ORDER BY struct({', '.join(RECENCY_COLUMNS)}) DESC)"
    superseded_responses = responses.selectExpr(
        *PAGE_KEY, "response_id", f"{recency_rank_expr} AS age"
    ).filter("age > 1")
    latest_responses = responses.join(
        materialize(superseded_responses), [*PAGE_KEY, "response_id"], "anti"
    )
    if max_records:
        latest_responses = with_columns(
            latest_responses, body=f"IF(page_offset < {max_records}, body, NULL)"
        )
    parsed_df = with_records(latest_responses).selectExpr(
        *PAGE_KEY,
        "response_id",
        "page_limit",
        "bigint(array_size(records)) AS record_count",
        "array_distinct(flatten(transform(records, record -> map_keys(record)))) AS names",
        "records",
    )
    return materialize(parsed_df)


def compute_feed_progress(
    pages: DataFrame, max_records: int | None = None, so_far: DataFrame | None = None
) -> DataFrame:
    """Compute each feed's pagination progress, with schema ``PROGRESS_SCHEMA``.

    ``pages`` is the output of ``parse_latest_pages``. ``state`` is ``complete``, ``failed`` if the
    response at ``next_offset`` is invalid, or otherwise ``missing``. ``last_offset`` is the offset
    of the last accepted page. If ``max_records`` is set, a feed also completes at the page that
    reaches it. To resume incomplete feeds, pass their previous progress as ``so_far``; ``pages``
    must then contain only their subsequent pages.
    """
    page_counts = pages.selectExpr(
        *PAGE_KEY, "page_limit", "record_count", "1L AS pages", "false AS settled"
    )
    if so_far is not None:
        # Represent each feed's previously accepted pages as a single row in the scan.
        previous_counts = so_far.filter("pages_accepted > 0").selectExpr(
            *FEED_KEY,
            "last_offset AS page_offset",
            "0 AS page_limit",
            "next_offset AS record_count",
            "pages_accepted AS pages",
            "true AS settled",
        )
        page_counts = union_by_name([page_counts, previous_counts])

    running_totals = KeyedSequences(page_counts, FEED_KEY, ["page_offset"]).scan(
        totals={
            "records_through": "coalesce(record_count, 0)",
            "pages_through": "pages",
        },
        before={"previous_offset": "page_offset"},
    )
    reached_max_records = (
        f"records_through >= {max_records}" if max_records else "false"
    )
    running_totals = with_columns(
        running_totals, fits="settled OR page_offset <=> records_through - record_count"
    )
    running_totals = with_columns(
        running_totals,
        complete=f"fits AND (record_count < page_limit OR {reached_max_records})",
    )

    progress_expr = """struct(
        complete,
        pages_through - int(NOT fits) AS pages_accepted,
        records_through - IF(fits, 0, coalesce(record_count, 0)) AS next_offset,
        IF(fits, page_offset, previous_offset) AS last_offset)"""
    first_stop_expr = (
        f"min_by({progress_expr}, page_offset) FILTER (WHERE complete OR NOT fits)"
    )
    progress = aggregate_by(
        running_totals,
        FEED_KEY,
        ending=f"coalesce({first_stop_expr}, max_by({progress_expr}, page_offset))",
    )

    failed_pages = pages.filter("record_count IS NULL").selectExpr(
        *FEED_KEY, "page_offset AS next_offset", "true AS failed"
    )
    progress = progress.select(*FEED_KEY, "ending.*").join(
        failed_pages, [*FEED_KEY, "next_offset"], "left"
    )
    return progress.selectExpr(
        *FEED_KEY,
        "CASE WHEN complete THEN 'complete' WHEN failed THEN 'failed' ELSE 'missing' END AS state",
        "pages_accepted",
        "next_offset",
        "last_offset",
    )


def get_accepted_pages(pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the parsed pages up to and including each feed's ``last_offset`` in ``progress``."""
    last_offsets = progress.select(*FEED_KEY, "last_offset")
    return (
        pages.join(last_offsets, FEED_KEY)
        .filter("page_offset <= last_offset")
        .drop("last_offset")
    )


def get_source_responses(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the responses that the given pages were parsed from."""
    return responses.join(pages, [*PAGE_KEY, "response_id"], "semi")


def extract_feed_records(pages: DataFrame) -> DataFrame:
    """Explode accepted pages into one row per record, with its ``record_offset`` within the feed."""
    records = explode_records(pages, PAGE_KEY)
    return records.selectExpr(
        *FEED_KEY, "page_offset + record_no AS record_offset", "names", "values"
    )


def detect_schema_drift(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Profile each JSON key per portal and feed: presence and null counts, first offset, and whether it is expected."""
    fields = records.selectExpr("*", "explode(array_distinct(names)) AS key_name")
    key_stats = aggregate_by(
        fields,
        [*FEED_KEY, "key_name"],
        present_count="count(*)",
        null_count="count_if(element_at(values, int(array_position(names, key_name))) IS NULL)",
        first_offset="min(record_offset)",
    )
    is_expected = " OR ".join(
        f"feed = '{feed.name}' AND {is_in('key_name', feed.columns)}" for feed in FEEDS
    )
    return key_stats.join(progress, FEED_KEY).selectExpr(
        *FEED_KEY,
        "key_name",
        "next_offset AS feed_records",
        "present_count",
        "null_count",
        "first_offset",
        f"{is_expected} AS is_expected",
    )
