"""Streaming ingestion of portal pages, raw feeds and change data capture (CDC) records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawledger.feeds import RECORD_COLUMNS, Feed
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import (
    latest_per_key,
    union_by_name,
    aggregate_by,
    upsert,
)
from pawledger.plans.changes import CHANGE_ORDER, get_active_rows, to_tracked_feed
from pawledger.plans.cleaning import clean_feed, get_rejected_records
from pawledger.plans.paging import get_source_responses
from pawledger.session import run_concurrently
from pawledger.sources.pages import (
    PAGE_KEY,
    RECENCY_COLUMNS,
    explode_records,
    with_records,
)
from pawledger.sources.records import fields_to_columns, extra_fields_expr
from pawledger.storage.partitions import (
    DEFAULT_BUCKETS,
    PartitionedTable,
    hash_bucket_expr,
)
from pawledger.storage.store import Store
from pawledger.streaming.running import cached, make_idempotent, start

PAGE_RECORDS_TABLE = "page_records"
FAILED_RESPONSES_TABLE = "failed_responses"

# Changes mostly affect recent rows, so this many consecutive sequence numbers share a bucket.
ROWS_PER_BLOCK = 4096


def start_page_landing(
    store: Store,
    responses: DataFrame,
    interval: str | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Store the records of each page's latest valid response; invalid responses go to ``FAILED_RESPONSES_TABLE``.

    Bodies are too large for streaming state, so the table itself tracks each page's current response.
    An empty page therefore keeps a placeholder row with a null ``record_no``. Unknown fields are stored as JSON.
    """
    response_key = [*PAGE_KEY, *RECENCY_COLUMNS]

    def extract_records(pages: DataFrame) -> DataFrame:
        records = explode_records(pages, response_key, keep_empty=True)
        records = with_columns(records, other_fields=extra_fields_expr(RECORD_COLUMNS))
        return fields_to_columns(
            records, [*response_key, "record_no", "other_fields"], RECORD_COLUMNS
        )

    bucket_expr = hash_bucket_expr(num_buckets, *PAGE_KEY)
    records_table = PartitionedTable(
        store,
        PAGE_RECORDS_TABLE,
        extract_records(with_records(responses)).schema,
        bucket_expr,
    )
    failures_table = PartitionedTable(
        store, FAILED_RESPONSES_TABLE, responses.schema, bucket_expr
    )

    def upsert_valid_pages(pages: DataFrame) -> None:
        partitions = records_table.parts_of(pages)
        existing_records = records_table.read(partitions)
        existing_responses = existing_records.filter(
            "record_no IS NULL OR record_no = 0"
        ).select(response_key)
        candidates = union_by_name(
            [pages.selectExpr(*response_key, "true AS is_new"), existing_responses]
        )
        newer_responses = latest_per_key(
            candidates, PAGE_KEY, [*RECENCY_COLUMNS, "is_new"]
        ).filter("is_new")
        records_table.replace(
            partitions,
            union_by_name(
                [
                    existing_records.join(newer_responses, PAGE_KEY, "anti"),
                    extract_records(get_source_responses(pages, newer_responses)),
                ]
            ),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            with_columns(with_records(batch), body="IF(records IS NULL, body, NULL)")
        ) as pages:
            run_concurrently(
                store.spark,
                lambda: upsert_valid_pages(pages.filter("records IS NOT NULL")),
                lambda: failures_table.merge(
                    pages.filter("records IS NULL"), response_key
                ),
            )

    return start(
        responses.writeStream.foreachBatch(process_batch),
        store,
        PAGE_RECORDS_TABLE,
        interval,
    )


def landed_records(store: Store) -> DataFrame:
    """Read the records ingested so far by ``start_page_landing``."""
    records = store.read(PAGE_RECORDS_TABLE).filter("record_no IS NOT NULL")
    return records.selectExpr(*PAGE_KEY, "record_no", "response_id", *RECORD_COLUMNS)


def get_clean_path(store: Store, feed: Feed) -> str:
    return f"{store.root}/{feed.name}_clean_stream"


def get_quarantine_path(store: Store, feed: Feed) -> str:
    return f"{store.root}/{feed.name}_quarantine_stream"


def start_cleaning(
    store: Store, feed: Feed, raw_df: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each raw row to the Parquet table at either ``get_clean_path`` or ``get_quarantine_path``.

    The output is append-only, so Spark's file sink is sufficient for exactly-once writes.
    """
    outputs = {
        get_clean_path(store, feed): clean_feed(raw_df, feed),
        get_quarantine_path(store, feed): get_rejected_records(raw_df),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", path),
            store,
            path.rpartition("/")[2],
            interval,
        )
        for path, df in outputs.items()
    ]


def get_current_table_name(feed: Feed) -> str:
    return f"{feed.name}_current"


def start_change_merge(
    store: Store,
    feed: Feed,
    raw_df: DataFrame,
    changes: DataFrame,
    interval: str | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Merge a change stream into the feed's current-state table, which is initialized from ``raw_df``.

    Redelivered changes are deduplicated against a log of each change and the batch it first arrived in.
    Unlike streaming ``dropDuplicates``, this removes duplicates before the shuffle.
    """
    bucket_expr = hash_bucket_expr(num_buckets, f"source_seq DIV {ROWS_PER_BLOCK}")
    initial_snapshot = with_columns(to_tracked_feed(raw_df), change_count="0L")
    table = PartitionedTable(
        store, get_current_table_name(feed), initial_snapshot.schema, bucket_expr
    )
    if table.last_batch is None:
        table.replace(range(num_buckets), initial_snapshot, batch_id=-1)
    change_log = PartitionedTable(
        store,
        f"{feed.name}_change_log",
        "source_seq long, change_id long, batch_id long",
        bucket_expr,
    )
    latest_version_expr = (
        f"max(struct({', '.join([*CHANGE_ORDER, 'is_deleted', *feed.columns])}))"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = table.parts_of(batch)
        deduplicated = with_columns(
            latest_per_key(batch, ["change_id"], ["changed_at"]),
            batch_id=f"{batch_id}L",
        )
        seen_changes = change_log.read(partitions).filter(f"batch_id != {batch_id}")
        existing_rows = table.read(partitions)
        with cached(
            deduplicated.join(seen_changes, "change_id", "anti")
        ) as new_changes:
            change_log.replace(partitions, union_by_name([seen_changes, new_changes]))
            previous_versions = existing_rows.filter("change_count > 0").join(
                new_changes.select("source_seq").distinct(), "source_seq", "semi"
            )
            versions = union_by_name(
                [previous_versions, with_columns(new_changes, change_count="1L")]
            )
            updates = aggregate_by(
                versions,
                ["source_seq"],
                newest=latest_version_expr,
                change_count="sum(change_count)",
            )
            table.replace(
                partitions,
                upsert(existing_rows, updates.select("*", "newest.*"), ["source_seq"]),
                batch_id,
            )

    return start(
        changes.writeStream.foreachBatch(make_idempotent(table, process_batch)),
        store,
        get_current_table_name(feed),
        interval,
    )


def read_current_feed(store: Store, feed: Feed) -> DataFrame:
    """Read the active rows maintained by ``start_change_merge``, with each row's last change time and change count."""
    return get_active_rows(store.read(get_current_table_name(feed))).select(
        "source_seq", "changed_at", "change_count", *feed.columns
    )
