"""Cleaning stage: transform raw feeds into clean tables, stays and a quarantine table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES, Feed
from pawledger.functions.quoting import string_array
from pawledger.operators.columns import with_columns, rename_conflicting_columns
from pawledger.operators.relational import to_named_columns, union_by_name, aggregate_by
from pawledger.plans.cleaning import clean_feed, get_rejected_records
from pawledger.plans.stays import merge_stays
from pawledger.session import map_concurrently
from pawledger.sources.csv_files import get_accepted_records, validate_files
from pawledger.sources.records import fields_to_columns, collect_field_names
from pawledger.storage.store import Store

log = logging.getLogger(__name__)

STAYS = "animals_merged"
QUARANTINE = "quarantine"
FILE_REPORT = "file_report"

# Sort columns that define the entry order of records read from files.
FILE_ORDER = ("file_id", "record_no")


def write_clean_feed(
    store: Store, feed: Feed, raw_df: DataFrame, csv: bool = False
) -> dict[str, int]:
    """Overwrite a feed's clean table and return the raw and clean row counts observed during the write."""
    raw_df, raw_observation = _observe_count(raw_df)
    clean_df, clean_observation = _observe_count(clean_feed(raw_df, feed))
    store.replace(feed.clean_table, clean_df, csv)
    return _collect_row_counts(
        {feed.raw_table: raw_observation, feed.clean_table: clean_observation}
    )


def clean_feeds(
    store: Store,
    raw_dfs: Mapping[Feed, DataFrame],
    entry_order: Sequence[str] = ("source_seq",),
    csv: bool = False,
) -> dict[str, int]:
    """Overwrite both clean tables and the stays table, and return row counts keyed by table name."""
    intake_counts, outcome_counts = map_concurrently(
        store.spark,
        lambda feed: write_clean_feed(store, feed, raw_dfs[feed], csv),
        FEEDS,
    )
    stays_df = merge_stays(
        store.read(INTAKES.clean_table), store.read(OUTCOMES.clean_table), entry_order
    )
    stays_df, stays_observation = _observe_count(stays_df)
    store.replace(STAYS, stays_df, csv)
    return (
        intake_counts | outcome_counts | _collect_row_counts({STAYS: stays_observation})
    )


def clean_files(store: Store, files_df: DataFrame) -> dict[str, int]:
    """Run ``clean_feeds`` on the raw CSV files of both feeds and write the output as CSV.

    Files that are malformed or missing a required column are skipped, with the reason recorded in
    ``FILE_REPORT``. Columns present in only some files, including unknown ones, are null for the rest.
    """
    missing_column_cases = " ".join(
        f"WHEN '{feed.name}' THEN array_except({string_array(feed.required)}, names)"
        for feed in FEEDS
    )
    reason_expr = """CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN lacking IS NULL THEN 'unknown_feed'
        WHEN size(lacking) > 0 THEN 'missing_columns: ' || array_join(lacking, ', ')
    END"""
    validated_df = with_columns(
        with_columns(
            validate_files(files_df), lacking=f"CASE feed {missing_column_cases} END"
        ),
        reason=reason_expr,
    )
    field_names = collect_field_names(
        write_file_report(store, validated_df).filter("reason IS NULL")
    )

    raw_dfs = {}
    for feed in FEEDS:
        records_df = get_accepted_records(validated_df.filter(f"feed = '{feed.name}'"))
        raw_dfs[feed] = fields_to_columns(
            records_df,
            FILE_ORDER,
            list(dict.fromkeys([*feed.columns, *field_names[feed.name]])),
        )
    return clean_feeds(store, raw_dfs, FILE_ORDER, csv=True)


def write_file_report(store: Store, validated_df: DataFrame) -> DataFrame:
    """Overwrite ``FILE_REPORT`` with each file's size, header and rejection reason, if any."""
    report_df = validated_df.selectExpr(
        "file_id", "feed", "octet_length(csv_text) AS bytes", "names", "reason"
    )
    report_df, rejected_observation = _observe_count(report_df, "reason")
    stored_df = store.replace(FILE_REPORT, report_df)
    if rejected_observation.get["rows"]:
        log.warning(
            "%d files were rejected; see the table %s",
            rejected_observation.get["rows"],
            FILE_REPORT,
        )
    return stored_df


def quarantine_records(store: Store, raw_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Overwrite ``QUARANTINE`` with the raw rows rejected by cleaning, and reconcile row counts to detect data loss."""

    def tag_with_feed(df: DataFrame, feed: Feed, select_expr: str) -> DataFrame:
        return rename_conflicting_columns(df, ["feed"]).selectExpr(
            f"'{feed.name}' AS feed", select_expr
        )

    quarantine_df = store.replace(
        QUARANTINE,
        union_by_name(
            tag_with_feed(get_rejected_records(raw_df), feed, "*")
            for feed, raw_df in raw_dfs.items()
        ),
    )

    count_deltas = [quarantine_df.selectExpr("feed", "-1 AS rows")]
    for feed, raw_df in raw_dfs.items():
        count_deltas += [
            tag_with_feed(raw_df, feed, "1 AS rows"),
            tag_with_feed(clean_feed(raw_df, feed), feed, "-1 AS rows"),
        ]
    mismatches = (
        aggregate_by(union_by_name(count_deltas), ["feed"], lost="sum(rows)")
        .filter("lost != 0")
        .collect()
    )
    if mismatches:
        raise RuntimeError(
            f"raw rows are neither clean nor quarantined: {dict(mismatches)}"
        )
    return quarantine_df


def _observe_count(df: DataFrame, column: str = "*") -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(observation, *to_named_columns(rows=f"count({column})")),
        observation,
    )


def _collect_row_counts(observations: Mapping[str, Observation]) -> dict[str, int]:
    counts = {
        table: observation.get["rows"] for table, observation in observations.items()
    }
    for table, row_count in counts.items():
        log.info("%s: %d rows", table, row_count)
    return counts
