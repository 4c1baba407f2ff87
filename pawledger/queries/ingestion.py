"""Queries that ingest records from saved portal pages and landed CSV files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import RECORD_COLUMNS
from pawledger.jobs import cleaning, comparing, landing, reporting, stages
from pawledger.operators.columns import (
    nullify_missing_markers,
    select_existing_columns,
    add_missing_string_columns,
)
from pawledger.operators.relational import union_by_name
from pawledger.plans import paging
from pawledger.sources import csv_files
from pawledger.sources.records import fields_to_columns
from pawledger.sources.tables import read_table
from pawledger.storage.scratch import materialize
from pawledger.storage.store import Store

STAY_OVERVIEW_COLUMNS = (
    "animal_id",
    "name",
    "has_name",
    "animal_type",
    "primary_breed",
    "sex",
    "age_group",
    "intake_type",
    "intake_condition",
    "found_location",
    "intake_datetime",
    "outcome_datetime",
    "outcome_type",
    "outcome_subtype",
    "outcome_category",
    "is_live_outcome",
    "length_of_stay_days",
)


def land_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every portal's complete feeds as raw CSV and return the records read back from storage."""
    return land_feeds_capped(spark, data_dir, record_cap=None)


def land_feeds_capped(
    spark: SparkSession, data_dir: str, record_cap: int | None = 12
) -> DataFrame:
    """Land each feed up to and including the page that reaches ``record_cap``, for trial runs."""
    landed = landing.land_feeds(
        Store.scratch(spark), read_table(spark, data_dir, "feed_pages"), record_cap
    )
    return union_landed_datasets(landed.values())


def resume_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's accepted pages and return the position to resume from."""
    responses = read_table(spark, data_dir, "feed_pages")
    return landing.resume_landing(Store.scratch(spark), responses).drop("last_offset")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys observed in each complete feed and flag the unexpected ones."""
    pages = paging.parse_latest_pages(read_table(spark, data_dir, "feed_pages"))
    complete_feeds = materialize(
        paging.compute_feed_progress(pages).filter(paging.IS_COMPLETE)
    )
    return paging.detect_schema_drift(
        paging.extract_feed_records(paging.get_accepted_pages(pages, complete_feeds)),
        complete_feeds,
    )


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed CSV files into a common schema, replacing missing-value markers with null."""
    validated_files = csv_files.validate_files(read_table(spark, data_dir, "raw_files"))
    cleaning.write_file_report(Store.scratch(spark), validated_files)
    records = csv_files.get_accepted_records(validated_files)
    return nullify_missing_markers(
        fields_to_columns(records, ["file_id", "feed", "record_no"], RECORD_COLUMNS),
        keep=["feed"],
    )


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV files, merge them into stays, write the result as CSV and read back its main columns."""
    store = Store.scratch(spark)
    cleaning.clean_files(store, read_table(spark, data_dir, "raw_files"))
    return store.read(cleaning.STAYS).selectExpr(*STAY_OVERVIEW_COLUMNS)


def feeds_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the saved pages and return the lines of the exported reports."""
    store = Store.scratch(spark)
    stages.run_stages(store, read_table(spark, data_dir, "feed_pages"), run_id="first")
    return reporting.exported_lines(store)


def compare_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze each portal's shelter separately and rank the shelters by live outcome rate for dogs and cats."""
    store = Store.scratch(spark)
    landing.land_feeds(store, read_table(spark, data_dir, "feed_pages"))
    return comparing.compare_portals(store)


def union_landed_datasets(datasets: Iterable[DataFrame]) -> DataFrame:
    """Union the landed datasets and align the result to the known columns of both feeds."""
    columns = [*landing.RECORD_KEY, *RECORD_COLUMNS]
    records = union_by_name(
        select_existing_columns(dataset, columns) for dataset in datasets
    )
    return add_missing_string_columns(records, RECORD_COLUMNS).selectExpr(*columns)
