"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import FEEDS, Feed
from pawledger.storage.files import HadoopFileSystem

MAX_BYTES_PER_BATCH = 256 * 2**30


def _string_columns_ddl(feed: Feed) -> str:
    return ", ".join(f"{name} string" for name in feed.columns)


_CHANGE_METADATA_SCHEMA = (
    "change_id bigint, source_seq bigint, changed_at timestamp_ntz, is_deleted boolean"
)

SCHEMAS = {
    **{
        feed.raw_table: f"source_seq bigint, {_string_columns_ddl(feed)}"
        for feed in FEEDS
    },
    **{
        feed.changes_table: f"{_CHANGE_METADATA_SCHEMA}, {_string_columns_ddl(feed)}"
        for feed in FEEDS
    },
    "feed_pages": (
        "response_id bigint, portal_id bigint, feed string, page_offset bigint, page_limit int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "raw_files": "file_id bigint, feed string, csv_text string",
    "known_breeds": "breed_id bigint, primary_breed string",
    "stray_calls": "call_id bigint, called_at timestamp_ntz, animal_type string, found_location string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw feed for cleaning, using the merged schema of its files so unknown columns are included."""
    return spark.read.parquet(f"{data_dir}/{feed.raw_table}.parquet", mergeSchema=True)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first."""
    path = f"{data_dir}/{table_name}.parquet"
    # The file source requires a directory or glob, so a single file is expressed as a glob.
    source_path = (
        f"{data_dir}/{{{table_name}.parquet}}"
        if HadoopFileSystem(spark, path).is_file(path)
        else path
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(source_path)
    )
