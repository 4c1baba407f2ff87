"""Common query inputs, built as lazy DataFrames over a data directory.

Intermediate results are not materialized, so each query reads and cleans only the columns it uses.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES, Feed
from pawledger.jobs.loading import load_warehouse
from pawledger.operators.relational import union_by_name
from pawledger.plans import cleaning, visits, warehouse
from pawledger.plans.stays import merge_stays
from pawledger.session import map_concurrently
from pawledger.sources.tables import read_feed, read_table
from pawledger.storage.store import Store


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, feed.raw_table)


def intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_intakes(read_table(spark, data_dir, INTAKES.raw_table))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_outcomes(read_table(spark, data_dir, OUTCOMES.raw_table))


def load_clean_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the cleaned intakes and outcomes, listing their files and building their plans concurrently."""
    return map_concurrently(
        spark, lambda loader: loader(spark, data_dir), [intakes, outcomes]
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.build_event_log(*load_clean_feeds(spark, data_dir))


def whole_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stays to be written to storage, using the columns actually present in the feeds."""
    return merge_stays(
        *map_concurrently(
            spark,
            lambda feed: cleaning.clean_feed(read_feed(spark, data_dir, feed), feed),
            FEEDS,
        )
    )


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_animal(merge_stays(*load_clean_feeds(spark, data_dir)))


def load_monthly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_monthly_intake(intakes(spark, data_dir))


def load_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_outcome_summary(fact(spark, data_dir))


def build_report_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """Load the fact table and both aggregate tables into a scratch store, for reuse across reports."""
    store = Store.scratch(spark)
    intakes_df, outcomes_df = load_clean_feeds(spark, data_dir)
    load_warehouse(store, intakes_df, merge_stays(intakes_df, outcomes_df))
    return store


def union_per_feed(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Call ``build_df`` for each feed and union the results, prepending a ``feed`` column."""
    return union_by_name(
        build_df(feed).selectExpr(f"'{feed.name}' AS feed", "*") for feed in FEEDS
    )
