"""Queries for the cleaned feeds, the merged stays and the raw-to-clean value mappings."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES, Feed
from pawledger.jobs.cleaning import STAYS, write_clean_feed
from pawledger.operators.columns import with_parsed_timestamp
from pawledger.operators.relational import union_by_name
from pawledger.plans import vocabulary
from pawledger.queries import inputs
from pawledger.sources.tables import read_feed
from pawledger.storage.store import Store


def clean_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the intakes that have a valid timestamp, with calendar, sex, age, breed and name features."""
    return _write_clean_feed(spark, data_dir, INTAKES)


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcomes that have a valid timestamp, with calendar, sex, breed and category features."""
    return _write_clean_feed(spark, data_dir, OUTCOMES)


def merge_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each animal's latest intake joined to its latest outcome, with the length of stay in days."""
    return Store.scratch(spark).replace(STAYS, inputs.whole_stays(spark, data_dir))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's timestamp to UTC, returning null for invalid values."""
    records = inputs.union_per_feed(
        lambda feed: inputs.read_raw_feed(spark, data_dir, feed).select(
            "source_seq", "datetime"
        )
    )
    return with_parsed_timestamp(records, "datetime", "event_time").drop("datetime")


def parse_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct intake age string into days, years and age group, with its frequency."""
    return vocabulary.age_readings(
        inputs.read_raw_feed(spark, data_dir, INTAKES).select("age_upon_intake")
    )


def split_sex_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct sex string in both feeds into neuter status and sex, with its frequency."""
    sex_dfs = (
        inputs.read_raw_feed(spark, data_dir, feed).selectExpr(
            f"sex_upon_{feed.event} AS written"
        )
        for feed in FEEDS
    )
    return vocabulary.sex_readings(union_by_name(sex_dfs))


def primary_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct breed string in both feeds into primary breed and mix flag, with its frequency."""
    return vocabulary.breed_readings(
        union_by_name(
            inputs.read_raw_feed(spark, data_dir, feed).select("breed")
            for feed in FEEDS
        )
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct label or intake name to its title-cased form, with its frequency."""
    title_case_columns = {INTAKES: ("name", *INTAKES.labels), OUTCOMES: OUTCOMES.labels}
    return inputs.union_per_feed(
        lambda feed: vocabulary.normalize_label_values(
            inputs.read_raw_feed(spark, data_dir, feed), title_case_columns[feed]
        )
    )


def outcome_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct outcome type to its category and live outcome flag, with its frequency."""
    return vocabulary.outcome_readings(
        inputs.read_raw_feed(spark, data_dir, OUTCOMES).select("outcome_type")
    )


def _write_clean_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    store = Store.scratch(spark)
    write_clean_feed(store, feed, read_feed(spark, data_dir, feed))
    return store.read(feed.clean_table)
