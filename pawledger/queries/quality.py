"""Data quality checks on the raw feeds, and audits of the records dropped by cleaning and pairing."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import FEEDS, Feed
from pawledger.jobs.cleaning import quarantine_records
from pawledger.plans import changes, quality
from pawledger.queries import inputs
from pawledger.sources.tables import read_feed, read_table
from pawledger.storage.store import Store


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records rejected by cleaning and return them with the rejection reason."""
    raw_feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    quarantined = quarantine_records(Store.scratch(spark), raw_feeds)
    return quarantined.select("feed", "source_seq", "animal_id", "datetime", "reason")


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: missing values, cardinality, length and most frequent value."""
    return inputs.union_per_feed(
        lambda feed: quality.profile_columns(
            inputs.read_raw_feed(spark, data_dir, feed), feed.columns
        )
    )


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events and report whether their records are identical or conflicting."""
    return inputs.union_per_feed(
        lambda feed: quality.find_duplicate_records(
            inputs.read_raw_feed(spark, data_dir, feed), feed
        )
    )


def pairing_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every animal in the feeds with the reason it is included in or excluded from the fact table."""
    return quality.audit_pairing_losses(
        *(inputs.read_raw_feed(spark, data_dir, feed) for feed in FEEDS)
    )


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays whose intake and outcome records conflict on species, breed or sex."""
    return quality.find_feed_conflicts(*inputs.load_clean_feeds(spark, data_dir))


def age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays whose age group is unknown or inconsistent with the outcome record's date of birth."""
    return quality.find_age_conflicts(*inputs.load_clean_feeds(spark, data_dir))


def feed_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change record by its effect on the target row, and list the columns each update modifies."""

    def classify_feed_changes(feed: Feed) -> DataFrame:
        changes_df = read_table(spark, data_dir, feed.changes_table)
        return changes.classify_changes(
            inputs.read_raw_feed(spark, data_dir, feed), changes_df, feed.columns
        )

    return inputs.union_per_feed(classify_feed_changes)
