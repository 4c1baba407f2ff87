"""Five-stage pipeline from raw documents to training shards, materialized as Parquet between stages.

Every stage takes a Spark session, the output of the previous stage, and the data directory. All
but the last return the ``documents`` schema. Each stage documents how it handles edge cases; all
of them accept empty input and preserve extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from pawledger.llm.decontamination import drop_contaminated, find_leaks
from pawledger.llm.mixing import mix_sources
from pawledger.llm.near_duplicates import drop_near_duplicates
from pawledger.llm.quality import drop_low_quality
from pawledger.llm.queries import MIX_CONFIG, SHARDS, read_corpus_table
from pawledger.llm.sharding import assign_shards
from pawledger.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (80% 5-word shingle similarity); keep all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, cycling through weights 5, 2 and 1 for the sources (including null).

    Texts with no words are excluded, and duplicate rows count as one document.
    """
    return (
        mix_sources(docs, MIX_CONFIG)
        .drop("epoch", "shard", "position")
        .toDF(*docs.columns)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` for 16 shards balanced by byte size. Every row gets a unique slot."""
    return assign_shards(docs, shards=SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sharded training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
