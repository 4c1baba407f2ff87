"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.llm import top_k
from pawledger.llm.decontamination import find_leaks, flag_contamination
from pawledger.llm.licenses import scan_licenses
from pawledger.llm.main_text import extract_main_text
from pawledger.llm.mixing import MixConfig, plan_mix, round_robin_weights
from pawledger.llm.near_duplicates import find_near_duplicates
from pawledger.llm.quality import fit_quality_model, score_quality
from pawledger.llm.sharding import assign_shards
from pawledger.llm.shingles import SimilarityConfig
from pawledger.llm.toxicity import learn_lexicon, score_toxicity

MIX_CONFIG = MixConfig(round_robin_weights(5, 2, 1))
SHARDS = 16
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence from a full licence text or a licence notice."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars", "n_blocks"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a data mix with round-robin source weights of 5, 2 and 1."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents,
        find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark")),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    documents = read_corpus_table(spark, data_dir, "documents")
    checksummed_df = documents.selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(checksummed_df, shards=SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product, excluding self-matches, for vector ids divisible by 100."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.search(top_k.build_index(vectors), vectors.filter("id % 100 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a weakly supervised model."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "quality_score", "keep"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from 80% of the labels; the rest are held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}"),
    )
    return score_toxicity(documents, lexicon).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "hits",
    )
