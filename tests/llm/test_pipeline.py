"""End-to-end tests for the corpus pipeline, using synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from pawledger.operators.relational import create_local_df
from pawledger.storage.scratch import materialize
from tests.llm.support import prose, with_conflicting_columns
from tests.support import rows

BENCHMARK_TEXT = prose(999, 30)
CLEAN_DOCS = [
    (doc_id, prose(doc_id), ("web", "web", "web", "books", None)[doc_id % 5])
    for doc_id in range(100)
]
LOW_QUALITY_DOCS = [
    (100, None, "web"),
    (101, "", "web"),
    *((n, prose(n).replace(" ", " | "), "web") for n in range(102, 110)),
]
DUPLICATE_DOCS = [(110, prose(1), "books"), (111, prose(2) + " Again.", "web")]
CONTAMINATED_DOCS = [(112, f"{prose(112)} {BENCHMARK_TEXT}", "web")]


@pytest.fixture
def folder(spark, tmp_path):
    create_local_df(
        spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def table(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "doc_id long, text string, source string"),
        "keep",
        "shard",
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = input_df = table(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        outputs.append(docs_df := materialize(stage(spark, docs_df, folder)))

    *filtered, mixed, sharded = (
        Counter(rows(output, "doc_id", "text", "source")) for output in outputs
    )
    assert filtered == [
        Counter(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS),
    ]
    assert set(mixed) <= set(CLEAN_DOCS)
    assert Counter(source for _, _, source in mixed.elements()) == {
        "books": 60,
        "web": 27,
        None: 13,
    }
    assert sharded == mixed
    assert docs_df.select("shard", "slot").distinct().count() == mixed.total()


def test_handles_empty_input(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
