"""Tests for the quality classifier against known accuracies and labels unseen in training. The junk text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from pawledger.llm import queries
from pawledger.llm.quality import (
    drop_low_quality,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from pawledger.llm.word_traits import extract_word_features
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import read_records, rows


def junk(seed):
    text = prose(seed)
    return (
        text.replace(" ", "$$ "),
        text.upper().replace(" ", "!! "),
        "buy now " * (40 + seed),
    )[seed % 3]


def test_label_model_recovers_simulated_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random(40_000) < 0.8, 1, -1)[:, None]
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], accuracies, atol=0.03
    )


def test_repetition_features_do_not_cross_document_boundaries():
    features = extract_word_features(pa.array(["a b c a b c", None, "c", "c c"]))
    assert np.flatnonzero(features.stutters).tolist() == [8]
    assert np.flatnonzero(features.echoes).tolist() == [3, 4, 5, 8]
    assert np.flatnonzero(features.repeats_phrase).tolist() == [5]


def test_sample_data_predictions_match_labels(spark, large_dir):
    keep_by_doc_id = collect_by_doc_id(
        queries.document_quality(spark, large_dir), "keep"
    )
    labels = read_records(large_dir, "labels")
    for quality, min_recall in ((1, 0.995), (0, 0.98)):
        assert (
            np.mean(
                [
                    keep_by_doc_id[row["doc_id"]] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            >= min_recall
        )


def test_drops_nothing_from_clean_corpus(spark):
    texts = [prose(seed, 1 + seed % 150) for seed in range(300)]
    assert drop_low_quality(documents(spark, texts)).count() == len(texts)


def test_model_fit_on_capped_sample_is_independent_of_row_order(spark):
    df = documents(
        spark, [junk(seed) if seed % 5 == 0 else prose(seed) for seed in range(500)]
    )
    model, repartitioned_model = (
        fit_quality_model(train_df, max_examples=200)
        for train_df in (df, df.repartition(5))
    )
    assert (model.weights == repartitioned_model.weights).all()
    assert collect_by_doc_id(score_quality(df, model), "keep") == {
        seed: seed % 5 != 0 for seed in range(500)
    }


def test_handles_edge_case_rows(spark):
    good_texts = [prose(0, 100_000), prose(1), prose(1), *map(prose, range(2, 40))]
    texts = [*good_texts, None, "", " \n", *map(junk, range(9))]
    ids = [None, 1, 1, *range(2, 52)]
    df = with_conflicting_columns(
        documents(spark, texts, ids), "keep", "quality_score", "votes", "lot"
    )
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert rows(filtered_df) == rows(df.limit(len(good_texts)))
    assert drop_low_quality(df.limit(0)).isEmpty()
    assert drop_low_quality(df.filter("text IS NULL")).isEmpty()
