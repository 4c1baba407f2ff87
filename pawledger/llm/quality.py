"""A weakly supervised document quality classifier (Dawid and Skene, 1979; Ratner and others, 2016).

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from their agreement, and the posterior given a document's votes is its soft label. These
labels train a linear classifier on hashed features, which also covers documents where they abstain.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.llm.frames import text_column, with_computed_columns
from pawledger.llm.word_traits import (
    DIGIT,
    EXCLAMATION,
    LETTER,
    LOWER,
    SYMBOL,
    UPPER,
    WordFeatures,
    hashed_features,
    extract_word_features,
)
from pawledger.operators.relational import aggregate_by

GOOD, ABSTAIN, BAD = 1, 0, -1

FEATURE_BITS = 10
MAX_EXAMPLES = 10_000
# Added to every word count so that a single flagged word does not mark a short text as bad.
SMOOTHING_WORDS = 4
L2_PENALTY = 0.01
MAX_ITERATIONS = 200
ROWS_PER_PRODUCT = 1000
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes good, bad or abstain by thresholding the fraction of words flagged by ``offends``."""

    name: str
    offends: Callable[[WordFeatures], np.ndarray]
    good_below: float
    bad_above: float

    def votes(self, features: WordFeatures) -> np.ndarray:
        ratio = features.words.sum_per_text(self.offends(features)) / (
            features.words.counts + SMOOTHING_WORDS
        )
        return np.select(
            [ratio < self.good_below, ratio > self.bad_above], [GOOD, BAD], ABSTAIN
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda words: words.has(SYMBOL), 0.05, 0.2),
    LabellingFunction("no letters", lambda words: ~words.has(LETTER), 0.1, 0.3),
    LabellingFunction(
        "capitals", lambda words: words.has(UPPER) & ~words.has(LOWER), 0.15, 0.4
    ),
    LabellingFunction("exclamations", lambda words: words.has(EXCLAMATION), 0.05, 0.3),
    LabellingFunction(
        "unlike prose",
        lambda words: words.has(SYMBOL | DIGIT | EXCLAMATION) | ~words.has(LETTER),
        0.1,
        0.35,
    ),
    LabellingFunction("stutter", lambda words: words.stutters, 0.1, 0.3),
    LabellingFunction("echo", lambda words: words.echoes, 0.25, 0.45),
    LabellingFunction(
        "repeated phrases", lambda words: words.repeats_phrase, 0.4, 0.75
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior of the good class and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """The label model, plus the classifier's ``weights`` (one per hashed feature) and ``bias``."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct rows of ``votes``, weighted by ``counts``.

    Documents with a bad vote are initialised as probably bad, which breaks the symmetry between classes.
    Pseudo-counts, which assume good texts rarely get a bad vote, stabilise the estimates on a small corpus.
    """
    p_good = 0.1 ** (votes == BAD).sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2),
            (good_counts @ (votes == GOOD) + 99)
            / (good_counts @ (votes != ABSTAIN) + 100),
            (bad_counts @ (votes == BAD) + 1) / (bad_counts @ (votes != ABSTAIN) + 2),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=TOLERANCE):
            break
    return model


def fit_quality_model(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the label model on all non-blank documents and the classifier on at most ``max_examples`` of them.

    Examples are sampled by a hash of id and text, so the model does not depend on row order.
    Only the sample and one count per vote pattern are collected to the driver.
    """

    def encode_votes(word_features: WordFeatures) -> list[bytes]:
        return list(
            map(
                bytes,
                np.column_stack(
                    [lf.votes(word_features) for lf in labelling_functions]
                ).astype(np.int8),
            )
        )

    def featurize_batch(batch: pa.Array) -> list:
        word_features = extract_word_features(batch)
        return [
            encode_votes(word_features),
            list(
                map(
                    bytes,
                    hashed_features(word_features, FEATURE_BITS).astype(np.float16),
                )
            ),
        ]

    def decode_matrix(column: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)

    texts_df = documents.select(
        text_column(text), F.xxhash64(identifier(key), text_column(text))
    ).toDF("text", "lot")
    texts_df = texts_df.filter(F.col("text").rlike(r"\S"))
    votes_df = with_computed_columns(
        texts_df,
        "text",
        lambda batch: [encode_votes(extract_word_features(batch))],
        "votes binary",
    )
    vote_patterns = (
        aggregate_by(votes_df, ["votes"], documents="count(*)")
        .toArrow()
        .sort_by("votes")
    )
    counts = vote_patterns["documents"].to_numpy()
    label_model = fit_label_model(
        decode_matrix(vote_patterns["votes"], np.int8, len(labelling_functions)), counts
    )

    sample_df = texts_df.filter(
        F.col("lot") / 2.0**64 + 0.5 <= max_examples / max(int(counts.sum()), 1)
    )
    features_df = with_computed_columns(
        sample_df, "text", featurize_batch, "votes binary, features binary"
    )
    examples = features_df.drop("text").orderBy("lot").limit(max_examples).toArrow()
    features = decode_matrix(examples["features"], np.float16, 2**FEATURE_BITS)
    *weights, bias = _fit_logistic(
        features,
        label_model.posterior(
            decode_matrix(examples["votes"], np.int8, len(labelling_functions))
        ),
    )
    return QualityModel(label_model, np.array(weights), bias)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, and ``keep``, which is true for scores of at least ``threshold``.

    Texts are not truncated, and null or blank texts score 0. All rows are kept, identical texts get the
    same score, conflicting input columns get a numeric suffix, and empty input gives an empty result.
    """

    def score_batch(batch: pa.Array) -> list:
        word_features = extract_word_features(batch)
        logits = (hashed_features(word_features, FEATURE_BITS) * model.weights).sum(
            axis=1
        ) + model.bias
        scores = _sigmoid(logits) * (word_features.words.counts > 0)
        return [scores, scores >= threshold]

    return with_computed_columns(
        documents, text, score_batch, "quality_score double, keep boolean"
    )


def drop_low_quality(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter out low-quality rows using a model fitted on the same documents, preserving the input schema."""
    scored_df = score_quality(
        documents, fit_quality_model(documents, key=key, text=text), text=text
    )
    return (
        scored_df.filter("keep").drop("quality_score", "keep").toDF(*documents.columns)
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression on soft labels by Newton's method; the last coefficient is the bias."""
    active_cols = np.flatnonzero([*features.any(axis=0), True])
    coefficients = np.zeros(features.shape[1] + 1)
    for _ in range(MAX_ITERATIONS):
        gradient = L2_PENALTY * coefficients[active_cols]
        hessian = L2_PENALTY * np.eye(len(active_cols))
        for start in range(0, len(labels), ROWS_PER_PRODUCT):
            batch = slice(start, start + ROWS_PER_PRODUCT)
            rows = np.column_stack((features[batch], np.ones_like(labels[batch]))).take(
                active_cols, axis=1
            )
            probabilities = _sigmoid(rows @ coefficients[active_cols])
            gradient += (probabilities - labels[batch]) @ rows
            rows *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += rows.T @ rows
        step = np.linalg.solve(hessian, gradient)
        coefficients[active_cols] -= step
        if step @ gradient <= TOLERANCE * len(labels):
            break
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
