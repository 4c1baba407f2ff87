"""Latent semantic analysis of passages using a distributed randomized SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix has one row per passage and one column per hashed word. It uses binary term frequency
times inverse passage frequency, with L2-normalized rows. The matrix is never materialized: tasks
rebuild their rows from the texts and multiply them by a thin dense matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pawledger.llm.frames import sum_over_texts
from pawledger.llm.words import (
    PUNCTUATION_SEPARATORS,
    TokenizedTexts,
    counts_to_bounds,
    split_words,
)

FEATURE_BITS = 20
PASSAGE_WORDS = 16
# Cap the IDF of words rarer than about 1 in 8,000 passages, so no single word can produce a match.
MAX_WEIGHT = 10
OVERSAMPLING = 16
CELLS_PER_BATCH = 1024
PASSAGES_PER_BATCH = 2**13


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return split_words(normalized, PUNCTUATION_SEPARATORS)


def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to feature indices. Index 0 is reserved for padding and has zero weight."""
    return np.maximum(hashes >> np.uint64(64 - FEATURE_BITS), 1).astype(np.int32)


def to_padded_rows(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each run of values into its own zero-padded rows of ``width``; return the rows and each run's row offset."""
    row_bounds = counts_to_bounds(-(-counts // width))
    padded = np.zeros(row_bounds[-1] * width, values.dtype)
    padded[
        np.arange(len(values))
        + np.repeat((row_bounds * width - counts_to_bounds(counts))[:-1], counts)
    ] = values
    return padded.reshape(-1, width), row_bounds


def split_passages(
    hashes: np.ndarray, counts: np.ndarray, width: int = PASSAGE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into ``width``-word passages; return each passage's distinct features and each text's passage offset."""
    passages, bounds = to_padded_rows(to_feature_indices(hashes), counts, width)
    passages.sort(axis=1)
    passages[:, 1:] *= passages[:, 1:] != passages[:, :-1]
    return passages, bounds


def sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``, i.e. a sparse-dense matrix product."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    batch_size = CELLS_PER_BATCH // indices.shape[1]
    for start in range(0, len(indices), batch_size):
        matrix.take(indices[start : start + batch_size].T, axis=0).sum(
            axis=0, out=sums[start : start + batch_size]
        )
    return sums


@dataclass(frozen=True)
class Corpus:
    """A single-column DataFrame of ``texts``, with its number of ``passages`` and per-feature IDF ``weights``."""

    texts: DataFrame
    passages: int
    weights: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame) -> "Corpus":
        def accumulate(counts: np.ndarray, batch: pa.Array) -> None:
            words = plain_words(batch)
            passages, _ = split_passages(words.hashes, words.counts)
            np.add.at(counts, passages[passages > 0], 1)
            counts[0] += len(passages)

        counts = sum_over_texts(texts, accumulate, (2**FEATURE_BITS,), np.int64)
        weights = np.minimum(
            1 + np.log((counts[0] + 1) / (np.maximum(counts, 1) + 1)), MAX_WEIGHT
        )
        weights[0] = 0
        return cls(texts, int(counts[0]), weights.astype(np.float32))


class Vocabulary:
    """The features that occur in the queries. Other features affect cosine similarity only through a passage's norm."""

    def __init__(self, queries: np.ndarray, all_weights: np.ndarray):
        features = np.union1d(queries, [0])
        self.all_weights = all_weights
        self.weights = all_weights[features, None]
        self.columns = np.zeros(len(all_weights), np.int32)
        self.columns[features] = np.arange(len(features))

    def squared_lengths(self, passages: np.ndarray) -> np.ndarray:
        return np.square(self.all_weights.take(passages)).sum(axis=1)

    def add_gram_product(
        self, total: np.ndarray, passages: np.ndarray, weighted_basis: np.ndarray
    ) -> None:
        """Add ``A.T @ A @ basis`` to ``total``, where ``A`` holds the L2-normalized TF-IDF rows of the passages."""
        for start in range(0, len(passages), PASSAGES_PER_BATCH):
            self._add_step(
                total, passages[start : start + PASSAGES_PER_BATCH], weighted_basis
            )

    def _add_step(
        self, total: np.ndarray, passages: np.ndarray, weighted_basis: np.ndarray
    ) -> None:
        columns = self.columns.take(passages)
        projections = np.zeros((len(passages) + 1, total.shape[1]), np.float32)
        projections[1:] = (
            sum_rows(weighted_basis, columns) / self.squared_lengths(passages)[:, None]
        )

        nonzero_indices = np.flatnonzero(columns)
        sorted_entries = np.sort(
            columns.ravel()[nonzero_indices].astype(np.int64) << 32
            | nonzero_indices // columns.shape[1] + 1
        )
        counts = np.bincount(sorted_entries >> 32)
        active_cols = np.flatnonzero(counts)
        rows = sorted_entries & (2**32 - 1)
        counts = counts[active_cols]
        # Tree reduction: sum each column's rows four at a time until one remains.
        while len(active_cols):
            row_groups, bounds = to_padded_rows(rows, counts, 4)
            projections = np.vstack(
                (projections[:1], sum_rows(projections, row_groups))
            )
            counts = np.diff(bounds)
            done = counts == 1
            total[active_cols[done]] += (
                projections[bounds[:-1][done] + 1] * self.weights[active_cols[done]]
            )
            rows = np.flatnonzero(np.repeat(~done, counts)) + 1
            active_cols = active_cols[~done]
            counts = counts[~done]


def right_singular_vectors(
    corpus: Corpus,
    queries: np.ndarray,
    vocabulary: Vocabulary,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Return the top right singular vectors (topics) of the corpus and queries, giving both equal total weight.

    Each pass over the corpus multiplies an initially random basis by the Gram matrix. The small
    factorization uses only the last product (Tropp et al., 2017), which saves an extra pass.
    """
    shape = (len(vocabulary.weights), rank + OVERSAMPLING)
    sketch = np.random.RandomState(seed).standard_normal(shape)
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(corpus, queries, vocabulary, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    gram_factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return (
        np.linalg.svd(gram_factor, full_matrices=False).U[:, :rank].astype(np.float32)
    )


def _gram_product(
    corpus: Corpus, queries: np.ndarray, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    weighted_basis = (vocabulary.weights * basis).astype(np.float32, order="C")

    def accumulate(total: np.ndarray, batch: pa.Array) -> None:
        words = plain_words(batch)
        vocabulary.add_gram_product(
            total, split_passages(words.hashes, words.counts)[0], weighted_basis
        )

    query_product = np.zeros(basis.shape)
    vocabulary.add_gram_product(query_product, queries, weighted_basis)
    corpus_product = sum_over_texts(corpus.texts, accumulate, basis.shape, np.float32)
    return query_product / len(queries) + corpus_product / max(corpus.passages, 1)
