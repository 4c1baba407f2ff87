"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Each pair of adjacent passages is projected into the latent space and compared with all items by
cosine similarity. Exact n-gram matches are also looked up by hash, and are candidates regardless of
similarity. Each candidate is verified using the longest common subsequence with the item and a search
for the item's answer nearby. Words are IDF-weighted, so stop words alone cannot trigger a leak except
through an exact n-gram match. The corpus is scanned in place and never shuffled.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.llm.frames import map_batches, text_column, anti_join_ids
from pawledger.llm.latent import (
    PASSAGE_WORDS,
    Corpus,
    Vocabulary,
    to_feature_indices,
    split_passages,
    plain_words,
    right_singular_vectors,
    sum_rows,
)
from pawledger.llm.words import (
    TokenizedTexts,
    counts_to_bounds,
    positions_within_runs,
    iter_text_slices,
)
from pawledger.operators.relational import create_local_df, union_by_name, aggregate_by
from pawledger.storage.scratch import materialize

log = logging.getLogger(__name__)

# Longer items are split into equal-sized chunks; a match on any chunk counts as a leak of the item.
CHUNK_WORDS = 64
WINDOWS_PER_BATCH = 1024
NGRAM_FILTER_BITS = 21
# Maximum number of words between a short question and its answer for the two to count as related.
ANSWER_GAP_WORDS = 64
LEAK_SCHEMA = "doc_id long, item_id long, overlap double, answer_share double, cosine double, first_word long"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and search parameters for leak detection.

    An item has leaked if a document contains any of the following:

    - a ``copied`` fraction of its weight in order;
    - that fraction in any order, a ``reworded`` fraction in order, and an ``answered`` fraction of its answer;
    - ``quoted_words`` of its words consecutively.

    An item shorter than ``min_words`` words has leaked if it appears verbatim and its expected number
    of chance occurrences in the corpus is at most ``by_chance``, either alone or together with its
    provided answer verbatim nearby. The benchmark is processed in blocks of ``block_chars``
    characters, each with its own latent space, which bounds the data sent to tasks.
    """

    min_cosine: float = 0.2
    copied: float = 0.6
    reworded: float = 0.35
    answered: float = 0.8
    quoted_words: int = 13
    min_words: int = 8
    rank: int = 128
    passes: int = 1
    block_chars: int = 500_000
    by_chance: float = 0.01


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark``, which has columns ``item_id`` and ``text``.

    ``overlap`` is the fraction of the item matched in order, ``answer_share`` the fraction of its answer
    found nearby, ``cosine`` the similarity in the latent space, and ``first_word`` the zero-based word
    offset of the match. For items longer than ``CHUNK_WORDS`` words, these describe the chunk with the
    highest overlap. ``answer`` names the benchmark's answer column; if omitted, the last quarter of an
    item is used as its answer.

    Null and empty texts never match. Rows that share an id are reported together, and duplicate
    items are each reported. Other columns are ignored, and either DataFrame may be empty.
    """
    texts = documents.select(
        F.col(identifier(key)).cast("long"), text_column(text)
    ).toDF("doc_id", "text")
    corpus = Corpus.count(texts.select("text"))
    answer_col = text_column(answer) if answer else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), text_column("text"), answer_col
    ).toDF("item_id", "text", "answer")

    leak_dfs = [create_local_df(documents.sparkSession, [], LEAK_SCHEMA)]
    for block in _split_into_blocks(
        items.filter("text IS NOT NULL").distinct().orderBy(*items.columns),
        config.block_chars,
    ):
        chunks = _ItemChunks(block, corpus, config)
        if len(chunks.item_ids):
            vocabulary = Vocabulary(chunks.passages, corpus.weights)
            topics = right_singular_vectors(
                corpus, chunks.passages, vocabulary, config.rank, config.passes
            )
            detector = _LeakDetector(chunks, vocabulary, topics, config.min_cosine)
            leak_dfs.append(
                materialize(map_batches(texts, detector.leaks, LEAK_SCHEMA))
            )
    best_match = "max(struct(overlap, answer_share, cosine, first_word))"
    return aggregate_by(
        union_by_name(leak_dfs), ["doc_id", "item_id"], best=best_match
    ).select("doc_id", "item_id", "best.*")


def flag_contamination(
    documents: DataFrame, leaks: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-overlap leak, if any, for each row."""
    worst_leak = "max(struct(overlap, item_id, answer_share, cosine, first_word))"
    leaks_by_doc = aggregate_by(
        leaks, ["doc_id AS leaked_into"], n_items="count(*)", worst=worst_leak
    )
    doc_ids = documents.select(F.col(identifier(key)).cast("long").alias("doc_id"))
    return doc_ids.join(
        leaks_by_doc, F.expr("doc_id <=> leaked_into"), "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.*",
    )


def drop_contaminated(
    documents: DataFrame, leaks: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id appears in ``leaks`` (null-safe), preserving all columns."""
    return anti_join_ids(documents, key, materialize(leaks.select("doc_id").distinct()))


def _split_into_blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    block, char_count = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        char_count += len(item.text) + len(item.answer or "") + 1
        if char_count >= block_chars:
            yield block
            block, char_count = [], 0
    if block:
        yield block


def max_weight_common_subsequence(
    matches: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight of rows matched in order, for each prefix of the columns of ``matches``."""
    best = np.zeros(matches.shape[1] + 1)
    for gains in (matches * weights[:, None])[matches.any(axis=1)]:
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gains), out=best[1:])
    return best


def _find_ngram_starts(
    query: np.ndarray, region: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets in ``region`` where any ``length``-word n-gram of ``query`` starts."""
    matches = query[:, None] == region
    for _ in range(length - 1):
        matches = matches[:-1, :-1] & matches[1:, 1:]
    return np.flatnonzero(matches.any(axis=0))


def _unigram_probabilities(words: TokenizedTexts, corpus: Corpus) -> np.ndarray:
    """Return the probability of each text under a unigram model of the corpus."""
    # Each weight is an IDF: 1 - log(fraction of passages containing the word).
    neg_log_probs = (
        corpus.weights[to_feature_indices(words.hashes)] - 1 + np.log(PASSAGE_WORDS)
    )
    return np.exp(-np.bincount(words.owners, neg_log_probs, len(words.counts)))


class _ItemChunks:
    """A block of items split into chunks of at most ``CHUNK_WORDS`` words, with exact candidate verification."""

    def __init__(self, items: list[Row], corpus: Corpus, config: LeakSearchConfig):
        words = plain_words(pa.array([item.text for item in items], pa.string()))
        answer_words = plain_words(
            pa.array([item.answer for item in items], pa.string())
        )
        is_short = (words.counts > 0) & (words.counts < config.min_words)
        # Expected chance occurrences of each item in the corpus, alone and with its answer directly before or after.
        expected_alone = (
            corpus.passages * PASSAGE_WORDS * _unigram_probabilities(words, corpus)
        )
        expected_with_answer = (
            2 * expected_alone * _unigram_probabilities(answer_words, corpus)
        )
        needs_answer = is_short & (expected_alone > config.by_chance)
        too_common = needs_answer & (expected_with_answer > config.by_chance)
        if too_common.any():
            skipped_ids = [
                items[item_idx].item_id for item_idx in np.flatnonzero(too_common)
            ]
            log.warning(
                "items %s are so short and common that a leak of them cannot be told from chance",
                skipped_ids,
            )

        chunks_per_item = np.where(
            is_short, ~too_common, -(-words.counts // CHUNK_WORDS)
        )
        item_indices = np.repeat(np.arange(len(items)), chunks_per_item)
        chunk_sizes = (
            words.counts[item_indices] + positions_within_runs(chunks_per_item)
        ) // chunks_per_item[item_indices]
        hashes = words.hashes[np.repeat(chunks_per_item > 0, words.counts)]

        self.item_ids = [items[item_idx].item_id for item_idx in item_indices]
        self.passages, _ = split_passages(hashes, chunk_sizes, CHUNK_WORDS)
        self.words = [
            hashes[start:end] for start, end in pairwise(counts_to_bounds(chunk_sizes))
        ]
        answers = (
            answer_words.hashes[answer_words.bounds[i] : answer_words.bounds[i + 1]]
            for i in item_indices
        )
        self._answers = [
            answer if len(answer) else chunk[-len(chunk) // 4 :]
            for answer, chunk in zip(answers, self.words)
        ]
        self._all_weights = corpus.weights
        self._search = config
        self.is_short = is_short[item_indices]
        self._needs_answer = needs_answer[item_indices]
        self._answered = expected_with_answer[item_indices]

        # An n-gram may span a chunk boundary, so extend each chunk with the item's words on either side.
        margin = config.quoted_words - 1
        item_bounds = counts_to_bounds(words.counts * (chunks_per_item > 0))
        self.quotable = [
            hashes[
                max(start - margin, item_bounds[item_idx]) : min(
                    end + margin, item_bounds[item_idx + 1]
                )
            ]
            for item_idx, (start, end) in zip(
                item_indices, pairwise(counts_to_bounds(chunk_sizes))
            )
        ]
        self.run_lengths = np.where(
            is_short, words.counts, np.minimum(words.counts, config.quoted_words)
        )[item_indices]
        answer_margins = needs_answer * (ANSWER_GAP_WORDS + answer_words.counts)
        self.reaches = (
            np.maximum(chunk_sizes, self.run_lengths) + answer_margins[item_indices]
        ).tolist()

    def _shares(self, hashes: np.ndarray) -> np.ndarray:
        weights = self._all_weights[to_feature_indices(hashes)].astype(float)
        return weights / weights.sum()

    def _quotations(self, chunk_idx: int, region: np.ndarray) -> np.ndarray:
        """Return the start offsets in ``region`` of exact n-gram matches that count as a leak of the chunk."""
        length = self.run_lengths[chunk_idx]
        answer = self._answers[chunk_idx]
        starts = _find_ngram_starts(self.quotable[chunk_idx], region, length)
        if not self._needs_answer[chunk_idx]:
            return starts
        answer_offsets = (
            _find_ngram_starts(answer, region, len(answer))[:, None] - starts
        )
        gaps = np.maximum(answer_offsets - length, -answer_offsets - len(answer))
        is_significant = (
            self._answered[chunk_idx] * (gaps + 1) <= self._search.by_chance
        )
        return starts[
            (is_significant & (gaps >= 0) & (gaps <= ANSWER_GAP_WORDS)).any(axis=0)
        ]

    def leak(
        self, chunk_idx: int, region: np.ndarray, has_ngram_hit: bool
    ) -> tuple[float, float, int] | None:
        """Return (overlap, answer share, start offset) if the chunk leaked into ``region``, otherwise None."""
        config = self._search
        answer = self._answers[chunk_idx]
        matches = self.words[chunk_idx][:, None] == region
        weights = self._shares(self.words[chunk_idx])
        is_present = matches.any(axis=1)
        if weights @ is_present < config.reworded and not has_ngram_hit:
            return None
        answer_share = round(
            self._shares(answer) @ (answer[:, None] == region).any(axis=1), 6
        )
        if self.is_short[chunk_idx]:
            starts = self._quotations(chunk_idx, region)
            return (1.0, answer_share, int(starts[0])) if len(starts) else None
        # Match in reverse, so the score first reaches its maximum at the subsequence's first word.
        overlaps = max_weight_common_subsequence(
            matches[::-1, ::-1], weights[::-1]
        ).round(6)
        overlap = overlaps[-1]
        is_paraphrase = overlap >= config.reworded and answer_share >= config.answered
        is_paraphrase &= weights @ is_present >= config.copied
        if (
            overlap >= config.copied
            or is_paraphrase
            or len(self._quotations(chunk_idx, region))
        ):
            return overlap, answer_share, len(region) - int(overlaps.argmax())
        return None


class _NgramFilter:
    """An index of the chunks' ``length``-word n-grams, keyed by the sum of their word hashes.

    There are no false negatives. The sum ignores word order, so each hit must be verified.
    """

    def __init__(self, chunks: _ItemChunks, length: int):
        self._length = length
        chunk_indices = np.flatnonzero(chunks.run_lengths == length)
        sums_per_chunk = [
            np.unique(self._sums_of(chunks.quotable[chunk_idx]))
            for chunk_idx in chunk_indices
        ]
        sums = np.concatenate(sums_per_chunk)
        order = sums.argsort()
        self._sums = sums[order]
        self._pieces = np.repeat(chunk_indices, list(map(len, sums_per_chunk)))[order]
        self._filter = np.zeros(2**NGRAM_FILTER_BITS, bool)
        self._filter[self._slots_of(sums)] = True

    def _sums_of(self, hashes: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes, out=prefix_sums[1:])
        return prefix_sums[self._length :] - prefix_sums[: -self._length]

    @staticmethod
    def _slots_of(sums: np.ndarray) -> np.ndarray:
        return (sums >> np.uint64(64 - NGRAM_FILTER_BITS)).view(np.int64)

    def hits(
        self, hashes: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and chunk index of each n-gram with an indexed sum starting in ``[start, end)``."""
        sums = self._sums_of(hashes[start : end + self._length - 1])
        offsets = np.flatnonzero(self._filter.take(self._slots_of(sums)))
        low, high = (
            np.searchsorted(self._sums, sums[offsets], side)
            for side in ("left", "right")
        )
        counts = high - low
        return (
            start + np.repeat(offsets, counts),
            self._pieces[np.repeat(low, counts) + positions_within_runs(counts)],
        )


class _LeakDetector:
    """Searches batches of documents for leaks using the latent space of one block of chunks."""

    def __init__(
        self,
        chunks: _ItemChunks,
        vocabulary: Vocabulary,
        topics: np.ndarray,
        min_cosine: float,
    ):
        self._pieces = chunks
        self._vocabulary = vocabulary
        # Short items must match verbatim, so cosine similarity never makes them candidates.
        self._min_cosines = np.where(chunks.is_short, np.inf, min_cosine).astype(
            np.float32
        )
        self._runs = [
            _NgramFilter(chunks, length)
            for length in np.unique(chunks.run_lengths).tolist()
        ]
        self._word_vectors = np.ascontiguousarray(vocabulary.weights * topics)
        # Projection shrinks a chunk's norm; rescale so its cosine similarity with itself is 1.
        projections = self._project(chunks.passages)
        norms = np.sqrt(vocabulary.squared_lengths(chunks.passages))
        self._probes = (
            projections
            * (norms / np.maximum(np.square(projections).sum(axis=1), 1e-9))[:, None]
        ).T

    def _project(self, passages: np.ndarray) -> np.ndarray:
        return sum_rows(self._word_vectors, self._vocabulary.columns.take(passages))

    def leaks(self, batch: pa.RecordBatch) -> Iterator[list]:
        for row_slice in iter_text_slices(batch["text"]):
            words = plain_words(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            leak_rows = []
            for (
                doc_idx,
                chunk_idx,
                passage_idx,
                cosine,
                has_ngram_hit,
            ) in self._candidates(words):
                margin = self._pieces.reaches[chunk_idx]
                start = max(0, passage_idx * PASSAGE_WORDS - margin)
                doc_hashes = words.hashes[
                    words.bounds[doc_idx] : words.bounds[doc_idx + 1]
                ]
                if leak := self._pieces.leak(
                    chunk_idx,
                    doc_hashes[start : (passage_idx + 2) * PASSAGE_WORDS + margin],
                    has_ngram_hit,
                ):
                    leak_rows.append(
                        (
                            doc_ids[doc_idx],
                            self._pieces.item_ids[chunk_idx],
                            *leak[:2],
                            cosine,
                            start + leak[2],
                        )
                    )
            if leak_rows:
                yield list(zip(*leak_rows))

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, float, bool]]:
        """Yield two-passage windows that are similar to a chunk or have an n-gram hit starting in the first passage.

        Each candidate is (document index, chunk index, passage index within the document, cosine, n-gram hit flag).
        """
        passages, bounds = split_passages(words.hashes, words.counts)
        doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        positions = positions_within_runs(np.diff(bounds))
        word_bounds = np.append(
            words.bounds[doc_indices] + positions * PASSAGE_WORDS, len(words.hashes)
        )
        for start in range(0, len(passages), WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + WINDOWS_PER_BATCH + 1)
            next_in_same_doc = np.diff(doc_indices[batch_slice]) == 0
            windows = self._project(passages[batch_slice])
            squared_norms = self._vocabulary.squared_lengths(passages[batch_slice])
            windows[:-1] += windows[1:] * next_in_same_doc[:, None]
            squared_norms[:-1] += squared_norms[1:] * next_in_same_doc
            cosines = (windows / np.sqrt(squared_norms)[:, None])[
                :WINDOWS_PER_BATCH
            ] @ self._probes
            has_ngram_hit = np.zeros(cosines.shape, bool)
            batch_bounds = word_bounds[batch_slice]
            for ngram_filter in self._runs:
                hit_offsets, chunk_indices = ngram_filter.hits(
                    words.hashes, batch_bounds[0], batch_bounds[-1]
                )
                has_ngram_hit[
                    np.searchsorted(batch_bounds, hit_offsets, "right") - 1,
                    chunk_indices,
                ] = True
            for flat_idx in np.flatnonzero(
                (cosines >= self._min_cosines) | has_ngram_hit
            ).tolist():
                window_idx, chunk_idx = divmod(flat_idx, cosines.shape[1])
                cosine = min(1.0, round(float(cosines[window_idx, chunk_idx]), 3))
                yield doc_indices[start + window_idx], chunk_idx, positions[
                    start + window_idx
                ], cosine, has_ngram_hit[window_idx, chunk_idx]
