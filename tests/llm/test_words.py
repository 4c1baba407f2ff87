"""Tests for the tokenization and DataFrame helpers shared by the corpus operators."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import frames, words
from tests.llm.support import documents
from tests.support import rows

TEXT_STRATEGY = (
    st.none()
    | st.text("aAbÉé\0 \t\n\r\x0b\x1c\xa0𝒳", max_size=40)
    | st.text("ab", max_size=30)
)


@settings(database=None, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = words.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert tokenized.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), tokenized.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 3 * words.SLICE_BYTES, None, *[""] * 9000, "b"])
    slices = list(words.iter_text_slices(texts))
    assert (slices[0].start, slices[-1].stop) == (0, len(texts))
    assert len(slices) > 2
    assert all(previous.stop == current.start for previous, current in pairwise(slices))


def test_invalid_utf8_is_decoded_with_replacement_character(spark):
    # Simulate corrupt input with 0xFF, a byte that is never valid in UTF-8.
    corrupt_df = spark.sql("SELECT string(X'61FF62') AS `the.text`")
    result_df = frames.with_computed_columns(
        corrupt_df, "the.text", lambda batch: [batch.to_pylist()], "seen string"
    )
    assert rows(result_df, "seen") == [("a\ufffdb",)]


def test_arrays_are_summed_across_partitions(spark):
    def update_counts(counts, batch):
        np.add.at(counts.ravel(), [int(text) for text in batch.to_pylist()], 1)

    texts_df = spark.range(0, 90_000, 7, numPartitions=5).selectExpr(
        "string(id % 40000)"
    )
    expected = np.bincount(np.arange(0, 90_000, 7) % 40_000, minlength=40_000).reshape(
        200, 200
    )
    assert (
        frames.sum_over_texts(texts_df, update_counts, (200, 200), np.int64) == expected
    ).all()


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    df = documents(spark, ["x"] * 201, [None, *range(200)])
    unmatched_df = frames.anti_join_ids(
        df, "doc_id", spark.range(0, 200, 4).union(spark.sql("SELECT bigint(NULL)"))
    )
    assert sorted(rows(unmatched_df, "doc_id")) == [
        (doc_id,) for doc_id in range(200) if doc_id % 4
    ]
