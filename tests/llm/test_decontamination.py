"""Tests for benchmark decontamination, using injected leaks and a dense SVD reference. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pawledger.llm import latent, queries
from pawledger.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    max_weight_common_subsequence,
)
from pawledger.operators.relational import create_local_df
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_records, rows


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def reworded(text, seed):
    """Replace a fifth of the words at random, occasionally inserting an extra word."""
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), len(tokens) // 5):
        tokens[i] = " ".join(words(rng.random(), rng.choice((1, 1, 2))))
    return " ".join(tokens)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_chars=30_000)],
    ids=["one block", "several blocks"],
)
def test_finds_injected_leaks_without_false_positives(spark, search):
    items = [prose(1000 + i, 15 + i % 50) for i in range(300)] + [prose(999, 200)]
    leaks = [
        *items[:30],
        *(" ".join(item.split()[2:15]) for item in items[30:60]),
        *(item.upper().replace(" ", " — ") for item in items[60:80]),
        *(reworded(item, i) for i, item in enumerate(items[80:180])),
    ]
    texts = [
        f"{prose(n, n % 40)} {leak} {prose(-n, n % 7 * 20)}"
        for n, leak in enumerate(leaks)
    ]
    texts += [
        " ".join(items[-1].split()[70:150]),
        *(prose(5000 + i, 300) for i in range(400)),
    ]
    matches = set(
        rows(
            find_leaks(
                documents(spark, texts), make_benchmark_df(spark, items), search
            ),
            "doc_id",
            "item_id",
        )
    )

    exact_pairs = {(180, 300), *((n, n) for n in range(80))}
    fuzzy_pairs = {(n, n) for n in range(80, 180)}
    assert exact_pairs <= matches <= exact_pairs | fuzzy_pairs
    assert len(matches & fuzzy_pairs) >= 0.95 * len(fuzzy_pairs)


@pytest.mark.parametrize(("length", "quoted"), [(65, 13), (200, 13), (200, 70)])
def test_finds_quotation_at_every_offset_of_long_item(spark, length, quoted):
    item = [f"w{i}" for i in range(length)]
    quotations = [
        " ".join(item[start : start + quoted]) for start in range(length - quoted + 1)
    ]
    too_short = [" ".join(item[start : start + 12]) for start in range(length - 11)]
    texts = [
        f"{prose(n, n % 40)} {excerpt} {prose(-n, n % 3 * 20)}"
        for n, excerpt in enumerate(quotations + too_short)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, [" ".join(item)]),
        LeakSearchConfig(quoted_words=quoted),
    )
    matches = rows(leaks_df, "doc_id")
    assert len(matches) == len(quotations)
    assert set(matches) == {(n,) for n in range(len(quotations))}


def test_quotation_must_be_in_order_within_one_document_and_item(spark):
    item_a, item_b = ([f"{letter}{i}" for i in range(100)] for letter in "pq")
    excerpts = [
        item_a[44:50],
        item_a[50:57],
        item_a[-6:] + item_b[:7],
        item_a[44:57][::-1],
        item_a[44:57],
    ]
    docs_df = documents(
        spark, [*map(" ".join, excerpts), *map(prose, range(30))]
    ).coalesce(1)
    benchmark_df = make_benchmark_df(spark, [" ".join(item_a), " ".join(item_b)])
    assert rows(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == [(4, 0)]


def test_finds_common_word_quotation_below_cosine_threshold(spark):
    common_phrase = " ".join(SYLLABLES[:13])
    rare_words = [f"w{i}" for i in range(50)]
    benchmark_df = make_benchmark_df(
        spark, [" ".join([*rare_words[:25], common_phrase, *rare_words[25:]])]
    )
    # Surround the quotation with rare words in both the item and the documents so its relative weight is low.
    fillers = [" ".join(f"f{n}x{i}" for i in range(32 + n)) for n in range(16)]
    texts = [f"{filler} {common_phrase} {filler}" for filler in fillers]
    docs_df = documents(spark, [*texts, *map(prose, range(200))])
    leaks = rows(find_leaks(docs_df, benchmark_df), "doc_id", "first_word", "cosine")
    assert len(leaks) == len(texts)
    assert {leak[:2] for leak in leaks} == {(n, 32 + n) for n in range(16)}
    assert max(leak[2] for leak in leaks) < LeakSearchConfig().min_cosine


def test_short_item_of_rare_words_requires_exact_match(spark):
    items = [[f"w{length}x{i}" for i in range(length)] for length in range(2, 8)]
    texts = [
        f"{prose(n, 13 + n)} {', '.join(item).upper()}? {prose(-n)}"
        for n, item in enumerate(items)
    ]
    texts += [
        " ".join(variant)
        for item in items
        for variant in (item[::-1], item[:-1], [item[0], "ba", *item[1:]])
    ]
    docs_df = documents(spark, [*texts, "ba de", *map(prose, range(200))])
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, [*map(" ".join, items), "ba de", "ba", "?!"])
    )
    assert rows(leaks_df, "doc_id", "item_id", "overlap", "first_word") == [
        (n, n, 1.0, 13 + n) for n in range(6)
    ]


def test_short_item_of_common_words_requires_answer_match(spark):
    records = [(1, "Ba de?", "Forty kennels"), (2, "Ba de?", "de"), (3, "Ba de?", None)]
    benchmark_df = create_local_df(
        spark, records, "item_id long, text string, solution string"
    )
    leaked_texts = [
        "Ba de? Forty kennels.",
        f"{prose(1)} Ba de? The answer is forty kennels.",
        "Forty kennels: ba de",
    ]
    clean_texts = [
        "ba de",
        "forty kennels",
        "de ba forty kennels",
        f"ba de {'zu ' * 200} forty kennels",
    ]
    docs_df = documents(spark, [*leaked_texts, *clean_texts, *map(prose, range(200))])
    leaks_df = find_leaks(docs_df, benchmark_df, answer="solution")
    assert rows(leaks_df, "doc_id", "item_id", "answer_share") == [
        (n, 1, 1.0) for n in range(3)
    ]


def test_reordered_question_requires_answer_match(spark):
    parts = [" ".join(f"{letter}{i}" for i in range(10)) for letter in "pq"]
    benchmark_df = create_local_df(
        spark,
        [(1, " ".join(parts), "Forty kennels")],
        "item_id long, text string, solution string",
    )
    reordered = " ".join(reversed(parts))
    docs_df = documents(
        spark,
        [
            f"{reordered}: forty kennels",
            reordered,
            "forty kennels",
            *map(prose, range(30)),
        ],
    )
    assert rows(
        find_leaks(docs_df, benchmark_df, answer="solution"), "doc_id", "answer_share"
    ) == [(0, 1.0)]


def test_handles_edge_case_rows(spark):
    item = prose(77, 30)
    texts = [None, "", "?!", f"{prose(1, 150_000)} {item}", item, item, item, "ba de"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, None, 5]),
        "item_id",
        "overlap",
        "contaminated",
    )
    benchmark_df = make_benchmark_df(spark, [item, item, None, "", "ba de"])
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert rows(
        flag_contamination(docs_df, leaks_df).filter("contaminated"),
        "doc_id",
        "n_items",
        "first_word",
    ) == [
        (3, 2, 150_000),
        *[(4, 2, 0)] * 2,
        (None, 2, 0),
    ]
    assert rows(drop_contaminated(docs_df, leaks_df), "doc_id", "item_id") == [
        (n, "mine") for n in (0, 1, 2, 5)
    ]
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(docs_df.limit(3), benchmark_df).isEmpty()
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in read_records(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_records(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(
            queries.contaminated_documents(spark, data_dir), "contaminated"
        )
        == expected
    )


def test_randomized_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    texts = [prose(seed, 100) for seed in range(80)]
    questions = [prose(seed, 16) for seed in range(100, 160)]
    corpus = latent.Corpus.count(documents(spark, texts).select("text").repartition(3))
    passages, query_passages = (
        latent.split_passages(tokens.hashes, tokens.counts)[0]
        for tokens in map(latent.plain_words, map(pa.array, (texts, questions)))
    )
    vocabulary = latent.Vocabulary(query_passages, corpus.weights)

    def to_dense_matrix(batch):
        matrix = np.zeros((len(batch), len(vocabulary.weights)))
        np.put_along_axis(matrix, vocabulary.columns[batch], 1, axis=1)
        return (
            matrix
            * vocabulary.weights.T
            / np.sqrt(len(batch) * vocabulary.squared_lengths(batch))[:, None]
        )

    matrix = np.vstack([to_dense_matrix(passages), to_dense_matrix(query_passages)])
    topics = latent.right_singular_vectors(
        corpus, query_passages, vocabulary, rank=20, passes=2
    )
    assert corpus.passages == len(passages)
    assert np.allclose(topics.T @ topics, np.eye(20), atol=1e-4)
    assert (
        np.square(matrix @ topics).sum()
        >= 0.95 * np.square(np.linalg.svdvals(matrix)[:20]).sum()
    )


def test_weighted_common_subsequence_matches_reference_dp():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a = rng.integers(4, size=9)
        b = rng.integers(4, size=14)
        weights = rng.random(9)
        dp = np.zeros((10, 15))
        for i, j in np.ndindex(9, 14):
            dp[i + 1, j + 1] = max(
                dp[i, j + 1], dp[i + 1, j], dp[i, j] + weights[i] * (a[i] == b[j])
            )
        assert np.allclose(
            max_weight_common_subsequence(a[:, None] == b, weights), dp[-1]
        )
