"""Tests for toxicity scoring against a regex search and held-out labels. The insults are synthetic."""

import random
import re
import zlib

import numpy as np
import pytest

from pawledger.llm import queries
from pawledger.llm.lexicon import Lexicon, LexiconMatcher, fold
from pawledger.llm.toxicity import learn_lexicon, score_toxicity
from pawledger.operators.relational import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import read_records, rows

LEXICON = Lexicon({"toad": 1, "slob*": 0.5, "big slob": 0.8}, exceptions=["toad pond"])


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        *(
            (text, 1)
            for text in (
                "TOAD!!",
                "t04d",
                "to@d",
                "тоаd",
                "ｔｏａｄ",
                "to\u200bad",
                "toad$$$",
                "@toad",
            )
        ),
        *(("$lobs", 1), ("5l0bbish", 1), ("toad, toad", 2), ("toad pond toad", 1)),
        *((text, 0) for text in ("toadstool", "a toad-pond", "unslob", "tóad", "")),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, hits):
    assert len(LexiconMatcher(LEXICON).hits(fold(text))) == hits


def test_automaton_matches_per_term_regex_search():
    rng = random.Random(3)
    matcher = LexiconMatcher(LEXICON)
    patterns = {" toad (?!pond )": 1, " siob": 0.5, " big siob ": 0.8}
    for _ in range(300):
        normalized = fold(
            " ".join(
                rng.choices(["toad", "pond", "big", "slob", "slobs", "toads", "a"], k=9)
            )
        )
        expected = {
            hit.start(): patterns[term]
            for term in patterns
            for hit in re.finditer(f"(?={term})", normalized)
        }
        assert matcher.hits(normalized) == expected


def test_handles_edge_case_rows_and_long_documents(spark):
    texts = [None, "", "toad", "toad", f"{prose(1, 100_000)} toad"]
    df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 2, None]), "score", "hits"
    )
    scored_df = score_toxicity(df, LEXICON).selectExpr(
        "doc_id", "round(score, 2)", "hits", "score_2"
    )
    assert rows(scored_df) == [
        (0, 0, 0, "mine"),
        (1, 0, 0, "mine"),
        *[(2, 0.9, 1, "mine")] * 2,
        (None, 0, 1, "mine"),
    ]
    assert score_toxicity(df.limit(0), LEXICON).isEmpty()


def test_learns_terms_stems_and_exceptions_counting_duplicates_once(spark):
    toxic_texts = [
        f"{prose(n, 30)} {'toad' if n % 2 else f'grubb{n}x'} {prose(-n, 30)}"
        for n in range(1, 60)
    ]
    toxic_texts += [f"toad {prose(99)} lighthouse {suffix}" for suffix in "abcdefghij"]
    clean_texts = [
        f"{prose(n, 60)} {'toad pond' if n % 60 == 0 else ''}" for n in range(100, 400)
    ]
    train_df = documents(spark, [*toxic_texts, *clean_texts, None])
    label_rows = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts) + 1)
    ]
    labels_df = create_local_df(
        spark, [*label_rows, (None, 1), (5, None)], "doc_id long, toxic int"
    )

    lexicon = learn_lexicon(train_df, labels_df)
    assert lexicon.exceptions == ("toad pond",)
    unseen_df = documents(
        spark, ["you t0ad", "so grubby", "the toad pond", "a lighthouse", prose(7)]
    )
    assert rows(
        score_toxicity(unseen_df, lexicon).filter("score >= 0.5"), "doc_id"
    ) == [(0,), (1,)]
    for insufficient_labels_df in (
        labels_df.limit(0),
        labels_df.filter("toxic = 1"),
        labels_df.filter("toxic = 0"),
    ):
        assert not learn_lexicon(train_df, insufficient_labels_df).weights
    assert set(
        collect_by_doc_id(score_toxicity(unseen_df, Lexicon({})), "score").values()
    ) == {0}


def test_predicts_held_out_labels_without_leakage(spark, large_dir, tmp_path):
    predictions = {
        row.doc_id: row for row in queries.document_toxicity(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_records(large_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for toxic, min_recall in ((1, 0.9), (0, 0.99)):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == toxic
                    for row in held_out
                    if row["toxic"] == toxic
                ]
            )
            >= min_recall
        )

    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    assert {
        row.doc_id: row
        for row in queries.document_toxicity(spark, str(tmp_path)).collect()
    } == predictions
