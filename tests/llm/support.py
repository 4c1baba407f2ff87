"""Synthetic documents and helpers for testing the corpus operators."""

import random
from itertools import accumulate, product

from pawledger.operators.relational import create_local_df

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "ma",
    "ne",
    "po",
    "ru",
    "sa",
    "te",
    "vo",
    "wi",
    "zu",
)
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))


def words(seed, count):
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def prose(seed, count=120):
    """Generate sentences of synthetic words with Zipf-distributed frequencies, as in natural language."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )


def documents(spark, texts, ids=None):
    return create_local_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(df, *names):
    """Add placeholder columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in names))


def collect_by_doc_id(df, column):
    return dict(df.select("doc_id", column).collect())
