"""Tests for top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from pawledger.llm import bit_slices, queries, top_k
from pawledger.llm.definitions import NEAREST_EMBEDDINGS
from pawledger.operators.relational import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, rows


def brute_force_top_k(records, k):
    valid_records = [
        (vec_id, v)
        for vec_id, v in records
        if None not in (vec_id, v)
        and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in valid_records
    ]
    for query_id, query in {row for row in vectors if row[0] % 5 == 0}:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )


def run_top_k_search(spark, records, k):
    df = with_conflicting_columns(
        create_local_df(spark, records, "vec_id long, embedding array<double>"),
        "id",
        "values",
        "score",
    )
    vectors_df = top_k.quantize(df)
    return rows(
        top_k.search(
            top_k.build_index(vectors_df, 70),
            vectors_df.filter("id % 5 = 0"),
            k,
            block_rows=20,
        )
    )


@pytest.mark.parametrize("limit", [1, 2, 700, 2**40])
def test_bit_sliced_sums_match_integer_arithmetic(limit):
    rng = np.random.default_rng(limit)
    values = rng.integers(limit, size=(12, 150))
    weights = rng.integers(-limit, limit, size=(5, 12))
    sums = bit_slices.subset_sums(bit_slices.to_slices(values.view(np.uint64)))
    scores, bias = bit_slices.weighted_sums(sums, weights)
    decoded = bit_slices.values_at(scores, *np.indices((5, 150)).reshape(2, -1)) - bias
    assert (
        decoded.reshape(5, 150) == weights.astype(object) @ values.astype(object)
    ).all()


def test_handles_ties_edge_case_vectors_and_duplicates_across_blocks(spark):
    rng = random.Random(2)
    records = [
        (vec_id, rng.choices((-0.5, -0.0001, 0, 0.25), k=3))
        for vec_id in range(-20, 250)
    ]
    edge_cases = [
        None,
        [None, 1],
        [math.nan],
        [-math.inf, 0],
        [],
        [0, 0, 0],
        [9e4, -9e4],
        [0.1] * 300,
    ]
    records += [
        *zip(range(300, 400, 5), edge_cases),
        (None, [9]),
        *[(500, [3, 3, 3])] * 2,
    ]
    rng.shuffle(records)
    assert run_top_k_search(spark, records, 10) == sort_rows(
        brute_force_top_k(records, 10)
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_candidates_than_k(spark, count):
    records = [(vec_id, [vec_id - 1.5, 1]) for vec_id in range(count)]
    assert run_top_k_search(spark, records, 10) == sort_rows(
        brute_force_top_k(records, 10)
    )


def test_sample_data_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, large_dir), large_dir, NEAREST_EMBEDDINGS
    )
