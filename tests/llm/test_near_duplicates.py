"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pawledger.llm import near_duplicates, queries
from pawledger.llm.crowds import separate_outliers
from pawledger.llm.definitions import NEAR_DUPLICATE_GROUPS
from pawledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from pawledger.llm.shingles import (
    SimilarityConfig,
    compute_half_keys,
    difference_lower_bounds,
    parity_bitmap,
    shingle_sets,
)
from pawledger.operators.relational import create_local_df
from tests.llm.support import documents, prose, with_conflicting_columns, words
from tests.support import (
    assert_matches_sql,
    brute_force_connected_components,
    sort_rows,
    rows,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def brute_force_near_duplicates(texts, threshold_percent):
    sets = list(map(shingles, texts))

    def is_similar(a, b):
        return sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        )

    groups = brute_force_connected_components(range(len(texts)), is_similar)
    return sort_rows(
        (doc, len(sets[doc]), min(group), doc == min(group))
        for group in groups
        for doc in group
    )


def make_near_duplicate_chain(seed, num_texts, num_words):
    """Generate texts that each differ from an earlier one by up to three words, so only some pairs match."""
    rng = random.Random(seed)
    texts = [words(seed, num_words)]
    while len(texts) < num_texts:
        texts.append(list(rng.choice(texts)))
        for _ in range(rng.choice((1, 1, 2, 3))):
            texts[-1][rng.randrange(num_words)] = f"new{rng.random()}"
    return list(map(" ".join, texts))


def edit_words(original, positions, suffix):
    return " ".join(
        f"{word}-{suffix}" if position in positions else word
        for position, word in enumerate(original.split())
    )


def make_edited_copies(original, count, max_edits):
    """Generate copies of the original with a few words edited; the most heavily edited match no other text."""
    rng = random.Random(count)
    positions = range(len(original.split()))
    return [
        edit_words(original, rng.sample(positions, 1 + i % max_edits), i)
        for i in range(count)
    ]


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of rows each search emits for block-wise comparison."""
    counts = []
    covering_tiles = near_duplicates._covering_tiles

    def covering_tiles_spy(members_df):
        tiles_df = covering_tiles(members_df)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_covering_tiles", covering_tiles_spy)
    return counts


@pytest.mark.parametrize(("percent", "block_nodes"), [(85, 256), (80, 4)])
def test_groups_match_brute_force(spark, percent, block_nodes):
    numbers = list(map(str, range(104)))
    texts = [
        *make_near_duplicate_chain(1, 150, 120),
        *make_near_duplicate_chain(2, 30, 700),
        *(f"{prose(3, 80)} {prose(seed, 12)}" for seed in range(10, 70)),
        *(" ".join(numbers[:end]) for end in (104, 89)),
        *(" ".join(f"x{number}" for number in numbers[:end]) for end in (104, 88)),
        *[prose(4)] * 100,
        *(
            None,
            None,
            "",
            " \n",
            "Ab cd",
            "aB\tCD",
            "ab cd ef",
            "É",
            "é",
            "a\xa0b",
            "go " * 9,
            "go " * 5,
            "go " * 4,
        ),
        *(prose(5, 60_000) + suffix for suffix in ("", " more")),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent), block_nodes=block_nodes
    )
    assert rows(groups_df) == brute_force_near_duplicates(texts, percent)


def test_large_cluster_keeps_matches_without_all_pairs_comparison(spark, tiled_rows):
    config = SimilarityConfig(85)
    original = prose(6, 150)
    outliers = [
        edit_words(original, range(start, 150, 40), f"r{start}")
        for start in range(5, 25)
    ]
    linked_by_rare_shingles = [edit_words(text, (35, 75), "again") for text in outliers]
    texts = [
        original,
        *make_edited_copies(original, 500, 4),
        *outliers,
        *linked_by_rare_shingles,
    ]
    groups_df = find_near_duplicates(documents(spark, texts), config, block_nodes=16)
    assert rows(groups_df) == brute_force_near_duplicates(texts, 85)
    assert tiled_rows[0] < len(texts) * config.collection_size**2 / 2


def test_pipeline_avoids_all_pairs_comparison_of_templated_pages(
    spark, tiled_rows, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    template = prose(7, 150)
    pages = [f"{template} {prose(seed, 20 + seed % 50)}" for seed in range(100, 300)]
    truncated = " ".join(template.split()[:125])
    texts = [template, truncated, *pages, *make_edited_copies(template, 300, 6)]
    deduplicated_df = corpus_pipeline.deduplicate(spark, documents(spark, texts), "")
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,)
        for doc_id, _, _, is_kept in brute_force_near_duplicates(texts, 80)
        if is_kept
    )
    assert tiled_rows[0] < len(texts) * SimilarityConfig().collection_size ** 2 / 2


def test_outliers_are_paired_once_and_only_with_nodes_within_reach(spark):
    nodes = [
        (size, size + margin)
        for size in range(120, 136)
        for margin in (-40, -9, -2, -1, 0, 20)
    ]
    records = [
        (node, node, 0, 0, size, reach, False)
        for node, (size, reach) in enumerate(nodes)
    ]
    schema = "node long, component long, table int, bucket long, size long, reach long, settled boolean"
    keys = rows(
        separate_outliers(create_local_df(spark, records, schema)),
        "node",
        "component",
        "bucket",
    )
    candidate_pairs = [
        (a[0], b[0]) for a, b in permutations(keys, 2) if a[2] == b[2] and a[1] != b[1]
    ]

    def is_within_reach(a, b):
        (size_a, reach_a), (size_b, reach_b) = nodes[a], nodes[b]
        return size_b <= reach_b and min(size_a, size_b) <= reach_a

    assert sorted(candidate_pairs) == [
        (a, b)
        for a, b in permutations(range(len(nodes)), 2)
        if is_within_reach(a, b) or is_within_reach(b, a)
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    df = documents(spark, [prose(1)] * 5 + [None], [7, 7, 9, 9, None, 3])
    df = with_conflicting_columns(df, "kept", "size", "word", "doubt")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id", "kept", "doubt") == [
        (doc_id, "mine", "mine") for doc_id in (3, 7, None)
    ]
    assert find_near_duplicates(df.limit(0)).isEmpty()


def test_different_texts_with_same_id_are_deduplicated_independently(spark):
    ids = [1, 5, 5, 9, 2, 6, 6, 8]
    texts = [
        prose(1),
        prose(1),
        prose(2),
        prose(2),
        prose(3),
        prose(3) + " More.",
        prose(4),
        prose(4) + " More.",
    ]
    df = documents(spark, texts, ids)
    assert rows(find_near_duplicates(df), "doc_id", "component_id") == sorted(
        zip(ids, [1, 1, 5, 5, 2, 2, 6, 6])
    )
    assert rows(drop_near_duplicates(df)) == sorted(zip(ids[::2], texts[::2]))


def test_sample_data_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir), data_dir, NEAR_DUPLICATE_GROUPS
    )


def test_half_key_collision_rate_at_threshold_matches_theory():
    config = SimilarityConfig(85)
    texts = [
        " ".join(f"{pair}x{n}" for n in range(end))
        for pair in range(3000)
        for end in (104, 89)
    ]
    keys = compute_half_keys(shingle_sets(pa.array(texts), 5), config)
    collisions = (keys[::2] == keys[1::2]).reshape(3000, 2, config.collection_size)
    assert collisions.mean() == pytest.approx(0.85**config.half_key_hashes, abs=0.01)
    assert (~collisions.any(axis=2).all(axis=1)).sum() <= 3


def test_bitmap_bounds_never_exceed_symmetric_difference():
    texts = [
        " ".join(words(1, 600)[:length]) for length in range(1, 600, 17)
    ] + make_near_duplicate_chain(1, 20, 130)
    sets = sorted(shingle_sets(pa.array(texts), 5), key=len)
    bitmaps = [
        np.frombuffer(parity_bitmap(shingle_set), np.uint64) for shingle_set in sets
    ]
    bounds = difference_lower_bounds(np.array(list(map(len, sets))), bitmaps)
    exact = np.array([[len(np.setxor1d(a, b)) for b in sets] for a in sets])
    assert (bounds <= exact).all()
    assert bounds[exact <= 30].sum() >= 0.9 * exact[exact <= 30].sum()
