"""Test the skew-safe operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from pawledger.operators.columns import make_unique_names
from pawledger.operators.components import (
    components_by_shared_key,
    connected_components,
)
from pawledger.operators.numbering import with_hashed_row_number
from pawledger.operators.raking import rake
from pawledger.operators.relational import create_local_df
from pawledger.operators.sequences import BLOCK_ROWS_SETTING, KeyedSequences
from pawledger.session import changed_settings
from tests.support import assert_same_rows, brute_force_connected_components, rows


@pytest.mark.parametrize("block_rows", ["8", "100", "1000000"])
def test_sequence_scan_is_independent_of_block_size(spark, block_rows):
    rng = random.Random(3)
    timestamps = [
        datetime(2019, 3, 10) + timedelta(minutes=20 * n, microseconds=n)
        for n in range(9)
    ]
    keys = [rng.choice(["hot", "hot", "warm", f"k{n % 90}"]) for n in range(1500)]
    events = [
        (key, rng.choice(timestamps), n, rng.choice([None] * 30 + [n]))
        for n, key in enumerate(keys)
    ]
    df = create_local_df(
        spark, events, "key string, time timestamp_ntz, id int, rare int"
    )
    with changed_settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        sequences = KeyedSequences(df, ["key"], ["time", "id"])
    scanned_df = sequences.scan(
        totals={"total": "id"}, before={"earlier": "rare"}, after={"later": "rare"}
    )

    expected, events_by_key = [], defaultdict(list)
    for key, _, event_id, sparse_value in sorted(events):
        events_by_key[key].append((event_id, sparse_value))
    for sequence in events_by_key.values():
        event_ids, values = zip(*sequence)
        for i, event_id in enumerate(event_ids):
            windows = reversed(values[:i]), values[i + 1 :]
            nearest_non_null = (
                next((value for value in window if value is not None), None)
                for window in windows
            )
            expected.append((event_id, sum(event_ids[: i + 1]), *nearest_non_null))
    assert_same_rows(rows(scanned_df, "id", "total", "earlier", "later"), expected)


def test_hot_key_with_identical_timestamps_is_split_across_blocks(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id < 20000, -1, id) AS key", "0 AS time", "id"
    )
    with changed_settings(spark, {BLOCK_ROWS_SETTING: "500"}):
        block_sizes_df = (
            KeyedSequences(df, ["key"], ["time", "id"])
            .rows.groupBy("key", "__block")
            .count()
        )
    assert block_sizes_df.agg({"count": "max"}).first()[0] < 1500


def collect_component_members(components_df):
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    return sorted(map(sorted, members.values()))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(5000, 5000), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    groups = brute_force_connected_components(
        {a for a, _ in symmetric_edges}, lambda a, b: (a, b) in symmetric_edges
    )
    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert collect_component_members(components_df) == sorted(
        sorted(group) for group in groups if len(group) > 1
    )


def test_nodes_that_share_no_key_have_no_component(spark):
    memberships_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2)], "node string, key int"
    )
    assert collect_component_members(components_by_shared_key(memberships_df)) == []


def test_hashed_row_number_is_dense_and_independent_of_row_order(spark):
    df = spark.range(6000).selectExpr(
        "nullif(id, 0) AS id", "IF(id < 4000, NULL, id DIV 1000) AS side"
    )
    numbered = rows(
        with_hashed_row_number(df, "id", ["side"]), "side", "row_no", "group_rows", "id"
    )
    for side, size in {None: 4000, 4: 1000, 5: 1000}.items():
        assert sorted(row[1:3] for row in numbered if row[0] == side) == [
            (n + 1, size) for n in range(size)
        ]

    sampled_df = with_hashed_row_number(
        df.orderBy("id", ascending=False).repartition(5),
        "id",
        ["side"],
        keep="group_rows / 10",
    )
    assert rows(sampled_df, "side", "row_no", "group_rows", "id") == [
        row for row in numbered if row[1] <= row[2] / 10
    ]


def test_raking_matches_python_reference(spark):
    rng = random.Random(2)
    grid = product([1, 2], ["x", "y", None], "pqr")
    cells = [(*cell, rng.randint(1, 50)) for cell in grid if cell[:2] != (2, "y")]
    weights = {cell: cell[3] for cell in cells}
    for dim in (1, 2, 1, 2):
        target_totals, current_totals = Counter(), Counter()
        for cell, weight in weights.items():
            target_totals[cell[dim]] += cell[3]
            current_totals[cell[0], cell[dim]] += weight
        weights = {
            cell: w * target_totals[cell[dim]] / current_totals[cell[0], cell[dim]]
            for cell, w in weights.items()
        }

    df = create_local_df(spark, cells, "year int, a string, b string, size int")
    raked_df = rake(df, "year", ["a", "b"], 2)
    assert_same_rows(
        raked_df.collect(), [(*cell, weight) for cell, weight in weights.items()]
    )


def test_make_unique_names_resolves_collisions():
    assert make_unique_names(["Feed", "a", "A", "", "a_2"], ["feed"]) == [
        "Feed_2",
        "a",
        "A_2",
        "_2",
        "a_2_2",
    ]
