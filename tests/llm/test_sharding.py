"""Tests for sharding against a sequential best-fit-decreasing bin packer."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from pawledger.llm import queries
from pawledger.llm.best_fit import pack
from pawledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, with_conflicting_columns
from tests.support import sort_rows, read_records, rows


def pack_bins_sequentially(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_shard_sizes(sharded_rows):
    slots, sizes = defaultdict(list), Counter()
    for row in sharded_rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


@pytest.mark.parametrize("seed", range(20))
def test_run_length_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    sizes = rng.choices(rng.sample(range(1, 130), rng.choice((2, 9, 60))), k=300)
    bins = defaultdict(list)
    for run in pack(Counter(sizes), 100):
        for rank in range(run.first, run.end):
            bins[run.bin + (rank - run.first) // run.each].append(run.size)
    assert [bins[bin_id] for bin_id in range(len(bins))] == pack_bins_sequentially(
        sizes, 100
    )


def test_equal_sized_items_produce_few_runs_regardless_of_bin_count():
    assert len(pack({7: 140_001}, 100)) == 2


def test_sharding_by_capacity_matches_best_fit_decreasing(spark, tmp_path):
    rng = random.Random(1)
    texts = [str(i).ljust(rng.randrange(3, 400), "x") for i in range(400)]
    sharded_df = assign_shards(documents(spark, texts), capacity=1000)
    assert get_shard_sizes(sharded_df.collect()) == list(
        map(sum, pack_bins_sequentially([len(text) + 1 for text in texts], 1000))
    )

    write_shards(sharded_df.filter("shard < 3"), str(tmp_path / "shards"))
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards" / "shard=2")).collect()
    ]
    assert slots == list(range(len(slots)))


def test_handles_edge_case_rows_and_group_exceeding_capacity(spark):
    texts = [
        None,
        None,
        "",
        "é" * 50_000,
        *["copy " * 20] * 300,
        *(f"text {i}" for i in range(400)),
    ]
    ids = [None, 1, 2, 3, *[4, 5, 6] * 100, *range(10, 410)]
    df = with_conflicting_columns(
        documents(spark, texts, ids), "size", "shard", "slot", "entry", "offset"
    )
    sharded_rows = assign_shards(df, shards=6).collect()
    large_doc_size, duplicates_size, *other_sizes = get_shard_sizes(sharded_rows)
    assert (large_doc_size, duplicates_size, len(other_sizes)) == (
        100_001,
        300 * 101,
        4,
    )
    assert max(other_sizes) - min(other_sizes) <= 20
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(
        zip(ids, texts)
    )
    assert len(
        {(row.text, row.shard, row.shard_2, row.entry) for row in sharded_rows}
    ) == len(set(texts))
    assert rows(assign_shards(df.repartition(7), shards=6)) == sort_rows(sharded_rows)
    assert assign_shards(df.limit(0), shards=6).isEmpty()


def test_duplicate_rows_get_non_adjacent_slots(spark):
    df = documents(spark, [f"text {i}" for i in range(101)])
    slots_df = (
        assign_shards(df.union(df), shards=1)
        .groupBy("doc_id")
        .agg({"slot": "collect_list"})
    )
    assert all(abs(first - second) > 1 for _, (first, second) in slots_df.collect())


def test_sample_data_is_balanced_across_sixteen_shards(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(data_dir, "documents")
    }
    sharded_rows = queries.document_shards(spark, data_dir).collect()
    sizes = get_shard_sizes(sharded_rows)
    assert len(sizes) == 16
    assert max(sizes) <= 1.005 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(texts.values())
    )
    assert sorted(row[:3] for row in sharded_rows) == [
        (doc_id, len(texts[doc_id]) + 1, zlib.crc32(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
