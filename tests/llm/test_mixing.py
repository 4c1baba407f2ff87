"""Tests for source mixing, checked against iterative redistribution and the exact hypergeometric distribution."""

import math
import re
from collections import Counter, defaultdict

import pytest

from pawledger.llm import queries
from pawledger.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from pawledger.llm.quota_tree import hypergeometric_draw, split_quotas
from pawledger.operators.relational import create_local_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import get_physical_plan, read_records

SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes):
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(usage, records):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in records:
        sizes[source] += len((text or "").encode().split())
    for row in usage:
        rows_by_source[row.source].append(row)
    assert len(usage) == len(records)
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_sample_mix_meets_targets_without_python_udfs(spark, data_dir):
    result_df = queries.source_mix(spark, data_dir)
    records = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(data_dir, "documents")
    ]
    assert_meets_targets(result_df.collect(), records)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_handles_edge_case_sources_regardless_of_row_order(spark):
    counts = {"Z": 1, "a": 4, "é": 200, "𝒳": 30, "\uffff": 9, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [
        (doc_id, prose(doc_id, 5 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    records += [
        (-1, None, "empty"),
        (-2, " \n", "empty"),
        (None, "", None),
        (-3, prose(0, 30_000), "é"),
    ]
    docs_df = create_local_df(spark, records, SCHEMA)
    config = MixConfig(round_robin_weights(5, 2, 1), block_words=16)
    usage = plan_mix(docs_df, config).usage().collect()
    assert_meets_targets(usage, records)
    assert Counter(
        map(repr, plan_mix(docs_df.repartition(5), config).usage().collect())
    ) == Counter(map(repr, usage))


def test_mix_preserves_rows_in_shuffled_shards_with_contiguous_positions(spark):
    records = [
        (doc_id, "one two", "web" if doc_id % 10 else "books") for doc_id in range(1000)
    ]
    records += [*records[:50], (-1, "spam", "ads")]
    docs_df = with_conflicting_columns(
        create_local_df(spark, records, SCHEMA), "shard", "document"
    )
    config = MixConfig(
        weights_by_name({"web": 4, "books": 1}), block_words=2, min_shards=5
    )
    mixed_rows = mix_sources(docs_df, config).collect()
    assert Counter(row.source for row in mixed_rows) == {"web": 800, "books": 200}
    assert {(row.text, row.shard_2, row.document) for row in mixed_rows} == {
        ("one two", "mine", "mine")
    }
    for shard in range(5):
        shard_rows = sorted(
            (row.position, row.source) for row in mixed_rows if row.shard == shard
        )
        assert [position for position, _ in shard_rows] == list(range(len(shard_rows)))
        assert 198 <= len(shard_rows) <= 201
        assert 5 < sum(source == "books" for _, source in shard_rows[:100]) < 40


def test_short_documents_compensate_for_long_document_at_cutoff(spark):
    lengths = [3000] * 8 + [400] * 10 + [*range(1, 80)] * 2
    doc_specs = [(length, source) for source in "abcdefgh" for length in lengths]
    records = [
        (doc_id, "word " * length, source)
        for doc_id, (length, source) in enumerate(doc_specs)
    ]
    usage = (
        plan_mix(create_local_df(spark, records, SCHEMA), queries.MIX_CONFIG)
        .usage()
        .collect()
    )
    assert_meets_targets(usage, records)
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, rel=0.005
        )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA), queries.MIX_CONFIG).isEmpty()


def test_draws_follow_hypergeometric_distribution(spark):
    draws_df = spark.range(20_000).selectExpr(
        f"{hypergeometric_draw('20L', '14L', '9L', 'id')} AS k"
    )
    counts = dict(draws_df.groupBy("k").count().collect())
    for k in range(10):
        expected = 20_000 * math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        assert abs(counts.get(k, 0) - expected) <= 4 * math.sqrt(expected)


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_split_quotas_assigns_each_block_exactly_once(spark, shards):
    quotas = {0: 3_000_000, 1: 0, 2: 5, 3: 70_001}
    runs = split_quotas(
        create_local_df(spark, quotas.items(), "source_no int, blocks long"), shards
    ).collect()
    source_offsets = Counter()
    shard_totals = Counter()
    for run in sorted(runs):
        assert run.first == source_offsets[run.source_no]
        source_offsets[run.source_no] += run.blocks
        shard_totals[run.shard] += run.blocks
    assert source_offsets == Counter(quotas)
    assert sorted(shard_totals) == list(range(shards))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1
