"""Tests for sketch-based estimates and stratified sampling, checked against exact results."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from pawledger.plans import estimates
from pawledger.queries import analyses
from pawledger.queries.definitions import with_dependency_ctes
from tests.support import make_stay_fact, rows, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, dependencies, statement):
    return run_sql(
        folder, with_dependency_ctes(f"-- uses: {dependencies}\n{statement}")
    )[1]


def test_approx_distinct_animals_is_within_five_percent(spark, folder):
    counts_sql = """SELECT intake_year, animal_type, count(*), count(DISTINCT animal_id) FROM clean_intakes
        WHERE animal_id NOTNULL AND animal_type NOTNULL
        GROUP BY ROLLUP (animal_type, intake_year) HAVING count(*) > 0"""
    exact = {
        row[:3]: row[3] for row in run_exact_query(folder, "clean_intakes", counts_sql)
    }
    estimated = {
        row[:3]: row[3] for row in rows(analyses.approx_distinct_animals(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sorted_days_sql = """SELECT animal_type, primary_breed, count(*), list_sort(list(length_of_stay_days))
        FROM fact_animal GROUP BY ALL"""
    exact = {
        row[:3]: row[3]
        for row in run_exact_query(folder, "fact_animal", sorted_days_sql)
    }
    estimated = {
        row[:3]: row[3:] for row in rows(analyses.approx_los_quantiles(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for group, days in exact.items():
        assert list(estimated[group]) == sorted(estimated[group])
        for per_mille, value in zip((500, 900, 990), estimated[group]):
            min_rank, max_rank = (
                Fraction((per_mille + tolerance) * len(days), 1000)
                for tolerance in (-5, 5)
            )
            assert value in days[max(math.floor(min_rank), 1) - 1 : math.ceil(max_rank)]


def assert_frequency_estimates(estimated_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {
        place for place, count in exact_counts.items() if count >= 0.002 * total
    } <= {row.place for row in estimated_rows}
    for place, estimate, reported_total in estimated_rows:
        assert reported_total == total
        assert (
            exact_counts[place] >= 0.001 * total >= abs(estimate - exact_counts[place])
        )


def test_finds_all_frequent_places(spark, folder):
    exact_counts = dict(
        run_exact_query(
            folder,
            "located_intakes",
            "SELECT place, count(*) FROM located_intakes GROUP BY ALL",
        )
    )
    assert_frequency_estimates(
        analyses.approx_frequent_locations(spark, folder).collect(), exact_counts
    )


def test_finds_frequent_places_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 3)
    place_expr = "CASE WHEN id % 500 = 0 THEN 'on the line' WHEN id % 1001 = 1 THEN 'too rare' ELSE string(id) END"
    intakes_df = spark.range(300_000, numPartitions=8).selectExpr(
        f"{place_expr} AS found_location"
    )
    assert_frequency_estimates(
        estimates.estimate_frequent_places(intakes_df).collect(),
        Counter(intakes_df.toArrow()[0].to_pylist()),
    )


def test_samples_ten_percent_of_each_stratum(spark, folder):
    stays = run_exact_query(
        folder,
        "fact_animal",
        f"SELECT {', '.join(estimates.SAMPLE_COLUMNS)} FROM fact_animal",
    )
    sample = rows(analyses.sample_stays(spark, folder))
    assert len({row[:-1] for row in sample} & set(stays)) == len(sample)

    strata = defaultdict(lambda: ([], []))
    for dataset_index, animals in enumerate((stays, sample)):
        for animal in animals:
            strata[animal[1:3]][dataset_index].append(animal)
    for population, sampled in strata.values():
        assert len(sampled) == math.ceil(len(population) / 10)
        assert {animal[-1] for animal in sampled} == {len(population) / len(sampled)}
        for column_index in (3, 4) if len(sampled) >= 1000 else ():
            sample_counts = Counter(animal[column_index] for animal in sampled)
            for value, count in Counter(
                animal[column_index] for animal in population
            ).items():
                assert sample_counts[value] / len(sampled) == pytest.approx(
                    count / len(population), abs=0.07
                )


def test_sample_depends_on_seed_but_not_row_order(spark):
    fact_df = make_stay_fact(spark, [{}] * 300)
    sample = rows(estimates.stratified_sample(fact_df))
    assert sample == rows(estimates.stratified_sample(fact_df.repartition(7)))
    assert sample != rows(estimates.stratified_sample(fact_df, seed=1))
