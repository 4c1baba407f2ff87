"""Test report thresholds, tie-breaking, rounding and row order."""

import pytest

from pawledger.operators.relational import create_local_df
from pawledger.plans import dashboard, findings, outcomes, reports, warehouse
from pawledger.queries import reports as queries
from pawledger.queries.definitions import build_definition_sql
from tests.support import make_stay_fact, rows, run_sql


def test_rolling_window_sums_rows_not_calendar_months(spark):
    counts = [(2017, 12, 9), (2018, 1, 1), (2018, 4, 1), (2018, 8, 2), (2018, 10, 1)]
    monthly_df = create_local_df(
        spark,
        [(y, m, "Bird", n) for y, m, n in counts],
        warehouse.SCHEMAS[warehouse.MONTHLY_INTAKE],
    )
    assert dict(
        rows(reports.monthly_intake_rolling(monthly_df), "month", "rolling_3mo_avg")
    ) == {1: 1, 4: 2, 8: 4, 10: 4}


def test_summary_rounds_half_even_and_reports_round_half_up(spark):
    fact = make_stay_fact(
        spark,
        [{"length_of_stay_days": 2}] * 3
        + [{"length_of_stay_days": 3, "animal_id": None}],
    )
    assert rows(
        warehouse.build_outcome_summary(fact), "outcome_count", "avg_los_days"
    ) == [(3, 2.2)]
    assert rows(reports.named_vs_unnamed(fact), "count", "avg_los_days") == [(4, 2.3)]


def test_outcome_percentage_is_null_for_species_with_only_null_ids(spark):
    summary_df = warehouse.build_outcome_summary(
        make_stay_fact(spark, [{"animal_id": None}])
    )
    assert rows(
        reports.outcome_distribution(summary_df), "outcome_count", "pct_of_type"
    ) == [(0, None)]


def test_stay_length_and_group_size_thresholds_are_inclusive(spark):
    stays = [{"animal_type": None, "length_of_stay_days": 730}] * 50 + [
        {"length_of_stay_days": 365}
    ] * 48
    fact = make_stay_fact(
        spark, [*stays, {"length_of_stay_days": 366}, {"length_of_stay_days": 731}]
    )
    assert rows(reports.los_by_intake_type(fact)) == [("Found Stray", None, 50, 730.0)]
    assert rows(reports.named_vs_unnamed(fact), "count") == [(48,)]


def test_yearly_live_outcome_rate_covers_2015_to_2025(spark):
    fact = make_stay_fact(
        spark, [{"outcome_year": year} for year in (2014, 2015, 2025, 2026)]
    )
    assert rows(reports.live_outcome_rate_by_year(fact), "year") == [(2015,), (2025,)]


def test_breed_adoption_rate_requires_100_dogs_and_breaks_ties_by_name(spark):
    breeds = [*"abcdefghijklmnop", "Unknown"] * 100 + ["A"] * 99
    report_df = reports.dog_breed_adoption_rate(
        make_stay_fact(spark, [{"primary_breed": breed} for breed in breeds])
    )
    assert [row.primary_breed for row in report_df.collect()] == list("abcdefghijklmno")


def test_breed_chart_includes_only_dogs_from_overall_top_20(spark):
    cats = [{"animal_type": "Cat", "primary_breed": f"cat {n}"} for n in range(8)] * 2
    volumes_df = reports.top_breeds_by_volume(
        make_stay_fact(spark, cats + [{"primary_breed": f"dog {n}"} for n in range(20)])
    )
    assert dashboard.top_dog_breeds(volumes_df).count() == 12


def test_los_matrix_keeps_both_species_columns_when_there_are_no_dogs(spark):
    report_df = reports.los_by_intake_type(
        make_stay_fact(spark, [{"animal_type": "Cat", "length_of_stay_days": 4}] * 50)
    )
    assert rows(dashboard.los_matrix(report_df)) == [(1, "Found Stray", 4.0, 0.0)]


def test_findings_omit_sections_for_missing_reports(spark):
    rates_df = reports.live_outcome_rate_by_year(
        make_stay_fact(spark, [{"outcome_year": year} for year in range(2016, 2024)])
    )
    findings_df = findings.key_findings(spark, {"live_outcome_rate_by_year": rates_df})
    assert rows(findings_df) == [
        ("recent_live_rate", n, "Dog", str(2017 + n), 100.0, 20) for n in range(1, 7)
    ]


def test_min_lift_threshold_is_inclusive(spark):
    fact = make_stay_fact(
        spark,
        [{"has_name": 1}, {"has_name": 0}, {"has_name": 0, "outcome_category": "Died"}],
    )
    rules_df = outcomes.trait_outcome_rules(fact, max_traits=1)
    assert rows(rules_df, "has_name", "outcome_category", "lift") == [
        (0, "Died", 1.5),
        (1, "Adoption", 1.5),
    ]


@pytest.fixture(scope="module")
def expected_lines(data_dir):
    return sorted(run_sql(data_dir, build_definition_sql("exported_lines"))[1])
