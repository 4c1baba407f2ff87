"""Evaluate the models on held-out years and check exact fits against NumPy reference implementations."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from pawledger.models import forecast, regression, segments, species
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import create_local_df
from pawledger.plans import warehouse
from pawledger.plans.outcomes import CASE_MIX_COLUMNS
from pawledger.queries import analyses, inputs, models
from pawledger.queries.definitions import build_definition_sql
from tests.support import assert_same_rows, make_stay_fact, rows, run_sql


@cache
def exact(folder, name):
    columns, records = run_sql(folder, build_definition_sql(name))
    return pd.DataFrame(records, columns=[column for column, _ in columns])


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_adoption_model_beats_base_rate_baseline(spark, data_dir):
    fact = exact(data_dir, "fact_animal")
    scored = models.predict_adoption(spark, data_dir).toPandas()
    assert len(scored) == (fact.intake_year >= 2024).sum()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    base_rate = (fact[fact.intake_year < 2024].outcome_category == "Adoption").mean()
    assert log_loss(scored.adopted, scored.probability) <= 0.9 * log_loss(
        scored.adopted, base_rate
    )


def test_length_of_stay_model_beats_median_baseline(spark, data_dir):
    fact = exact(data_dir, "fact_animal")
    scored = models.predict_length_of_stay(spark, data_dir).toPandas()
    assert len(scored) == (fact.intake_year >= 2024).sum()

    def mean_abs_log_error(days):
        return np.mean(np.abs(np.log1p(days) - np.log1p(scored.length_of_stay_days)))

    assert (scored.predicted_days >= 0).all()
    assert mean_abs_log_error(scored.predicted_days) <= 0.9 * mean_abs_log_error(
        fact[fact.intake_year < 2024].length_of_stay_days.median()
    )


@pytest.mark.parametrize(
    "predict", [regression.predict_adoption, regression.predict_length_of_stay]
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, small_dir, predict
):
    fact = inputs.fact(spark, small_dir)
    altered_fact = with_columns(
        fact.repartition(3),
        outcome_category="IF(intake_year >= 2024, 'Died', outcome_category)",
        length_of_stay_days="IF(intake_year >= 2024, 999, length_of_stay_days)",
    )
    expected, actual = (
        {row[0]: row[-1] for row in predict(df).collect()}
        for df in (fact, altered_fact)
    )
    assert expected == actual


def test_rare_breed_affects_prediction_despite_high_cardinality(spark):
    common_rows = [
        {"primary_breed": f"B{n}", "outcome_category": outcome}
        for n in range(500)
        for outcome in ("Adoption", "Died")
    ]
    holdout_rows = [
        {"primary_breed": breed, "intake_year": 2024, "animal_id": breed}
        for breed in ("Rare", "Unseen")
    ]
    fact = make_stay_fact(
        spark, [*common_rows, {"primary_breed": "Rare"}, *holdout_rows]
    )
    probabilities = dict(
        rows(regression.predict_adoption(fact), "animal_id", "probability")
    )
    assert probabilities["Rare"] > probabilities["Unseen"] + 0.005


UNSEEN_FEATURE_VALUES = {
    "intake_year": 2024,
    "animal_id": None,
    "animal_type": None,
    "intake_type": "It's ${new}",
}


@pytest.mark.parametrize(
    ("earlier", "chance", "days"),
    [([], 0.5, 0), ([{"length_of_stay_days": 4}] * 2, 0.75, 4)],
)
def test_predictions_with_empty_or_constant_training_data(spark, earlier, chance, days):
    fact = make_stay_fact(spark, [*earlier, UNSEEN_FEATURE_VALUES])
    assert rows(regression.predict_adoption(fact)) == [(None, True, chance)]
    assert regression.predict_length_of_stay(
        fact
    ).first().predicted_days == pytest.approx(days)


def test_predictions_with_two_training_rows_of_opposite_labels(spark):
    fact = make_stay_fact(
        spark,
        [
            {},
            {
                "animal_type": "Bat",
                "outcome_category": "Died",
                "length_of_stay_days": 9,
            },
            UNSEEN_FEATURE_VALUES,
        ],
    )
    assert 0 < regression.predict_adoption(fact).first().probability < 1
    assert 1 < regression.predict_length_of_stay(fact).first().predicted_days < 9


def test_live_outcome_factors_match_row_level_newton_fit(spark, folder):
    fact = exact(folder, "fact_animal")
    features = {("intercept", None): np.ones(len(fact))}
    for factor in regression.FACTORS:
        features |= {
            (factor, str(value)): (fact[factor] == value) * 1.0
            for value in fact[factor].dropna().unique()
        }
    x = np.column_stack(list(features.values()))
    ridge = np.diag([0] + [0.001] * (len(features) - 1)) * len(fact)
    beta = np.zeros(len(features))
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + ridge,
            x.T @ (p - fact.is_live_outcome) + ridge @ beta,
        )

    expected = {
        (*key, indicator.sum()): odds
        for (key, indicator), odds in zip(features.items(), np.exp(beta))
    }
    actual = {
        row[:3]: row[3] for row in rows(models.live_outcome_factors(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=1e-6)


def test_live_outcome_factors_are_empty_for_single_class(spark):
    assert regression.live_outcome_factors(make_stay_fact(spark, [{}] * 3)).isEmpty()


def test_case_mix_rate_matches_row_level_raking(spark, folder):
    fact = exact(folder, "fact_animal").fillna(dict.fromkeys(CASE_MIX_COLUMNS, ""))
    expected = []
    for year, animals in fact.groupby("outcome_year"):
        weight = pd.Series(1.0, animals.index)
        for column in CASE_MIX_COLUMNS * 20:
            target = animals[column].map(fact[column].value_counts(normalize=True))
            weight *= target / weight.groupby(animals[column]).transform("sum")
        is_live = animals.is_live_outcome
        expected.append(
            (year, len(animals), is_live.mean(), np.average(is_live, weights=weight))
        )
    assert_same_rows(analyses.case_mix_live_rate(spark, folder).collect(), expected)


def test_forecast_error_for_common_species_is_within_twelve_percent(spark, large_dir):
    result = models.forecast_monthly_intake(spark, large_dir).toPandas()
    assert set(result.groupby("animal_type").size()) == {12}
    for animal_type in ("Dog", "Cat"):
        monthly = result[result.animal_type == animal_type]
        assert (
            monthly.forecast_count - monthly.actual_count
        ).abs().sum() <= 0.12 * monthly.actual_count.sum()


def test_forecast_does_not_leak_holdout_data(spark):
    def run_forecast(*holdout_counts):
        counts = [(2024, 3, "Bat", 12), (2019, 1, "Vole", 5), *holdout_counts]
        return forecast.forecast_monthly_intake(
            create_local_df(spark, counts, warehouse.SCHEMAS[warehouse.MONTHLY_INTAKE])
        )

    with_holdout_df = run_forecast(
        (2025, 7, "Bat", 99), (2025, 1, "Newt", 1), (2026, 1, "Bat", 1)
    )
    assert rows(with_holdout_df.drop("actual_count")) == rows(
        run_forecast().drop("actual_count")
    )
    assert rows(
        with_holdout_df.where("actual_count > 0").selectExpr(
            "month(month_start)", "forecast_count"
        )
    ) == [(7, 0.5)]


def test_species_imputation_beats_majority_class_baseline(spark, data_dir):
    intakes = exact(data_dir, "clean_intakes")
    result = models.impute_species(spark, data_dir).toPandas()
    to_score = intakes[intakes.animal_type.isna() | (intakes.intake_year >= 2024)]
    assert sorted(result.source_seq) == sorted(to_score.source_seq)
    assert result.predicted_type.notna().all()
    labeled = result.dropna()
    assert (labeled.predicted_type != labeled.animal_type).sum() <= (
        labeled.animal_type != "Dog"
    ).sum() / 5


def test_imputes_species_for_misspelled_and_unseen_breeds(spark):
    train_rows = [(0, 2020, "Dog", "Fen Hound", None)] * 3 + [
        (0, 2020, "Rabbit", "Moor Lop", None)
    ]
    test_rows = [
        (1, 2020, None, "Mor lop mix", None),
        (2, 2025, "Newt", "Crested", "Wild Rescue"),
    ]
    schema = "source_seq bigint, intake_year int, animal_type string, primary_breed string, intake_type string"
    imputed_df = species.impute_species(
        create_local_df(spark, train_rows + test_rows, schema)
    )
    assert rows(imputed_df) == [(1, None, "Rabbit"), (2, "Newt", "Dog")]
    assert (
        rows(
            species.impute_species(create_local_df(spark, test_rows, schema)),
            "predicted_type",
        )
        == [(None,)] * 2
    )


def test_segments_are_compact_and_deterministic(spark, data_dir):
    segment_by_id = dict(rows(models.segment_stays(spark, data_dir)))
    fact = exact(data_dir, "fact_animal").query("age_days_intake >= 0")
    assert len(segment_by_id) == len(fact)
    points = np.column_stack(
        [
            np.log1p(fact.age_days_intake),
            np.log1p(fact.length_of_stay_days),
            fact.has_name,
            fact.is_live_outcome,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([segment_by_id[animal_id] - 1 for animal_id in fact.animal_id])
    assert set(labels) == set(range(6))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (
        dict(rows(segments.segment_stays(inputs.fact(spark, data_dir).repartition(5))))
        == segment_by_id
    )


@pytest.mark.parametrize("distinct", [0, 1, 2, 6, 7])
def test_segment_count_equals_distinct_stay_count_up_to_six(spark, distinct):
    stays = [
        {"length_of_stay_days": days}
        for days in [0, 700, 701, 702, 703, 704, 705][:distinct]
    ] * 3
    segments_df = segments.segment_stays(
        make_stay_fact(
            spark, [*stays, {"age_days_intake": -1.0}, {"age_days_intake": None}]
        )
    )
    assert len(rows(segments_df)) == len(stays)
    assert {segment for (segment,) in rows(segments_df, "segment")} == set(
        range(1, min(distinct, 6) + 1)
    )
