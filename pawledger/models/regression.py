"""Regression models for adoption, length of stay and live outcome, using features known at intake."""

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pawledger.operators.relational import (
    create_local_df,
    aggregate_by,
    with_global_aggregates,
)
from pawledger.plans.reports import IS_ADOPTED
from pawledger.storage.scratch import materialize

FIRST_SCORED_YEAR = 2024

FACTORS = ("animal_type", "age_group", "intake_type", "intake_condition", "has_name")

# A term is a feature column, or several joined by colons to denote an interaction.
ADOPTION_TERMS = (
    *FACTORS,
    "primary_breed",
    "animal_type:age_group",
    "animal_type:intake_type",
)
STAY_TERMS = (
    *FACTORS,
    "animal_type:age_group",
    "animal_type:intake_type",
    "intake_type:intake_condition",
    "intake_type:age_group",
)

# Number of feature hashing buckets, and therefore coefficients, in the prediction models.
HASHED_FEATURES = 2**16

# Ridge penalty of the prediction models, as a pseudo-count of animals supporting a zero effect.
SMOOTHING_PRIOR_WEIGHT = 10

# Log-odds are clipped so that predicted probabilities never reach 0 or 1.
MAX_LOG_ODDS = 12


def predict_adoption(
    fact: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict each recent stay's adoption probability with a logistic regression trained on earlier years."""
    train_df, test_df = _train_test_split(
        fact, ADOPTION_TERMS, f"{IS_ADOPTED} AS adopted", first_scored_year
    )
    cells_df = _materialize_training_cells(
        aggregate_by(
            train_df,
            [*_get_term_columns(ADOPTION_TERMS), "double(adopted) AS label"],
            weight="count(*)",
        )
    )
    animal_count, adopted_count = _get_weighted_totals(cells_df)
    if not 0 < adopted_count < animal_count:
        return test_df.selectExpr(
            "animal_id",
            "adopted",
            f"{(adopted_count + 1) / (animal_count + 2)}D AS probability",
        )

    estimator = LogisticRegression(
        weightCol="weight",
        regParam=SMOOTHING_PRIOR_WEIGHT / animal_count,
        standardization=False,
        tol=1e-4,
    )
    scored_df = _with_score(
        test_df,
        ADOPTION_TERMS,
        estimator.fit(_with_hashed_features(cells_df, ADOPTION_TERMS)),
    )
    probability_expr = (
        f"1 / (1 + exp(-least(greatest(score, {-MAX_LOG_ODDS}), {MAX_LOG_ODDS})))"
    )
    return scored_df.selectExpr(
        "animal_id", "adopted", f"{probability_expr} AS probability"
    )


def predict_length_of_stay(
    fact: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict each recent stay's typical length with a ridge regression of ln(1 + days) trained on earlier years."""
    train_df, test_df = _train_test_split(
        fact, STAY_TERMS, "length_of_stay_days", first_scored_year
    )
    # Cast to decimal so the average does not depend on summation order.
    mean_log_expr = "double(avg(cast(log1p(length_of_stay_days) AS decimal(12, 9))))"
    cells_df = _materialize_training_cells(
        aggregate_by(
            train_df,
            _get_term_columns(STAY_TERMS),
            label=mean_log_expr,
            weight="count(*)",
        )
    )
    animal_count, min_label, max_label = cells_df.selectExpr(
        "sum(weight)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        scored_df = test_df.selectExpr("*", f"{min_label or 0}D AS score")
    else:
        estimator = LinearRegression(
            weightCol="weight",
            regParam=SMOOTHING_PRIOR_WEIGHT / animal_count,
            standardization=False,
        )
        scored_df = _with_score(
            test_df,
            STAY_TERMS,
            estimator.setTol(1e-4).fit(_with_hashed_features(cells_df, STAY_TERMS)),
        )
    return scored_df.selectExpr(
        "animal_id",
        "length_of_stay_days",
        "expm1(greatest(score, 0)) AS predicted_days",
    )


def live_outcome_factors(fact: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Estimate the live outcome odds ratio for each level of ``FACTORS``, controlling for the other factors.

    Every level is one-hot encoded, with no reference level. The fit minimizes the mean log loss plus
    ``penalty`` times the squared coefficients. The intercept is not penalized; its row holds the base odds.
    """
    schema = (
        "factor string, factor_value string, animal_count bigint, odds_ratio double"
    )
    cells_df = _materialize_training_cells(
        aggregate_by(
            fact, [*FACTORS, "double(is_live_outcome) AS label"], weight="count(*)"
        )
    )
    animal_count, live_count = _get_weighted_totals(cells_df)
    if not 0 < live_count < animal_count:
        return create_local_df(fact.sparkSession, [], schema)

    levels = _collect_feature_levels(cells_df, FACTORS)
    estimator = LogisticRegression(
        weightCol="weight", regParam=2 * penalty, standardization=False
    )
    model = (
        estimator.setTol(1e-13)
        .setMaxIter(2000)
        .fit(_with_one_hot_features(cells_df, FACTORS, levels))
    )
    odds_ratio_rows = [
        (*level.token.split("=", 1), level.animals, math.exp(coefficient))
        for level, coefficient in zip(levels, model.coefficients.toArray())
    ]
    return create_local_df(
        fact.sparkSession,
        [
            ("intercept", None, animal_count, math.exp(model.intercept)),
            *odds_ratio_rows,
        ],
        schema,
    )


def _get_term_columns(terms: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(column for term in terms for column in term.split(":")))


def _train_test_split(
    fact: DataFrame, terms: Sequence[str], target_expr: str, split_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split stays into training and test sets by intake year, scanning the fact table once."""
    stays_df = materialize(
        fact.selectExpr(
            "animal_id", "intake_year", *_get_term_columns(terms), target_expr
        )
    )
    return stays_df.filter(f"intake_year < {split_year}"), stays_df.filter(
        f"intake_year >= {split_year}"
    )


def _materialize_training_cells(counts_df: DataFrame) -> DataFrame:
    """Materialize the aggregated training rows, sorted so their order is independent of the input order."""
    return materialize(counts_df.sortWithinPartitions(counts_df.columns))


def _get_weighted_totals(cells_df: DataFrame) -> Row:
    return cells_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()


def _token_expr(term: str) -> str:
    """Build a SQL expression that yields ``term=value``, or an empty string if any value is null."""
    value_expr = " || ':' || ".join(term.split(":"))
    return f"coalesce('{term}=' || {value_expr}, '')"


def _token_array_expr(terms: Sequence[str]) -> str:
    return f"array_remove(array({', '.join(map(_token_expr, terms))}), '')"


def _with_hashed_features(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``features``, a sparse vector of the hashed term values."""
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
    )
    return encoder.transform(
        df.selectExpr("*", f"{_token_array_expr(terms)} AS tokens")
    )


def _with_score(df: DataFrame, terms: Sequence[str], model: Model) -> DataFrame:
    """Add a linear model's ``score``.

    Only the coefficients are sent to executors, since a fitted model holds a reference to its session.
    """
    coefficients_df = create_local_df(
        df.sparkSession,
        [[model.coefficients.toArray().tolist()]],
        "coefficients array<double>",
    )
    features_df = with_global_aggregates(
        _with_hashed_features(df, terms),
        coefficients_df,
        coefficients="first(coefficients)",
    )
    contributions_expr = "zip_with(features.indices, features.values, (slot, count) -> count * coefficients[slot])"
    score_expr = f"aggregate({contributions_expr}, {model.intercept}D, (sum, effect) -> sum + effect) AS score"
    return features_df.withColumn("features", F.unwrap_udt("features")).selectExpr(
        *df.columns, score_expr
    )


def _collect_feature_levels(cells_df: DataFrame, terms: Sequence[str]) -> list[Row]:
    """Collect each distinct ``token`` with its ``animals`` count, one per model coefficient and output row."""
    tokens_df = cells_df.selectExpr(
        f"explode({_token_array_expr(terms)}) AS token", "weight"
    )
    return sorted(aggregate_by(tokens_df, ["token"], animals="sum(weight)").collect())


def _with_one_hot_features(
    df: DataFrame, terms: Sequence[str], levels: Sequence[Row]
) -> DataFrame:
    """Add ``features``, a sparse vector with a 0/1 indicator per level."""
    encoder = CountVectorizerModel.from_vocabulary(
        [level.token for level in levels], "tokens", "features"
    )
    return encoder.transform(
        df.selectExpr("*", f"{_token_array_expr(terms)} AS tokens")
    )
