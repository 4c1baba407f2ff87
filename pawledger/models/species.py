"""Impute missing species from the breed with a decision list (Yarowsky, 1994).

Each feature, such as a breed or its last word, predicts the species it most often occurs with, and
an intake takes the prediction of its most reliable feature. A misspelled breed can therefore still
match on its other word. The feature count grows with the number of misspellings, so the rules are
stored in a table instead of an in-memory model.
"""

from pyspark.sql import DataFrame

from pawledger.models.regression import FIRST_SCORED_YEAR
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import (
    join_null_safe,
    aggregate_by,
    with_global_aggregates,
)
from pawledger.storage.scratch import materialize

PREDICTOR_COLUMNS = ["primary_breed", "intake_type"]

_NORMALIZED_BREED_EXPR = "trim(regexp_replace(lower(primary_breed), ' mix$', ''))"
_FEATURE_KEYS_EXPR = """array_compact(array(
    'breed and intake: ' || words || ', ' || intake_type,
    'breed: ' || words,
    'first word: ' || substring_index(words, ' ', 1),
    'last word: ' || substring_index(words, ' ', -1),
    'intake: ' || intake_type))"""
_MAJORITY_VOTE_EXPR = "min(struct(-votes, species)).species"


def impute_species(
    intakes_df: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return ``predicted_type`` for cleaned intakes with no species, and for all recent intakes as a holdout set."""
    intakes_df = with_columns(
        intakes_df, species=f"IF(intake_year < {first_scored_year}, animal_type, NULL)"
    )
    cells_df = materialize(
        aggregate_by(intakes_df, [*PREDICTOR_COLUMNS, "species"], size="count(*)")
    )
    labeled_df = cells_df.filter("species IS NOT NULL")
    unlabeled_df = cells_df.filter("species IS NULL")

    votes_df = aggregate_by(
        _explode_feature_keys(labeled_df), ["clue", "species"], votes="sum(size)"
    )
    # Smooth with a pseudo-count of two errors so a feature seen once cannot outrank one that is nearly always right.
    rules_df = materialize(
        aggregate_by(
            votes_df,
            ["clue"],
            guess=_MAJORITY_VOTE_EXPR,
            reliability="max(votes) / (sum(votes) + 2)",
        )
    )
    candidates_df = _explode_feature_keys(unlabeled_df).join(rules_df, "clue", "left")
    predictions_df = aggregate_by(
        candidates_df, PREDICTOR_COLUMNS, guess="max(struct(reliability, guess)).guess"
    )

    imputed_df = join_null_safe(
        intakes_df.filter("species IS NULL"),
        materialize(predictions_df),
        PREDICTOR_COLUMNS,
        "left",
    )
    return with_global_aggregates(
        imputed_df,
        aggregate_by(labeled_df, ["species"], votes="sum(size)"),
        commonest=_MAJORITY_VOTE_EXPR,
    ).selectExpr(
        "source_seq", "animal_type", "coalesce(guess, commonest) AS predicted_type"
    )


def _explode_feature_keys(cells_df: DataFrame) -> DataFrame:
    return with_columns(cells_df, words=_NORMALIZED_BREED_EXPR).selectExpr(
        "*", f"explode({_FEATURE_KEYS_EXPR}) AS clue"
    )
