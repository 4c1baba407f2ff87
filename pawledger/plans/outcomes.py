"""Outcome and length-of-stay analyses beyond the standard reports.

Each analysis first pre-aggregates the fact table by the columns it needs, so that cubes, windows
and iterative steps run on grouped counts instead of one row per animal.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from pawledger.functions.numbers import percent
from pawledger.operators.columns import with_columns
from pawledger.operators.raking import rake
from pawledger.operators.relational import (
    join_null_safe,
    to_named_columns,
    aggregate_by,
    with_global_aggregates,
)
from pawledger.plans.reports import IS_ADOPTED, IS_KNOWN_BREED
from pawledger.storage.scratch import materialize

CUBE_DIMENSIONS = ("outcome_year", "animal_type", "age_group", "intake_type")
CASE_MIX_COLUMNS = ("animal_type", "age_group", "intake_type", "intake_condition")
RULE_FEATURES = (
    "animal_type",
    "intake_type",
    "intake_condition",
    "age_group",
    "has_name",
    "primary_breed",
)


def outcome_cube(fact: DataFrame) -> DataFrame:
    """Compute outcome measures for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID, a bitmask of the omitted dimensions that distinguishes
    subtotals from actual nulls.
    """
    counts = aggregate_by(
        fact,
        [*CUBE_DIMENSIONS, "primary_breed"],
        size="count(*)",
        adopted=f"count_if({IS_ADOPTED})",
        live="sum(is_live_outcome)",
        days="sum(length_of_stay_days)",
    )
    measures = {
        "animal_count": "sum(size)",
        "adoptions": "sum(adopted)",
        "live_outcomes": "sum(live)",
        "breed_count": "count(DISTINCT primary_breed)",
        "avg_los_days": "sum(days) / sum(size)",
    }
    cube = counts.cube(*CUBE_DIMENSIONS).agg(
        *to_named_columns(rolled_up="int(grouping_id())", **measures)
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *measures)


def stay_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank length-of-stay percentiles from a histogram per species and category."""
    partition_clause = "PARTITION BY animal_type, outcome_category"
    histogram = with_columns(
        aggregate_by(
            fact,
            ["animal_type", "outcome_category", "length_of_stay_days AS days"],
            size="count(*)",
        ),
        reached=f"sum(size) OVER ({partition_clause} ORDER BY days)",
        total=f"sum(size) OVER ({partition_clause})",
    )
    return aggregate_by(
        histogram,
        ["animal_type", "outcome_category"],
        animal_count="sum(size)",
        **{
            f"p{p}_days": f"min(days) FILTER (WHERE 100 * reached >= {p} * total)"
            for p in percentiles
        },
        max_days="max(days)",
    )


def sterilized_in_care(fact: DataFrame) -> DataFrame:
    """Compute the percentage of animals intact at intake that left spayed or neutered."""
    counts = aggregate_by(
        fact.filter("lower(neuter_status_intake) = 'intact'"),
        ["outcome_year", "animal_type", "outcome_category"],
        arrived_intact="count(*)",
        left_altered="count_if(lower(neuter_status_outcome) IN ('neutered', 'spayed'))",
    )
    return with_columns(counts, altered_pct=percent("left_altered", "arrived_intact"))


def breed_adoption_adjusted(fact: DataFrame, min_dogs: int = 100) -> DataFrame:
    """Compare observed and expected adoptions per dog breed, adjusting for age group and intake type."""
    strata_columns = ["age_group", "intake_type"]
    dogs = fact.filter("animal_type = 'Dog'")
    counts = materialize(
        aggregate_by(
            dogs,
            [*strata_columns, "primary_breed"],
            size="count(*)",
            adopted=f"count_if({IS_ADOPTED})",
        )
    )
    stratum_rates = aggregate_by(
        counts, strata_columns, chance="sum(adopted) / sum(size)"
    )
    breed_totals = aggregate_by(
        join_null_safe(
            counts.filter(IS_KNOWN_BREED), stratum_rates, strata_columns, "inner"
        ),
        ["primary_breed"],
        total="sum(size)",
        adoptions="sum(adopted)",
        expected_adoptions="sum(size * chance)",
    )
    return with_columns(
        breed_totals.filter(f"total >= {min_dogs}"),
        adoption_ratio="try_divide(adoptions, expected_adoptions)",
    )


def case_mix_live_rate(fact: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each year's live outcome rate, both raw and raked to the all-years ``CASE_MIX_COLUMNS`` marginals."""
    counts = aggregate_by(
        fact,
        ["outcome_year", *CASE_MIX_COLUMNS],
        size="count(*)",
        live="sum(is_live_outcome)",
    )
    return aggregate_by(
        rake(materialize(counts), "outcome_year", CASE_MIX_COLUMNS, iterations),
        ["outcome_year"],
        animal_count="sum(size)",
        raw_rate="sum(live) / sum(size)",
        adjusted_rate="sum(weight * (live / size)) / sum(weight)",
    )


def trait_outcome_rules(
    fact: DataFrame,
    max_traits: int = 3,
    min_support: float = 0.005,
    min_lift: float = 1.5,
) -> DataFrame:
    """Mine association rules from combinations of ``RULE_FEATURES`` to outcome categories.

    There are few enough feature subsets to count them all in one pass with grouping sets. Support
    and lift are compared in decimal arithmetic, so a rule exactly on a threshold is kept.
    """
    group_keys = [*RULE_FEATURES, "outcome_category"]
    counts = materialize(aggregate_by(fact, group_keys, size="count(*)"))

    # A breed below the minimum support cannot appear in any rule, so collapse the long tail to null.
    breed_support = with_global_aggregates(
        aggregate_by(counts, ["primary_breed"], support="sum(size)"),
        counts,
        animals="sum(size)",
    )
    counts_with_support = counts.join(
        breed_support.filter(f"support >= {min_support}BD * animals"),
        "primary_breed",
        "left",
    )
    collapsed_counts = aggregate_by(
        with_columns(
            counts_with_support, primary_breed="nvl2(support, primary_breed, NULL)"
        ),
        group_keys,
        size="sum(size)",
    )

    grouping_sets = [
        [*features, "outcome_category"]
        for length in range(1, max_traits + 1)
        for features in combinations(RULE_FEATURES, length)
    ]
    itemset_counts = collapsed_counts.groupingSets(grouping_sets, *group_keys).agg(
        *to_named_columns(left_out="bit_count(grouping_id())", hit_count="sum(size)")
    )
    null_count_expr = " + ".join(f"int({feature} IS NULL)" for feature in RULE_FEATURES)
    patterns = with_columns(
        itemset_counts.filter(f"{null_count_expr} = left_out"),
        pattern_count=f"sum(hit_count) OVER (PARTITION BY {', '.join(RULE_FEATURES)})",
    )

    category_counts = aggregate_by(
        counts, ["outcome_category"], category_count="sum(size)"
    )
    rules = patterns.join(
        with_global_aggregates(category_counts, counts, animals="sum(size)"),
        "outcome_category",
    )
    hit_count_expr, pattern_count_expr = (
        f"cast({column} AS decimal(15))" for column in ("hit_count", "pattern_count")
    )
    return rules.filter(
        f"hit_count >= {min_support}BD * animals AND {hit_count_expr} * animals >= {min_lift}BD * {pattern_count_expr} * category_count"
    ).selectExpr(
        *RULE_FEATURES,
        "outcome_category",
        "pattern_count",
        "hit_count",
        "hit_count / pattern_count AS confidence",
        "hit_count / pattern_count / (category_count / animals) AS lift",
    )
