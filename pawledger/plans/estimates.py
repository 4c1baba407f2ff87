"""Approximate aggregations (sketches and samples) that trade bounded error for a much smaller shuffle."""

import math

from pyspark.sql import DataFrame

from pawledger.operators.numbering import with_hashed_row_number
from pawledger.operators.relational import to_named_columns, aggregate_by
from pawledger.plans.trends import with_place
from pawledger.storage.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Frequency sketches are first merged in groups of this many tasks, so no single task merges them all.
TASKS_PER_MERGE = 256

SAMPLE_COLUMNS = (
    "animal_id",
    "animal_type",
    "outcome_category",
    "intake_year",
    "has_name",
    "primary_breed",
    "length_of_stay_days",
)


def animal_sketches(intakes: DataFrame) -> DataFrame:
    """Return the intake count and a HyperLogLog sketch of animal IDs per year and species."""
    return aggregate_by(
        intakes.filter("animal_id IS NOT NULL AND animal_type IS NOT NULL"),
        ["intake_year", "animal_type"],
        intake_count="count(*)",
        animals=f"hll_sketch_agg(animal_id, {DISTINCT_SKETCH_BITS})",
    )


def estimate_distinct_animals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct animal counts per year and species, per species, and overall."""
    aggregates = to_named_columns(
        intake_count="sum(intake_count)",
        approx_animals="hll_sketch_estimate(hll_union_agg(animals))",
    )
    rollup_df = sketches.rollup("animal_type", "intake_year").agg(*aggregates)
    return rollup_df.select(
        "intake_year", "animal_type", "intake_count", "approx_animals"
    )


def estimate_stay_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile length of stay per species and breed."""
    quantiles_expr = f"percentile_approx(length_of_stay_days, array(0.5, 0.9, 0.99), {math.ceil(1 / rank_error)})"
    return aggregate_by(
        fact,
        ["animal_type", "primary_breed"],
        animal_count="count(*)",
        p50_days=f"{quantiles_expr}[0]",
        p90_days=f"{quantiles_expr}[1]",
        p99_days=f"{quantiles_expr}[2]",
    )


def estimate_frequent_places(intakes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every place with at least ``min_share`` of the intakes, and none with less than half that.

    Builds Misra-Gries sketches in a single pass and shuffles only the sketches. A sketch of m
    entries has an error of at most 3.5 / m of the total, here one eighth of ``min_share``. The
    filter threshold is three quarters of ``min_share``.
    """
    sketch_size = math.ceil(3.5 * 8 / min_share)
    threshold = 0.75 * min_share
    places = with_place(intakes).selectExpr(
        "place", f"spark_partition_id() DIV {TASKS_PER_MERGE} AS merge_group"
    )
    partial_sketches = aggregate_by(
        places,
        ["merge_group"],
        size="count(*)",
        sketch=f"approx_top_k_accumulate(place, {sketch_size})",
    )
    merged_sketch = aggregate_by(
        partial_sketches,
        ["true"],
        total_intakes="sum(size)",
        sketch=f"approx_top_k_combine(sketch, {sketch_size})",
    )
    top_places = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (place, approx_intakes)",
        "total_intakes",
    )
    return top_places.filter(f"approx_intakes >= {threshold}D * total_intakes")


def stratified_sample(fact: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in`` animals, rounded up, per species and outcome category.

    ``sample_weight`` is the number of animals each sampled row represents. The sample is
    deterministic: it depends only on the animal IDs and the seed.
    """
    sample_size_expr = f"((group_rows + {one_in - 1}) DIV {one_in})"
    animals = materialize(fact.select(*SAMPLE_COLUMNS))
    sample = with_hashed_row_number(
        animals,
        "animal_id",
        ["animal_type", "outcome_category"],
        seed,
        keep=sample_size_expr,
    )
    return sample.selectExpr(
        *SAMPLE_COLUMNS, f"group_rows / {sample_size_expr} AS sample_weight"
    )
