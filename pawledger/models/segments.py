"""K-means segmentation of stays by age, length of stay, presence of a name and live outcome."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize

FEATURE_EXPRESSIONS = {
    "age": "log1p(age_days_intake)",
    "stay": "log1p(length_of_stay_days)",
    "named": "double(has_name)",
    "alive": "double(is_live_outcome)",
}

POINTS_PER_TASK = 200_000

# Retry a fit that has an empty cluster or leaves more than this fraction of the variance unexplained.
MAX_INERTIA_RATIO = 0.35
MAX_FITS = 5


def segment_stays(fact: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Assign a ``segment`` to every stay with a known age, numbered by ascending centroid age."""
    known_age_df = fact.filter("age_days_intake >= 0")
    stays_df = materialize(
        with_columns(known_age_df, **FEATURE_EXPRESSIONS).select(
            "animal_id", *FEATURE_EXPRESSIONS
        )
    )
    points_df = materialize(
        aggregate_by(stays_df, list(FEATURE_EXPRESSIONS), weight="count(*)")
    )
    stats = points_df.selectExpr(
        "count(*) AS points",
        "sum(weight) AS stays",
        *(
            f"array(sum(weight * {name}) / sum(weight), sum(weight * {name} * {name}) / sum(weight), max({name}) - min({name})) AS {name}"
            for name in FEATURE_EXPRESSIONS
        ),
    ).first()
    if stats.points < 2:
        return stays_df.selectExpr("animal_id", "1 AS segment")

    scaled_exprs = {}
    for name in FEATURE_EXPRESSIONS:
        mean, mean_square, value_range = stats[name]
        if value_range:
            scaled_exprs[name] = (
                f"({name} - {mean}D) / {math.sqrt(max(mean_square - mean**2, 0)) or value_range}D"
            )

    # K-means initialization samples each partition, so partitioning must depend only on the data.
    num_partitions = math.ceil(stats.points / POINTS_PER_TASK)
    partitioned_df = points_df.repartition(
        num_partitions, *FEATURE_EXPRESSIONS
    ).sortWithinPartitions(*FEATURE_EXPRESSIONS)
    features_df = partitioned_df.selectExpr(
        f"array({', '.join(scaled_exprs.values())}) AS features", "weight"
    )
    if stats.points <= num_segments:
        centroids = [row.features for row in features_df.collect()]
    else:
        centroids = _fit_best_centroids(
            features_df,
            num_segments,
            seed,
            total_scatter=stats.stays * len(scaled_exprs),
        )
    return with_columns(stays_df, **scaled_exprs).selectExpr(
        "animal_id",
        f"{_nearest_centroid_expr(list(scaled_exprs), sorted(centroids))} AS segment",
    )


def _fit_best_centroids(
    features_df: DataFrame, num_segments: int, seed: int, total_scatter: float
) -> list[list[float]]:
    vectors_df = features_df.withColumn("features", array_to_vector("features"))
    estimator = KMeans(
        k=num_segments, weightCol="weight", initSteps=3, tol=0.005, maxIter=60
    )
    fits = []
    for attempt in range(MAX_FITS):
        model = estimator.setSeed(seed + attempt).fit(vectors_df)
        empty_cluster_count = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        inertia_ratio = model.summary.trainingCost / total_scatter
        fits.append(
            (
                empty_cluster_count,
                inertia_ratio,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if not empty_cluster_count and inertia_ratio <= MAX_INERTIA_RATIO:
            break
    return min(fits)[-1]


def _nearest_centroid_expr(
    feature_columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    def squared_distance_expr(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({name} - {value}D) * ({name} - {value}D)"
            for name, value in zip(feature_columns, centroid)
        )

    candidates = (
        f"struct({squared_distance_expr(centroid)} AS distance, {segment} AS segment)"
        for segment, centroid in enumerate(centroids, start=1)
    )
    return f"least({', '.join(candidates)}).segment"
