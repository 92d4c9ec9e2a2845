"""Sea state regimes: k-means clustering on swell and wind-wave height and period."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from spindrift.functions.values import all_present
from spindrift.schemas import OBSERVATIONS
from spindrift.session import checkpoint

# Sea state feature columns, mapped to their names in the regime summary.
FEATURE_COLUMNS = {
    "swh": "swell_height_m",
    "swp": "swell_period_s",
    "wwh": "wind_wave_height_m",
    "wwp": "wind_wave_period_s",
}

Centroids = list[list[float]]


def assign_regimes(
    observations: DataFrame, count: int = 6, seed: int = 1, max_steps: int = 500
) -> DataFrame:
    """Return the observations that have all four features, each with a zero-based `regime`.

    Features are standardised so that heights and periods carry equal weight. Produces `count`
    regimes whenever there are at least that many distinct sea states. Raises `ArithmeticError`
    if the centroids do not converge within `max_steps` iterations.
    """
    complete_df = observations.filter(all_present(*FEATURE_COLUMNS))
    features_df = checkpoint(complete_df.select(*OBSERVATIONS.key, *FEATURE_COLUMNS))
    moments = features_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in moments):
        return features_df.withColumn("regime", lit(0))

    scaled_features = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    )
    point = array(*scaled_features).alias("point")
    # Collapse identical sea states into one weighted point before clustering.
    points_df = checkpoint(
        features_df.groupBy(*FEATURE_COLUMNS).count().select(point, "count")
    )
    centroids = _fill_missing_centroids(
        points_df, _fit_k_means(points_df, count, seed, max_steps), count
    )
    return features_df.select("*", point).select(
        *features_df.columns, _nearest_centroid(sorted(centroids)).alias("regime")
    )


def describe_regimes(assignments_df: DataFrame) -> DataFrame:
    """Return each regime's observation count and its centroid in metres and seconds."""
    centroid_columns = (
        avg(feature).alias(name) for feature, name in FEATURE_COLUMNS.items()
    )
    return assignments_df.groupBy("regime").agg(
        F.count("*").alias("observations"), *centroid_columns
    )


def _fit_k_means(
    points_df: DataFrame, count: int, seed: int, max_steps: int
) -> Centroids:
    # Spark's k-means fails if initialisation finds fewer than k points. Each init step finds at
    # least one more, and there is nothing to fit when there are at most k points.
    first_rows = points_df.take(count + 1)
    if len(first_rows) <= count:
        return [row.point for row in first_rows]
    estimator = KMeans(
        k=count,
        weightCol="count",
        seed=seed,
        initSteps=count - 1,
        maxIter=max_steps,
        tol=0.01,
    )
    model = estimator.fit(points_df.withColumn("features", array_to_vector("point")))
    if model.summary.numIter >= max_steps:
        raise ArithmeticError(f"The sea states did not settle in {max_steps} steps")
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance_to(centroid: list[float]) -> Column:
        return sum(
            F.pow(col("point")[axis] - value, 2) for axis, value in enumerate(centroid)
        )

    return array(*map(squared_distance_to, centroids))


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fill_missing_centroids(
    points_df: DataFrame, centroids: Centroids, count: int
) -> Centroids:
    """Reseed empty or missing clusters with the points farthest from their nearest centroid."""
    while True:
        used_indices = (
            points_df.select(_nearest_centroid(centroids)).distinct().collect()
        )
        centroids = [centroids[index] for (index,) in sorted(used_indices)]
        if len(centroids) >= count:
            return centroids
        distance = array_min(_squared_distances(centroids))
        max_distance, farthest_point = points_df.agg(
            F.max(struct(distance, "point"))
        ).first()[0]
        if not max_distance > 0:
            return centroids
        centroids.append(farthest_point)
