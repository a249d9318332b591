"""Nearest neighbours, k-means clustering and PCA on standardised player and team profiles."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sqrt,
    stddev_pop,
    when,
)

from touchline.functions.numeric import is_finite
from touchline.functions.vectors import dot, squared_distance
from touchline.operators.frames import map_concurrently
from touchline.operators.neighbours import nearest_neighbours
from touchline.schema import PLAYER_STAT, TEAM_STAT, Table
from touchline.sources.scratch import materialize_with_metrics
from touchline.warehouse import Warehouse

PLAYER_FEATURES = (
    "shots_total",
    "chances_created",
    "passes_total",
    "tackles",
    "clearances",
    "dribbles",
)
TEAM_FEATURES = (
    "ball_possession",
    "shots_total",
    "chances_created",
    "corner_kicks",
    "fouls",
    "yellow_cards",
)

_KMEANS_STARTS = 3


def standardised_profiles(
    warehouse: Warehouse, table: Table, slugs: Sequence[str], min_values: int = 5
) -> DataFrame:
    """Return `id` and one column per slug with the z-score of the team's or player's mean.

    Only teams or players with at least `min_values` finite values for every metric are included.
    A metric with zero variance is 0 in every profile.
    """
    _, subject_col, _ = table.natural_key
    values = {
        f"measure_{index}": when(col("slug") == slug, col("value"))
        for index, slug in enumerate(slugs)
    }
    means, stats = materialize_with_metrics(
        warehouse.facts(table, slugs)
        .filter(is_finite("value"))
        .groupBy(col(subject_col).alias("id"))
        .agg(
            *[when(count(v) >= min_values, avg(v)).alias(n) for n, v in values.items()]
        )
        .dropna(),
        **{f"{name}_mean": avg(name) for name in values},
        **{name: when(F.min(name) < F.max(name), stddev_pop(name)) for name in values},
    )

    def standardise(name: str) -> Column:
        if not stats[name] or not np.isfinite(stats[name]):
            return lit(0.0).alias(name)
        return ((col(name) - stats[f"{name}_mean"]) / stats[name]).alias(name)

    return means.select("id", *map(standardise, values))


def _feature_columns(profiles: DataFrame) -> list[Column]:
    return [col(name) for name in profiles.columns[1:]]


def similar_players(
    warehouse: Warehouse, k: int = 5, slugs: Sequence[str] = PLAYER_FEATURES
) -> DataFrame:
    """Find each player's exact `k` nearest neighbours by profile distance."""
    profiles = standardised_profiles(warehouse, PLAYER_STAT, slugs)
    points = profiles.select("id", array(_feature_columns(profiles)).alias("vector"))
    neighbours = nearest_neighbours(points, k)
    return neighbours.toDF("player_id", "neighbour_no", "neighbour_id", "distance")


def player_roles(
    warehouse: Warehouse,
    k: int = 6,
    slugs: Sequence[str] = PLAYER_FEATURES,
    max_iter: int = 300,
) -> DataFrame:
    """Cluster players with k-means and return each player's `distance` to their cluster mean.

    Raises `ArithmeticError` if no run converges within `max_iter` iterations.
    """
    profiles = standardised_profiles(warehouse, PLAYER_STAT, slugs)
    features = _feature_columns(profiles)
    origin = [0.0] * len(features)

    def squared_distances(points: Sequence) -> Column:
        return array([squared_distance(features, point) for point in points])

    centroids = (
        [origin] if profiles.isEmpty() else _fit_centroids(profiles, k, max_iter)
    )
    squared_error = array_min("to_centres")
    while True:
        assigned = profiles.withColumn(
            "to_centres", squared_distances(centroids)
        ).withColumn(
            "cluster_id", (array_position("to_centres", squared_error) - 1).cast("int")
        )
        mean = array([avg(feature) for feature in features])
        has_distinct_points = F.min(array(features)) < F.max(array(features))
        farthest_point = when(
            has_distinct_points, max_by(array(features), squared_error)
        )
        clusters = sorted(
            assigned.groupBy("cluster_id").agg(mean, farthest_point).collect()
        )
        seed_points = [point for _, _, point in clusters if point]
        if len(clusters) == k or not seed_points:
            break
        # Duplicate profiles can leave a cluster empty; reseed it with another's farthest point.
        centroids = [centroid for _, centroid, _ in clusters] + seed_points[:1]

    means = {cluster_id: centroid for cluster_id, centroid, _ in clusters}
    distance = sqrt(
        squared_distances([means.get(n, origin) for n in range(k)])[col("cluster_id")]
    )
    return assigned.select(
        col("id").alias("player_id"), "cluster_id", distance.alias("distance")
    )


def _fit_centroids(profiles: DataFrame, k: int, max_iter: int) -> list:
    """Run k-means with several seeds and return the centroids of the lowest-cost converged run."""
    points = profiles.select(
        array_to_vector(array(_feature_columns(profiles))).alias("features")
    )
    models = map_concurrently(
        profiles.sparkSession,
        lambda seed: KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.01).fit(points),
        range(_KMEANS_STARTS),
    )
    converged = [model for model in models.values() if model.summary.numIter < max_iter]
    if not converged:
        raise ArithmeticError(f"The clusters did not settle in {max_iter} steps.")
    return min(converged, key=lambda model: model.summary.trainingCost).clusterCenters()


def style_components(
    warehouse: Warehouse, num_components: int = 2, slugs: Sequence[str] = TEAM_FEATURES
) -> DataFrame:
    """Project team profiles onto their leading principal components.

    Each component is oriented so that its largest-magnitude loading is positive.
    """
    profiles = standardised_profiles(warehouse, TEAM_STAT, slugs)
    features = _feature_columns(profiles)
    products = [coalesce(avg(a * b), lit(0.0)) for a in features for b in features]
    covariance = np.reshape(
        profiles.agg(array(products)).first()[0], (len(features), -1)
    )
    components = np.linalg.eigh(covariance).eigenvectors.T[::-1][:num_components]
    oriented = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components]
    return profiles.select(
        col("id").alias("team_id"),
        *[
            dot(features, axis).alias(f"axis_{index}")
            for index, axis in enumerate(oriented, 1)
        ],
    )
