"""Exact k-nearest-neighbour self-join for low-dimensional vectors."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    percentile_approx,
    size,
    struct,
    var_pop,
    when,
)

from touchline.operators.keyed import top_k_per_group
from touchline.sources.scratch import materialize, materialize_with_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CELL_POINTS = 2048

_LEAF_POINTS = 128
_QUERY_BATCH_SIZE = 16_384


def nearest_neighbours(
    points: DataFrame, k: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id`, `place`, `neighbour` and `distance`.

    `points` must have a string `id` and a finite `vector`. The space is partitioned into cells of
    at most `max_cell_points` points. Searching a point's own cell gives an upper bound on the
    distance to its true neighbours, and only cells within that radius are then searched. Distance
    ties are broken by the lower id.
    """
    # Duplicate vectors are queried once, and only their k + 1 lowest ids can be neighbours.
    num_candidates = k + 1
    eligible_points = materialize(
        top_k_per_group(points, ["vector"], ["id"], num_candidates, "copy")
    )
    partitioned, splits_by_level = _partition_into_cells(
        eligible_points, max_cell_points
    )

    def compute_search_radius(cell: pd.DataFrame) -> pd.DataFrame:
        query_vectors = cell["vector"][cell["copy"] == 1].to_numpy()
        radius = _search_nearest(
            np.stack(query_vectors), np.stack(cell["vector"]), num_candidates
        )[0][:, -1]
        return pd.DataFrame({"cell": "", "vector": query_vectors, "radius": radius})

    def search_cell(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cell.empty:
            return pd.DataFrame()
        cell = cell.sort_values("id")
        distance, index = _search_nearest(
            np.stack(queries["vector"]), np.stack(cell["vector"]), num_candidates
        )
        within_radius = np.isfinite(distance) & (
            distance <= queries["radius"].to_numpy()[:, None]
        )
        return pd.DataFrame(
            {
                "vector": queries["vector"].to_numpy()[within_radius.nonzero()[0]],
                "neighbour": cell["id"].to_numpy()[index[within_radius]],
                "distance": distance[within_radius],
            }
        )

    queries = partitioned.groupBy("cell").applyInPandas(
        compute_search_radius, "cell string, vector array<double>, radius double"
    )
    for splits in splits_by_level:
        queries = _route_to_child_cells(queries, splits)
    search_results = (
        queries.groupBy("cell")
        .cogroup(partitioned.groupBy("cell"))
        .applyInPandas(
            search_cell, "vector array<double>, neighbour string, distance double"
        )
    )
    candidates = points.join(search_results, "vector").where(
        col("id") != col("neighbour")
    )
    nearest = top_k_per_group(
        candidates.drop("vector"), ["id"], ["distance", "neighbour"], k, "place"
    )
    return nearest.select("id", "place", "neighbour", "distance")


def _partition_into_cells(
    points: DataFrame, max_cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their k-d tree `cell`, and a DataFrame of splits for each level.

    Oversized cells are split in two until none remain. A cell's id is its path from the root: `-`
    for the lower child and `+` for the upper.
    """
    partitioned = points.withColumn("cell", lit(""))
    splits_by_level = []
    dimension_row = points.select(size("vector")).first()
    while dimension_row:
        splits, num_splits = materialize_with_count(
            _compute_median_splits(partitioned, dimension_row[0], max_cell_points)
        )
        if not num_splits:
            break
        splits_by_level.append(splits)
        is_upper = (_offset_from_split() > 0) | (
            (_offset_from_split() == 0) & col("cut_is_top")
        )
        suffix = when(is_upper, "+").when(~is_upper, "-")
        reassigned = partitioned.join(splits, "cell", "left").withColumn(
            "cell", concat_ws("", "cell", suffix)
        )
        partitioned = materialize(reassigned.select(partitioned.columns))
    return partitioned, splits_by_level


def _compute_median_splits(
    partitioned: DataFrame, dimensions: int, max_cell_points: int
) -> DataFrame:
    """Return the highest-variance `axis` and its approximate median for each oversized cell."""

    def build_axis_split(axis: int) -> Column:
        value = col("vector")[axis]
        median = percentile_approx(value, 0.5, 100)
        split = struct(
            var_pop(value).alias("variance"),
            lit(axis).alias("axis"),
            median.alias("cut"),
            (median == F.max(value)).alias("cut_is_top"),
        )
        return when(F.min(value) < F.max(value), split)

    best_split = array_max(array(*map(build_axis_split, range(dimensions))))
    cells = partitioned.groupBy("cell").agg(
        when(count("*") > max_cell_points, best_split).alias("widest")
    )
    return cells.dropna().select(
        "cell", "widest.axis", "widest.cut", "widest.cut_is_top"
    )


def _offset_from_split() -> Column:
    return col("vector")[col("axis")] - col("cut")


def _route_to_child_cells(queries: DataFrame, splits: DataFrame) -> DataFrame:
    """Route each query on a split cell to the child cells within its search radius."""
    child_suffixes = array(
        when(isnull("cut"), ""),
        when(_offset_from_split() <= col("radius"), "-"),
        when(-_offset_from_split() <= col("radius"), "+"),
    )
    routed = queries.join(splits, "cell", "left").withColumn(
        "half", explode(array_compact(child_suffixes))
    )
    return routed.select(concat("cell", "half").alias("cell"), "vector", "radius")


def _search_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances (padded with infinity) and indexes of each query's `k` nearest points."""
    distance = np.full((len(queries), k), np.inf)
    index = np.zeros((len(queries), k), dtype=np.int64)

    def search_subtree(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if len(point_idx) <= _LEAF_POINTS:
            point_idx = np.sort(point_idx)
            leaf_distances = np.linalg.norm(
                queries[query_idx, None] - points[point_idx], axis=2
            )
            top_k = leaf_distances.argsort(axis=1, kind="stable")[:, :k]
            distances = np.hstack(
                [distance[query_idx], np.take_along_axis(leaf_distances, top_k, axis=1)]
            )
            indexes = np.hstack([index[query_idx], point_idx[top_k]])
            top_k = np.lexsort((indexes, distances))[:, :k]
            distance[query_idx] = np.take_along_axis(distances, top_k, axis=1)
            index[query_idx] = np.take_along_axis(indexes, top_k, axis=1)
            return
        axis = points[point_idx].var(axis=0).argmax()
        lower, upper = np.array_split(point_idx[points[point_idx, axis].argsort()], 2)
        offset = queries[query_idx, axis] - points[upper[0], axis]
        # Search each query's side of the split first; prune the other if it cannot improve the result.
        search_subtree(query_idx[offset < 0], lower)
        search_subtree(query_idx[-offset <= distance[query_idx, -1]], upper)
        search_subtree(
            query_idx[(offset >= 0) & (offset <= distance[query_idx, -1])], lower
        )

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        search_subtree(
            np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries))),
            np.arange(len(points)),
        )
    return distance, index
