"""Connected components, computed by iteratively contracting bounded partitions of the edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from touchline.llm.arrays import mix64
from touchline.sources.scratch import materialize, materialize_with_count


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to the `leader` that represents its component.

    Each task finds the local components of about `edges_per_task` edges and picks the node with the
    lowest random priority as each one's leader. Every pass shrinks the graph by at least a constant
    factor. Edges are hash-partitioned on both endpoints to avoid skew from high-degree nodes.
    """
    edges_df, num_edges = materialize_with_count(edges_df.filter(col("a") != col("b")))
    mappings = []
    while num_edges:
        num_partitions = -(-num_edges // edges_per_task)
        mappings.append(
            materialize(_choose_leaders(edges_df, num_partitions, seed=len(mappings)))
        )
        if num_partitions == 1:
            break
        contracted_df = map_to_leaders(
            map_to_leaders(edges_df, "a", mappings[-1]), "b", mappings[-1]
        )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges_df, num_edges = materialize_with_count(
            contracted_df.filter("a != b").select(*endpoints).distinct()
        )

    leaders_df = mappings.pop() if mappings else edges_df.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        leaders_df = materialize(map_to_leaders(mapping_df, "leader", leaders_df))
    return leaders_df


def map_to_leaders(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined_df = df.join(leaders_df.toDF(node_col, "followed"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("followed", node_col)).select(
        df.columns
    )


def _choose_leaders(edges_df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def choose_local_leaders(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        hashes = mix64(mix64(endpoints) + seed).view(np.int64)
        priorities, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _label_local_components(*inverse.reshape(2, -1), len(priorities))
        return pa.table(
            {"node": nodes, "leader": nodes[roots], "lot": priorities[roots]}
        )

    grouped_edges = edges_df.withColumn(
        "part", pmod(xxhash64("a", "b"), lit(num_partitions))
    ).groupBy("part")
    candidates_df = grouped_edges.applyInArrow(
        choose_local_leaders, "node bigint, leader bigint, lot bigint"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "lot").alias("leader"))


def _label_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes with their component's lowest index, using union-find with path compression."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent
