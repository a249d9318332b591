"""Nearest neighbours by inner product, through a permutation index (Amato and Savino, 2008).

Close vectors see a set of pivots in a like order. A vector is therefore filed under its nearest
pivots, with the place that each has in its order. A query reads only the files of its own nearest
pivots, ranks what it finds by footrule distance, and scores the best of those exactly.

The index is cut into blocks by a hash of the id, so copies of one vector are spread like any other
rows. A task searches one block for one batch of queries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from touchline.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes
from touchline.operators.frames import create_local_df
from touchline.sources.scratch import materialize_with_metrics

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """`pivots` vectors are sampled, and each row is filed under the `prefix` nearest of them.

    In every task, `trial_queries` are also answered by brute force. They show how deep into the
    footrule ranking one has to look to find the share `recall` of the true neighbours.

    A batch of queries is as large as a block, or as small as `batch_queries` where it takes that
    to get `wanted_tasks` tasks.
    """

    pivots: int = 1024
    prefix: int = 64
    recall: float = 0.97
    trial_queries: int = 32
    least_depth_per_neighbour: int = 10
    block_rows: int = 16_384
    batch_queries: int = 1024
    wanted_tasks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.prefix <= self.pivots <= 1 << 16:
            raise ValueError(
                "The prefix lies between 1 and the pivots, of which 65,536 fit."
            )

    def grid(self, rows: int, queries: int) -> tuple[int, int]:
        """The numbers of blocks and batches. Each batch costs one more shuffle of the index."""
        blocks = max(-(-rows // self.block_rows), 1)
        fewest = -(-queries // self.block_rows)
        most = -(-queries // self.batch_queries)
        return blocks, max(min(-(-self.wanted_tasks // blocks), most), fewest, 1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Each query row's `k` nearest other rows: `query_id`, `rank`, `vec_id` and exact `score`.

    Ties go to the smaller id, and with fewer than `k` other rows all are returned. A row takes no
    part if its `vec_id` is null, or if its `embedding` is null, zero, of another length than most,
    or holds a null or non-finite number. Of rows that share an id, the smallest vector counts.
    Other columns are ignored, and no rows give no rows.
    """
    usable = _filter_valid_vectors(vectors, is_query)
    by_length = usable.groupBy(size("vector").alias("length")).agg(
        F.count("*").alias("rows"),
        approx_count_distinct(xxhash64("vector")).alias("different"),
    )
    commonest = by_length.orderBy(desc("rows"), "length").first()
    found = create_local_df(vectors.sparkSession, [], _RESULT_SCHEMA)
    if commonest:
        rows = usable.filter(size("vector") == commonest.length)
        pivots = _sample_pivots(rows, commonest.different, settings)
        once = F.min("vector").alias("vector"), F.max("asks").alias("asks")
        found = _search_blocks(rows.groupBy("vec_id").agg(*once), pivots, k, settings)
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = found.withColumn("rank", row_number().over(nearest_first))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
        coalesce(is_query, lit(False)).alias("asks"),
    )
    finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return rows.filter(
        col("vec_id").isNotNull() & finite & exists("vector", lambda x: x != 0)
    )


def _sample_pivots(
    rows: DataFrame, different: int, settings: IndexSettings
) -> np.ndarray:
    """Directions of different vectors. Hashes thin these out first, so few reach the final sort."""
    lot = xxhash64(lit(settings.seed), "vector")
    one_in = different // (3 * settings.pivots) + 1
    drawn = rows.filter(lot % one_in == 0).select("vector").distinct().orderBy(lot)
    return _normalise_vectors(
        np.array([row.vector for row in drawn.take(settings.pivots)])
    )


def _search_blocks(
    rows: DataFrame, pivots: np.ndarray, k: int, settings: IndexSettings
) -> DataFrame:
    """The best `k` of every block for every query."""
    prefix = min(settings.prefix, len(pivots))

    @arrow_udf("binary")
    def permutation(vectors: pa.Array) -> pa.Array:
        orders = find_nearest_pivots(_to_matrix(vectors), pivots, prefix)
        return to_binary_array(orders.ravel(), np.arange(len(orders) + 1) * prefix)

    index, measured = materialize_with_metrics(
        rows.withColumn("order", permutation("vector")), queries=count_if("asks")
    )
    blocks, batches = settings.grid(measured["count"], measured["queries"])

    def one_of(count: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(count)).cast("int")

    def each_of(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    filed = index.withColumns({"block": one_of(blocks), "asks": lit(False)})
    queries = index.filter("asks").withColumn("batch", one_of(batches))
    met = filed.withColumn("batch", each_of(batches)).unionByName(
        queries.withColumn("block", each_of(blocks))
    )
    task = (col("block") * batches + col("batch")).alias("task")
    tasks = met.select(task, "vec_id", "vector", "order", "asks")
    dealt = tasks.repartitionById(blocks * batches, "task").groupBy("task")
    return dealt.applyInArrow(
        lambda table: _search_block(table, k, len(pivots), settings), _RESULT_SCHEMA
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """For each vector, the numbers of the `prefix` pivots at the smallest angles, nearest first."""
    orders = []
    for some in np.array_split(vectors, len(vectors) // 1024 + 1):
        distances = -_normalise_vectors(some) @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        by_distance = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        orders.append(
            np.take_along_axis(nearest, by_distance, axis=1).astype(np.uint16)
        )
    return np.concatenate(orders)


class PivotInvertedIndex:
    """For each pivot, the rows that have it in their prefix and its place there."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self._rows, self._prefix = orders.shape
        entries = np.argsort(orders.ravel(), kind="stable")
        cuts = lengths_to_bounds(np.bincount(orders.ravel(), minlength=pivots))[1:-1]
        self._members = np.split(entries // self._prefix, cuts)
        self._leads = np.split(
            (self._prefix - entries % self._prefix).astype(float), cuts
        )

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Each row's summed differences in place from `order`; an absent pivot is next in line.

        Two prefixes without a common pivot are furthest apart, and each common one saves twice its
        smaller lead over the absent ones.
        """
        members = np.concatenate([self._members[pivot] for pivot in order])
        leads = [
            np.minimum(self._leads[pivot], self._prefix - at)
            for at, pivot in enumerate(order)
        ]
        saved = np.bincount(members, np.concatenate(leads), self._rows).astype(np.int64)
        return self._prefix * (self._prefix + 1) - 2 * saved


def _search_block(
    table: pa.Table, k: int, pivots: int, settings: IndexSettings
) -> pa.Table:
    table = table.sort_by([("asks", "ascending"), ("vec_id", "ascending")])
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["vector"])
    orders = flatten_bytes(table["order"])[0].view(np.uint16).reshape(len(table), -1)
    filed = len(table) - np.count_nonzero(table["asks"].to_numpy())
    queries = range(filed, len(table)) if filed else range(0)
    files = PivotInvertedIndex(orders[:filed], pivots)

    def ranking_keys(query: int) -> np.ndarray:
        return files.footrule(orders[query]) * filed + np.arange(filed)

    def best_of(rows: np.ndarray, query: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[ids[rows] != ids[query]]
        scores = (vectors[rows] * vectors[query]).sum(axis=1)
        best = np.lexsort((rows, -scores))[:k]
        return rows[best], scores[best]

    depths_needed = [0]
    for query in queries[:: max(-(-len(queries) // settings.trial_queries), 1)]:
        keys = ranking_keys(query)
        true_neighbours, _ = best_of(np.arange(filed), query)
        depths_needed.extend(np.searchsorted(np.sort(keys), keys[true_neighbours]) + 1)
    enough = np.quantile(depths_needed, settings.recall, method="higher")
    depth = min(max(enough, settings.least_depth_per_neighbour * k + 1), filed)

    askers, rows, scores = [], [], []
    for query in queries:
        best, products = best_of(
            np.argpartition(ranking_keys(query), depth - 1)[:depth], query
        )
        askers += [query] * len(best)
        rows += best.tolist()
        scores += products.tolist()
    return pa.table(
        {"query_id": ids[askers], "vec_id": ids[rows], "score": np.array(scores, float)}
    )
