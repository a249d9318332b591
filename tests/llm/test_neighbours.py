from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import stored, with_conflicting_columns
from touchline.llm.neighbours import (
    IndexSettings,
    PivotInvertedIndex,
    nearest_neighbours,
)
from touchline.llm.queries import embedding_neighbours
from touchline.operators.frames import create_local_df

SCHEMA = "vec_id bigint, embedding array<double>"
QUERY_FILTER = "vec_id % 20 = 0"


def recall(neighbours_df, vectors: np.ndarray) -> float:
    """Validate ranks and scores, then return recall@20 against an exact search."""
    neighbours_by_query, hits = defaultdict(list), []
    for row in sorted(neighbours_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == scores[row.vec_id] and row.vec_id != query_id
            for row in neighbours
        )
        hits += [row.vec_id in expected_ids for row in neighbours]
    return np.mean(hits)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, data_root, scale):
    vectors = np.array(
        [row["embedding"] for row in stored(f"{data_root}/{scale}", "embeddings")]
    )
    assert recall(embedding_neighbours(spark, f"{data_root}/{scale}"), vectors) >= 0.9


def test_recall_across_blocks_with_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 16)) * rng.lognormal(sigma=0.5, size=(4000, 1))
    vectors[::3] = vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index_settings = IndexSettings(block_rows=1500, batch_queries=80)
    assert (
        recall(nearest_neighbours(df, expr(QUERY_FILTER), 20, index_settings), vectors)
        >= 0.9
    )


def test_batch_size_grows_once_target_task_count_is_reached():
    index_settings = IndexSettings(block_rows=1000, batch_queries=10, wanted_tasks=100)
    grids = [
        index_settings.grid(n_rows, n_rows // 20)
        for n_rows in (0, 2000, 10_000, 1_000_000)
    ]
    assert grids == [(1, 1), (2, 10), (10, 10), (1000, 50)]


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(2)
    pivot_orders = np.array([rng.permutation(12)[:4] for _ in range(50)], np.uint16)
    ranks = np.full((50, 12), 4)
    np.put_along_axis(ranks, pivot_orders, np.arange(4), axis=1)
    expected = np.abs(ranks - ranks[0]).sum(axis=1)
    assert np.array_equal(
        PivotInvertedIndex(pivot_orders, 12).footrule(pivot_orders[0]), expected
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    input_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    input_rows += [(None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid_vectors)]
    df = with_conflicting_columns(create_local_df(spark, input_rows, SCHEMA))
    is_query = expr(QUERY_FILTER)
    assert_rows_equal(
        nearest_neighbours(df, is_query),
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)],
    )
    for predicate in ("false", "vec_id = 0", "vec_id IN (1, 2)"):
        assert rows(nearest_neighbours(df.filter(predicate), is_query)) == []
