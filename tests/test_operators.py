"""Test the distributed operators against brute-force results on inputs with hot keys and ties."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    expr,
    input_file_name,
    lag,
    lit,
)

from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, rows, settings
from touchline.operators import ordered
from touchline.operators.comparisons import fit_ridge_ratings
from touchline.operators.correlation import pairwise_correlations
from touchline.operators.frames import map_concurrently, create_local_df
from touchline.operators.keyed import (
    first_per_key,
    find_duplicate_keys,
    split_possible_duplicates,
    top_k_per_group,
)
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.overlap import frequent_pairs


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield spark


@pytest.fixture
def scores(large):
    choice = random.Random(1).choice
    data = [
        (n, choice("aaaabcd") if n else "e", choice([0, 0, 0, 1, 2, 3, None]))
        for n in range(200)
    ]
    return create_local_df(large, data, "n int, team string, goals int").repartition(7)


def test_positions_are_contiguous_and_split_skewed_group(scores):
    positioned_df = ordered.with_position(scores, ["team", "n"])
    expected = sorted(rows(scores), key=lambda row: (row[1], row[0]))
    assert_rows_equal(
        positioned_df, [(*row, position) for position, row in enumerate(expected)]
    )
    assert (
        positioned_df.filter("team = 'a'").select(input_file_name()).distinct().count()
        > 1
    )


def test_allocate_positions_handles_variable_and_zero_spans(scores):
    non_null_df = scores.dropna()
    positioned_df, total_positions = ordered.allocate_positions(
        non_null_df, ["n"], span="goals"
    )
    expected, position = [], 0
    for row in sorted(rows(non_null_df.filter("goals > 0"))):
        expected.append((*row, position))
        position += row[2]
    assert_rows_equal(positioned_df, expected)
    assert total_positions == position


def test_with_position_handles_empty_input(scores):
    assert rows(ordered.with_position(scores.filter("n < 0"), ["n"])) == []


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_running_aggregates_and_lookback_match_window_functions(scores, chunk_rows):
    def lookback_columns(window):
        moving_avg = avg("goals").over(window.rowsBetween(-3, 0))
        return {"before": lag("goals").over(window), "recent": moving_avg}

    running_specs = {
        "sum": ordered.running_sum("goals"),
        "low": ordered.running_min("goals"),
        "high": ordered.running_max("goals"),
    }
    actual_df = ordered.with_position(scores, ["team", "n"])
    actual_df = ordered.with_lookback_window(
        actual_df, ["team"], 3, lookback_columns, chunk_rows
    )
    actual_df = ordered.with_running_aggregates(
        actual_df, ["team"], running_specs, chunk_rows
    )

    window = Window.partitionBy("team").orderBy("n")
    aggregates = {
        name: spec.aggregate("goals").over(window)
        for name, spec in running_specs.items()
    }
    assert_rows_equal(
        actual_df.drop(ordered.POSITION),
        rows(scores.withColumns(lookback_columns(window) | aggregates)),
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_rank_matches_window_rank_when_ties_span_chunks(scores, group):
    scores = scores.dropna().withColumn("parity", col("n") % 2)
    window = Window.partitionBy(*group).orderBy(desc("goals"), desc("parity"))
    actual_df = ordered.with_rank(
        scores, group, ["goals", "parity"], "rank", chunk_rows=6
    )
    assert_rows_equal(actual_df, rows(scores.withColumn("rank", F.rank().over(window))))


@pytest.mark.parametrize("chunk_rows", [6, 150, 1000])
def test_with_rank_adds_group_totals_for_any_group_size(scores, chunk_rows):
    scores = scores.dropna()
    team_window = Window.partitionBy("team")
    actual_df = ordered.with_rank(
        scores, ["team"], ["goals"], "rank", {"all": F.sum("n")}, chunk_rows
    )
    rank = F.rank().over(team_window.orderBy(desc("goals")))
    expected_df = scores.withColumns(
        {"rank": rank, "all": F.sum("n").over(team_window)}
    )
    assert_rows_equal(actual_df.select(expected_df.columns), rows(expected_df))


def test_finds_duplicate_keys_across_full_bigint_range(large):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1, None]
    choice = random.Random(6).choice
    data = [(choice(["a", "b", None]), choice(ids)) for _ in range(50)]
    counts = Counter(key for key in data if None not in key)
    df = create_local_df(large, data, "name string, id bigint")
    duplicates = [(*key, count) for key, count in counts.items() if count > 1]
    assert_rows_equal(find_duplicate_keys(df, ["name", "id"]), duplicates)

    unique_df, duplicates_df = split_possible_duplicates(df, ["name", "id"])
    assert_rows_equal(unique_df, [key for key in data if counts[key] == 1])
    assert_rows_equal(duplicates_df, [key for key in data if counts[key] > 1])


def test_first_per_key_keeps_the_whole_first_row(spark):
    df = create_local_df(
        spark, [(2, "a", "x"), (1, "a", None)], "line int, key string, name string"
    )
    assert rows(first_per_key(df, ["key"], "line")) == [(1, "a", None)]


def test_top_k_per_group(scores):
    by_team = itertools.groupby(
        sorted(rows(scores.select("team", "n"))), key=lambda row: row[0]
    )
    expected = [
        (*row, rank) for _, group in by_team for rank, row in zip((1, 2), group)
    ]
    assert_rows_equal(
        top_k_per_group(scores.select("team", "n"), ["team"], ["n"], 2, "place"),
        expected,
    )


@pytest.mark.parametrize("at_least, small_group", [(3, 100), (3, 4), (1, 4), (6, 1)])
def test_frequent_pairs_match_brute_force(large, at_least, small_group):
    rng = random.Random(2)
    sizes = [40, 35, 30, 30] + [rng.randint(1, 8) for _ in range(60)]
    groups = [
        {m: float(rng.randint(0, 3)) for m in rng.sample(range(40), n)} for n in sizes
    ]
    pair_weights = defaultdict(list)
    for group in groups:
        for a, b in itertools.combinations(sorted(group), 2):
            pair_weights[a, b].append(group[a] + group[b])
    expected = [
        (*pair, len(w), sum(w))
        for pair, w in pair_weights.items()
        if len(w) >= at_least
    ]

    data = [
        (m, group_id, w)
        for group_id, group in enumerate(groups)
        for m, w in group.items()
    ]
    memberships_df = create_local_df(
        large, data, "member int, event int, weight double"
    )
    assert expected
    assert_rows_equal(
        frequent_pairs(memberships_df, ["event"], at_least, small_group), expected
    )


def test_frequent_pairs_do_not_expand_group_containing_all_members(spark):
    # Enumerating all pairs in the one large group would produce twenty billion rows.
    pair_id = expr("id div 2")
    memberships_df = spark.range(200_000).select(
        col("id").alias("member"),
        explode(array(lit(-1), 2 * pair_id, 2 * pair_id + 1)).alias("event"),
        lit(1.0).alias("weight"),
    )
    pairs_df = frequent_pairs(memberships_df, ["event"], 3)
    summary_df = pairs_df.groupBy(col("b") - col("a"), "shared", "weight").count()
    assert rows(summary_df) == [(1, 3, 6.0, 100_000)]


@pytest.mark.parametrize(
    "count, cell_points", [(0, 8), (1, 8), (4, 1), (700, 16), (700, 400)]
)
def test_nearest_neighbours_are_exact(large, count, cell_points):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(count, 3))
    vectors[::3] = 0.5
    vectors[1::3] = vectors[1::3].round()
    ids = [f"p{n:03}" for n in range(count)]
    expected = []
    for n in range(count):
        ranked = sorted(zip(np.linalg.norm(vectors - vectors[n], axis=1).tolist(), ids))
        neighbours = [
            (other_id, distance) for distance, other_id in ranked if other_id != ids[n]
        ]
        expected += [
            (ids[n], rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:5], start=1)
        ]

    points_df = create_local_df(
        large, zip(ids, vectors.tolist()), "id string, vector array<double>"
    )
    assert_rows_equal(nearest_neighbours(points_df, 5, cell_points), expected)


def test_correlations_handle_nulls_large_offsets_and_constants(large):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 100, 300).astype(float)
    y = x + rng.integers(0, 100, 300) + 1e9
    data = [
        (a, b if n % 3 else None, 0.1 if n % 3 else a, 1.0 if n == 0 else None, None)
        for n, (a, b) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    df = create_local_df(
        large, data, "x double, y double, z double, once double, never double"
    )
    non_null_mask = np.arange(300) % 3 > 0
    z = [row[2] for row in data]
    expected = [
        (0, 1, 200, float(np.corrcoef(x[non_null_mask], y[non_null_mask])[0, 1])),
        (0, 2, 300, float(np.corrcoef(x, z)[0, 1])),
        (0, 3, 1, None),
        (1, 2, 200, None),
        (2, 3, 1, None),
    ]
    assert_rows_equal(pairwise_correlations(df.repartition(4)), expected)


def test_ridge_ratings_solve_the_normal_equations(spark):
    rng = random.Random(5)
    games = [(0, rng.randint(1, 11), float(rng.randint(-2, 6))) for _ in range(60)]
    games += [(*rng.sample(range(12), 2), float(rng.randint(-3, 3))) for _ in range(60)]
    games += [(12, 13, 1e6)]
    design = np.zeros((len(games), 14))
    for row, (a, b, _) in zip(design, games):
        row[[a, b]] = 1, -1
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(14), design.T @ [g[2] for g in games]
    )

    games_df = create_local_df(spark, games, "a int, b int, margin double")
    actual = sorted(rows(fit_ridge_ratings(games_df, penalty=5, tolerance=0.005)))
    assert [count for _, count, _ in actual] == np.abs(design).sum(axis=0).tolist()
    assert [rating for _, _, rating in actual] == pytest.approx(expected, abs=0.005)
    assert rows(fit_ridge_ratings(games_df.limit(0), penalty=5, tolerance=0.005)) == []


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert list(
        map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1]).values()
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
