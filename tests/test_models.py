"""Validate estimates and models against exact results or held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    feed,
    rows,
    run_duckdb,
    settings,
    warehouse,
)
from tests.roughen import write_empty_tables
from tests.toy_league import write_toy_league
from touchline import Warehouse
from touchline.plans.analytics import queries as analytics
from touchline.plans.models import predictions, profiles, queries, ratings
from touchline.plans.models.training import held_out
from touchline.plans.sql import WAREHOUSE_CTES
from touchline.schema import MATCH, METRIC, TEAM_STAT


@pytest.fixture(scope="module")
def toy_league(sample_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("league")
    write_empty_tables(sample_tables, data_dir)
    write_toy_league(data_dir)
    return str(data_dir)


@pytest.fixture(params=["toy league", "sf0.01", "sf0.1"])
def folder(request, data_root, toy_league):
    return (
        toy_league if request.param == "toy league" else f"{data_root}/{request.param}"
    )


def query_duckdb(data_dir, statement) -> pd.DataFrame:
    schema, result_rows = run_duckdb(data_dir, f"WITH {WAREHOUSE_CTES} {statement}")
    return pd.DataFrame(result_rows, columns=[name for name, _ in schema])


def compute_reference_profiles(data_dir, entity, slugs) -> pd.DataFrame:
    means_pdf = query_duckdb(
        data_dir,
        f"""SELECT {entity}_id AS id, slug, avg(value) AS mean FROM {entity}_stat
        WHERE isfinite(value) AND id IS NOT NULL GROUP BY ALL HAVING count(*) >= 5""",
    )
    pivoted_pdf = means_pdf.pivot(index="id", columns="slug", values="mean")[
        list(slugs)
    ].dropna()
    return (pivoted_pdf - pivoted_pdf.mean()) / pivoted_pdf.std(ddof=0)


def test_approx_distinct_players_are_within_tolerance(spark, folder):
    expected_pdf = query_duckdb(
        folder,
        """SELECT league_id, season_id, count(*) AS facts, count(DISTINCT player_id) AS truth
        FROM wh_player_stat JOIN wh_match USING (event_id) JOIN wh_season USING (season_id)
        WHERE player_id IS NOT NULL AND league_id IS NOT NULL
        GROUP BY ROLLUP (league_id, season_id)""",
    )
    actual_pdf = analytics.approx_distinct_players(spark, folder).toPandas()
    joined_pdf = actual_pdf.merge(expected_pdf)
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf)
    assert (
        (joined_pdf.players - joined_pdf.truth).abs()
        <= np.maximum(3, 0.05 * joined_pdf.truth)
    ).all()
    rollup_depth = joined_pdf[["league_id", "season_id"]].count(axis=1)
    assert joined_pdf.level.equals(
        rollup_depth.map({0: "all", 1: "league", 2: "season"})
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups_pdf = query_duckdb(
        folder,
        """SELECT name, slug, list(value) AS all_values FROM (
            SELECT 'wh_team_stat' AS name, slug, value FROM team_stat
            UNION ALL SELECT 'wh_player_stat', slug, value FROM player_stat
        ) WHERE isfinite(value) GROUP BY ALL""",
    ).set_index(["name", "slug"])
    actual = analytics.approx_metric_quantiles(spark, folder).collect()
    assert len(actual) == len(groups_pdf)
    for row in actual:
        values = np.sort(groups_pdf.all_values[row.table_name, row.slug])
        assert (row.facts, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in values
            assert (values < estimate).mean() - 0.002 <= quantile
            assert (values <= estimate).mean() + 0.002 >= quantile


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, folder
):
    results_pdf = query_duckdb(
        folder, "SELECT * FROM results JOIN wh_season USING (season_id)"
    )
    margins_by_league = dict(
        list(
            (results_pdf.home_goals - results_pdf.away_goals).groupby(
                results_pdf.league_id
            )
        )
    )
    actual = rows(analytics.home_advantage_intervals(spark, folder))
    assert len(actual) == len(margins_by_league)
    for league_id, count, mean, lower, upper in actual:
        margins = margins_by_league[league_id]
        assert (count, mean) == (len(margins), pytest.approx(margins.mean()))
        assert margins.min() <= lower <= upper <= margins.max()
        if count >= 100:
            std_error = margins.std(ddof=0) / count**0.5
            normal_interval = (mean - 1.96 * std_error, mean + 1.96 * std_error)
            assert (lower, upper) == pytest.approx(normal_interval, abs=0.6 * std_error)
    with settings(spark, LARGE_DATA_CONF):
        assert sorted(
            rows(analytics.home_advantage_intervals(spark, folder))
        ) == sorted(actual)


def test_strength_ratings_match_closed_form_ridge_solution(spark, folder):
    results_pdf = query_duckdb(folder, "SELECT * FROM results")
    actual_pdf = queries.team_strength_ratings(spark, folder).toPandas()
    assert set(actual_pdf.team_id) == {
        *results_pdf.home_team_id,
        *results_pdf.away_team_id,
    }
    home_one_hot, away_one_hot = (
        pd.get_dummies(team_ids, dtype=float)
        .reindex(columns=actual_pdf.team_id, fill_value=0)
        .to_numpy()
        for team_ids in (results_pdf.home_team_id, results_pdf.away_team_id)
    )
    design_matrix = home_one_hot - away_one_hot
    margins = results_pdf.home_goals - results_pdf.away_goals
    solution = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(len(actual_pdf)),
        design_matrix.T @ margins,
    )
    assert actual_pdf.rating.tolist() == pytest.approx(100 + solution, abs=0.01)
    assert (actual_pdf.match_count == (home_one_hot + away_one_hot).sum(axis=0)).all()


def test_forecast_log_loss_matches_or_beats_class_prior_baseline(spark, folder):
    results_pdf = query_duckdb(folder, "SELECT * FROM results")
    margins = results_pdf.home_goals - results_pdf.away_goals
    outcomes = np.sign(margins).map({1: "home", 0: "draw", -1: "away"})
    is_test = results_pdf.event_id.str.endswith(("0", "5"))
    baseline_log_loss = -np.log(
        outcomes[is_test].map(outcomes[~is_test].value_counts(normalize=True))
    ).mean()

    forecasts = queries.match_outcome_forecast(spark, folder).collect()
    expected = zip(results_pdf.event_id[is_test], outcomes[is_test])
    assert sorted(row[:2] for row in forecasts) == sorted(expected)
    assert all(
        min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in forecasts
    )
    log_loss = -np.mean([np.log(row[f"p_{row.outcome}"]) for row in forecasts])
    assert log_loss <= baseline_log_loss * (0.97 if len(forecasts) >= 2000 else 1.02)


def test_held_out_scores_do_not_leak_into_forecast(spark, sample_tables):
    source_warehouse = Warehouse.from_folder(spark, sample_tables)
    perturbed_value = when(held_out("event_id"), col("stat_record_id") % 7).otherwise(
        col("value")
    )
    tables = {table: source_warehouse[table] for table in (MATCH, METRIC)}
    tables[TEAM_STAT] = source_warehouse.team_stat.withColumn("value", perturbed_value)
    perturbed_forecast_df = ratings.forecast_outcomes(
        Warehouse.from_frames(spark, tables)
    )
    assert_rows_equal(
        perturbed_forecast_df.drop("outcome"),
        rows(ratings.forecast_outcomes(source_warehouse).drop("outcome")),
    )


@pytest.mark.parametrize(
    "query, truth, estimate, share",
    [
        (queries.finishing_model, "goals", "predicted_goals", 0.75),
        (queries.impute_chances_created, "observed", "estimate", 0.6),
    ],
)
def test_regressions_beat_mean_baseline_on_held_out_rows(
    spark, folder, query, truth, estimate, share
):
    actual_pdf = query(spark, folder).toPandas()
    assert actual_pdf[estimate].between(0, np.inf, inclusive="left").all()
    assert actual_pdf.held_out.equals(actual_pdf.event_id.str.endswith(("0", "5")))
    test_pdf = actual_pdf[actual_pdf.held_out]
    baseline_mse = (
        (test_pdf[truth] - actual_pdf[truth][~actual_pdf.held_out].mean()) ** 2
    ).mean()
    assert ((test_pdf[truth] - test_pdf[estimate]) ** 2).mean() <= share * baseline_mse


def test_position_model_accuracy_on_held_out_players(spark, folder):
    actual_pdf = queries.player_position_model(spark, folder).toPandas()
    assert set(actual_pdf.predicted) == {"GK", "DF", "MF", "FW"}
    test_pdf = actual_pdf[actual_pdf.held_out & actual_pdf.label.notna()]
    assert (test_pdf.label == test_pdf.predicted).mean() >= 0.85


def test_predicts_positions_for_players_with_missing_labels_or_features(spark):
    raw_df = feed(
        spark, "player_id,position,tackles\np1,MF,1\np1,DF,inf\np2,mf,-3\np5,GK,\n,FW,1"
    )
    actual_df = predictions.predict_player_positions(raw_df)
    expected = [("p1", "DF", False), ("p2", None, False), ("p5", "GK", True)]
    assert_rows_equal(
        actual_df.where("predicted IS NOT NULL").drop("predicted"), expected
    )


def test_similar_players_match_exact_nearest_neighbours(spark, folder):
    profiles_pdf = compute_reference_profiles(
        folder, "player", profiles.PLAYER_FEATURES
    )
    actual_pdf = (
        queries.similar_players(spark, folder)
        .orderBy("player_id", "neighbour_no")
        .toPandas()
    )
    vectors = profiles_pdf.to_numpy()
    nearest_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6] for vector in vectors
    ]
    np.testing.assert_allclose(
        actual_pdf.distance, np.ravel(nearest_distances), atol=1e-9
    )
    differences = (
        profiles_pdf.loc[actual_pdf.player_id].to_numpy()
        - profiles_pdf.loc[actual_pdf.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual_pdf.distance, np.linalg.norm(differences, axis=1), atol=1e-9
    )


def test_role_clusters_converge_with_low_inertia(spark, folder):
    profiles_pdf = compute_reference_profiles(
        folder, "player", profiles.PLAYER_FEATURES
    )
    actual_pdf = (
        queries.player_role_clusters(spark, folder).orderBy("player_id").toPandas()
    )
    assert actual_pdf.player_id.tolist() == profiles_pdf.index.tolist()
    assert set(actual_pdf.cluster_id) == set(range(6))
    centroids = profiles_pdf.groupby(actual_pdf.cluster_id.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual_pdf.distance,
        distances[actual_pdf.index, actual_pdf.cluster_id],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == actual_pdf.cluster_id).mean() >= 0.95
    assert (actual_pdf.distance**2).sum() <= 0.36 * (profiles_pdf**2).sum().sum()


@pytest.mark.parametrize("different", [1, 3, 6])
def test_role_cluster_count_matches_distinct_profile_count(spark, different):
    player_values = [0.1] * 500 + [float(n) for n in range(1, different)]
    facts = [
        (n, "m", f"p{n // 5}", "t", 1, player_values[n // 5])
        for n in range(5 * len(player_values))
    ]
    source_warehouse = warehouse(spark, metric=[(1, "x", "X")], player_stat=facts)
    actual = profiles.player_roles(source_warehouse, slugs=["x"]).collect()
    assert len({row.cluster_id for row in actual}) == different
    assert max(row.distance for row in actual) < 1e-9


def test_team_style_components_match_reference_pca(spark, folder):
    profiles_pdf = compute_reference_profiles(folder, "team", profiles.TEAM_FEATURES)
    components = np.linalg.svd(profiles_pdf, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    assert_rows_equal(
        queries.team_style_components(spark, folder),
        (profiles_pdf @ components.T).itertuples(),
    )
