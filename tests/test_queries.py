"""Test every built-in query against its reference SQL on sample, dirty and empty tables."""

from functools import partial

import pytest

from tests.helpers import assert_rows_equal, run_duckdb, get_reference_sql
from touchline.operators.frames import map_concurrently
from touchline.queries import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
ORDERED_QUERIES = {
    "best_performances",
    "home_advantage",
    "player_summary",
    "results_by_margin",
    "team_home_away",
    "team_ranking",
    "teams_above_average",
    "top_assists",
    "top_scorers",
    "top_teams",
}


@pytest.fixture(scope="module")
def outcomes(spark, sample_tables, rough_tables, empty_tables, run_ahead):
    def assert_matches_sql(name, tables_dir):
        expected_dtypes, expected = run_duckdb(
            tables_dir, get_reference_sql(QUERIES[name])
        )
        actual_df = QUERIES[name](spark.newSession(), tables_dir)
        assert actual_df.dtypes == expected_dtypes
        assert_rows_equal(actual_df, expected, ordered=name in ORDERED_QUERIES)

    def check_query(name):
        if name in QUERIES_WITH_SQL:
            map_concurrently(
                spark,
                partial(assert_matches_sql, name),
                [sample_tables, rough_tables, empty_tables],
            )
        else:
            assert QUERIES[name](spark.newSession(), empty_tables).collect() == []

    return run_ahead(check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL}))
def test_estimates_and_models_return_no_rows_for_empty_input(outcomes, name):
    outcomes[name].result()
