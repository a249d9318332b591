import pyarrow.parquet as pq
import pytest

from tests.helpers import rows, warehouse
from touchline.plans.reports import standard
from touchline.plans.reports.views import run_sql

EXPECTED = {
    "top_teams": [("Alba", 12), ("Brisa", 3), ("Costa", 3)],
    "team_home_away": [("Alba", 59.0, 49.33)],
    "top_scorers": [("Ana", "Alba", 3), ("Ana", "Costa", 2), ("Bo", "Alba", 1)],
    "top_assists": [("Bo", "Alba", 3), ("Ana", "Alba", 1)],
    "home_advantage": [("Ball Possession", 55.29, 45.17), ("Shots Total", 10.0, 8.0)],
    "player_summary": [("Passes 3Rd Zone", 24, 3), ("Score", 5, 3), ("Assists", 1, 2)],
    "team_ranking": [
        ("A", "Alba", 4.0, 1),
        ("C", "Costa", 4.0, 1),
        ("B", "Brisa", 2.0, 3),
        ("D", "Costa", 1.0, 4),
    ],
    "teams_above_average": [("Alba", 2.0, 1.38, 0.62), ("Costa", 1.5, 1.38, 0.12)],
}


def test_null_names_and_missing_sides_sort_last_and_ranks_use_unrounded_means(spark):
    values = {"A": 1.001, "B": 1.004, "C": 1.004}
    wh = warehouse(
        spark,
        metric=[(1, "x", "X")],
        team=[("A", "Alba"), ("B", None), ("C", "Costa")],
        match=[("A", None, None, None, "A"), ("B", None, None, "B", "B")],
        team_stat=[
            (n, team, team, 1, values[team]) for n, team in enumerate("ABC" * 6)
        ],
    )
    assert rows(standard.team_home_away(wh, "x")) == [
        (None, 1.0, 1.0),
        ("Alba", None, 1.0),
    ]
    assert [row.team for row in standard.top_teams(wh, "x", k=2).collect()] == [
        "Costa",
        None,
    ]
    expected_ranking = [
        ("B", None, 1.0, 1),
        ("C", "Costa", 1.0, 1),
        ("A", "Alba", 1.0, 3),
    ]
    assert rows(standard.team_ranking(wh, "x")) == expected_ranking
