"""SQL views over the warehouse for ad hoc queries."""

import re

from pyspark.sql import DataFrame

from touchline.functions.numeric import ROUND_NUMERIC_SQL
from touchline.schema import RELATIONAL_NAMES
from touchline.warehouse import Warehouse

_COMMENT_OR_QUOTED = re.compile(
    r"""--[^\n]*|/\*.*?\*/|`[^`]*`|(['"])(?:\\.|[^\\])*?\1""", re.S
)
_BARE_NUMERIC = re.compile(
    r"::\s*(numeric|decimal)\b(?!\s*\()|\bAS\s+(numeric|decimal)\s*\)", re.I
)

# Example query over all eight tables: season and match counts, goals and top scorer per league.
LEAGUE_OVERVIEW = """
WITH league_match AS (
    SELECT m.event_id, m.season_id, s.league_id
    FROM wh_match m JOIN wh_season s ON s.season_id = m.season_id
), sizes AS (
    SELECT league_id, count(DISTINCT season_id) AS seasons, count(*) AS match_count
    FROM league_match GROUP BY league_id
), goals AS (
    SELECT m.league_id, sum(f.value) AS goals
    FROM wh_team_stat f
    JOIN wh_metric c ON c.statistic_id = f.statistic_id AND c.slug = 'score'
    JOIN league_match m ON m.event_id = f.event_id
    GROUP BY m.league_id
), scorers AS (
    SELECT m.league_id, f.player_id, f.team_id, sum(f.value) AS goals,
           row_number() OVER (
               PARTITION BY m.league_id ORDER BY sum(f.value) DESC, f.player_id, f.team_id
           ) AS place
    FROM wh_player_stat f
    JOIN wh_metric c ON c.statistic_id = f.statistic_id AND c.slug = 'score'
    JOIN league_match m ON m.event_id = f.event_id
    WHERE f.player_id IS NOT NULL AND f.team_id IS NOT NULL
    GROUP BY m.league_id, f.player_id, f.team_id
)
SELECT l.league_id, l.name AS league, l.country, z.seasons, z.match_count, g.goals,
       p.name AS top_scorer, t.name AS top_scorer_team, s.goals AS top_scorer_goals
FROM wh_league l
JOIN sizes z ON z.league_id = l.league_id
LEFT JOIN goals g ON g.league_id = l.league_id
LEFT JOIN (SELECT * FROM scorers WHERE place = 1) s ON s.league_id = l.league_id
LEFT JOIN wh_player p ON p.player_id = s.player_id
LEFT JOIN wh_team t ON t.team_id = s.team_id
"""


def register_views(warehouse: Warehouse) -> None:
    """Register the eight tables as temp views, and `round_numeric(value)` as a SQL function.

    The function rounds to two decimal places.
    """
    for table, relational_name in RELATIONAL_NAMES.items():
        warehouse[table].createOrReplaceTempView(table.name)
        warehouse[table].createOrReplaceTempView(relational_name)
    warehouse.spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION round_numeric(value DOUBLE) RETURNS DOUBLE"
        f" RETURN {ROUND_NUMERIC_SQL}"
    )


def run_sql(warehouse: Warehouse, statement: str, **parameters) -> DataFrame:
    """Run a Spark SQL statement on the warehouse, binding `:name` markers to `parameters`.

    Casts to numeric without a scale are rejected: in the PostgreSQL idiom `round(x::numeric, 2)`,
    Spark would silently convert `x` to a whole number first.
    """
    if _BARE_NUMERIC.search(_COMMENT_OR_QUOTED.sub(" ", statement)):
        raise ValueError(
            "A cast to numeric without a scale drops all decimals in Spark. Use round_numeric(x)"
            " for two decimals, or give a scale, as in numeric(20, 4)."
        )
    register_views(warehouse)
    return warehouse.spark.sql(statement, args=parameters or None)
