"""Graph analyses of teams connected by matches and players connected by line-ups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from touchline.functions.numeric import is_finite
from touchline.operators.graph import connected_components, steps_from
from touchline.operators.overlap import frequent_pairs
from touchline.schema import PLAYER_STAT
from touchline.warehouse import Warehouse

LINEUP_KEY = ("event_id", "team_id")


def team_components(warehouse: Warehouse) -> DataFrame:
    """Find connected components of the match graph. Team rankings are comparable only within one."""
    components = connected_components(
        warehouse.match.select("home_team_id", "away_team_id")
    )
    return components.toDF("team_id", "pool_id", "pool_size")


def teammate_distance(warehouse: Warehouse, player_id: str) -> DataFrame:
    """Return each player's shortest-path distance from `player_id`, with shared line-ups as edges."""
    return steps_from(warehouse.player_stat, "player_id", LINEUP_KEY, player_id)


def partnerships(warehouse: Warehouse, min_matches: int = 10) -> DataFrame:
    """Return teammate pairs who played at least `min_matches` together, and their goals in those."""

    def first_for_metric(col_name: str, slug: str) -> Column:
        return min_by(col_name, when(col("slug") == slug, col("stat_record_id")))

    appearances = (
        warehouse.facts(PLAYER_STAT, ["minutes_played", "score"])
        .filter(is_finite("value"))
        .groupBy("event_id", col("player_id").alias("member"))
        .agg(
            first_for_metric("team_id", "minutes_played").alias("team_id"),
            first_for_metric("value", "minutes_played").alias("minutes"),
            coalesce(first_for_metric("value", "score"), lit(0.0)).alias("weight"),
        )
        .filter(col("minutes") > 0)
        .dropna()
    )
    pairs = frequent_pairs(appearances, LINEUP_KEY, min_matches)
    return pairs.toDF("player_a", "player_b", "matches_together", "goals_together")
