"""Entry points that run analytics queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.analytics import (
    estimates,
    networks,
    players,
    results,
    teams,
    timelines,
)
from touchline.plans.reports.queries import FEATURED_PLAYER
from touchline.sources import tables
from touchline.sources.store import open_warehouse, create_scratch_store


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings for each season."""
    return results.standings(open_warehouse(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return results.head_to_head(open_warehouse(spark, data_dir))


def league_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results and goals by season, league and country, with a grand total."""
    return results.league_season_rollup(open_warehouse(spark, data_dir))


def team_rankings_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams on every metric within each season."""
    return teams.season_rankings(open_warehouse(spark, data_dir))


def team_for_and_against(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's mean with its opponents' mean for every metric."""
    return teams.for_and_against(open_warehouse(spark, data_dir))


def home_advantage_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and away means for each league and metric."""
    return teams.home_advantage_by_league(open_warehouse(spark, data_dir))


def team_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's mean year over year for every metric."""
    return teams.year_over_year(open_warehouse(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between match-level team metrics."""
    return teams.metric_correlations(open_warehouse(spark, data_dir))


def season_player_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players for each season and metric."""
    return players.season_leaderboards(open_warehouse(spark, data_dir))


def player_per_90_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scouting table of per-90-minute rates and their percentiles within the season."""
    return players.per_90_percentiles(open_warehouse(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling goal average and scoring streak at every match."""
    return timelines.team_form(tables.team_feed(spark, data_dir))


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's transfer history as spells of consecutive matches with one team."""
    return timelines.team_spells(tables.player_feed(spark, data_dir))


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of the match graph."""
    return networks.team_components(open_warehouse(spark, data_dir))


def teammate_distance(
    spark: SparkSession, data_dir: str, player_id: str = FEATURED_PLAYER
) -> DataFrame:
    """Return the degrees of separation from one player to every other."""
    return networks.teammate_distance(open_warehouse(spark, data_dir), player_id)


def teammate_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player pairs with at least ten matches together, and their goals in those matches."""
    return networks.partnerships(open_warehouse(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per season, per league and overall from stored sketches."""
    store = create_scratch_store(spark)
    estimates.store_player_sketches(open_warehouse(spark, data_dir), store)
    return estimates.estimate_distinct_players(store)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each metric."""
    return estimates.metric_quantiles(open_warehouse(spark, data_dir))


def home_advantage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's mean home goal margin with its confidence interval."""
    return estimates.home_advantage_intervals(open_warehouse(spark, data_dir))
