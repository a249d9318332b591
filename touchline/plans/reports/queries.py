"""Standard reports on a directory of warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.reports import standard, views
from touchline.plans.reports.publish import ReportOptions, publish_reports
from touchline.schema import FACT_TABLES
from touchline.sources.scratch import new_scratch_path
from touchline.sources.store import open_warehouse

FEATURED_PLAYER = "fx:player:7"


def list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's metrics and whether each is recorded for teams, players or both."""
    return standard.list_metrics(open_warehouse(spark, data_dir))


def top_teams(
    spark: SparkSession, data_dir: str, slug: str = "score", k: int = 10
) -> DataFrame:
    """Return the top `k` teams by metric total (default: top ten by goals)."""
    return standard.top_teams(open_warehouse(spark, data_dir), slug, k)


def team_home_away(
    spark: SparkSession, data_dir: str, slug: str = "ball_possession"
) -> DataFrame:
    """Return each team's home and away means for a metric (default: possession)."""
    return standard.team_home_away(open_warehouse(spark, data_dir), slug)


def top_scorers(
    spark: SparkSession, data_dir: str, slug: str = "score", k: int = 10
) -> DataFrame:
    """Return the top `k` (player, team) pairs by metric total (default: goals)."""
    return standard.top_players(open_warehouse(spark, data_dir), slug, k)


def top_assists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` (player, team) pairs by total assists."""
    return standard.top_players(open_warehouse(spark, data_dir), "assists", k)


def home_advantage(
    spark: SparkSession,
    data_dir: str,
    slugs: Sequence[str] = ("shots_total", "ball_possession"),
) -> DataFrame:
    """Return the overall home and away means per metric (default: shots and possession)."""
    return standard.home_advantage(open_warehouse(spark, data_dir), slugs)


def player_summary(
    spark: SparkSession, data_dir: str, player_id: str = FEATURED_PLAYER
) -> DataFrame:
    """Return a player's total for each metric."""
    return standard.player_summary(open_warehouse(spark, data_dir), player_id)


def team_ranking(
    spark: SparkSession, data_dir: str, slug: str = "chances_created"
) -> DataFrame:
    """Rank all teams by their mean for a metric (default: chances created)."""
    return standard.team_ranking(open_warehouse(spark, data_dir), slug)


def teams_above_average(
    spark: SparkSession, data_dir: str, slug: str = "score"
) -> DataFrame:
    """Return the teams whose mean for a metric (default: goals) exceeds the overall mean."""
    return standard.teams_above_average(open_warehouse(spark, data_dir), slug)


def fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each fact table as a post-load check."""
    totals_df = open_warehouse(spark, data_dir).totals(FACT_TABLES)
    return totals_df.select("table_name", "row_count")


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    player_id: str = FEATURED_PLAYER,
    target: str | None = None,
) -> DataFrame:
    """Publish all nine reports to `target` (default: a new scratch path) and return row counts."""
    target = target or new_scratch_path(spark, "reports")
    return publish_reports(
        open_warehouse(spark, data_dir), target, ReportOptions(player_id)
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = views.LEAGUE_OVERVIEW
) -> DataFrame:
    """Run a SQL statement on the eight warehouse tables (default: the league overview)."""
    return views.run_sql(open_warehouse(spark, data_dir), statement)
