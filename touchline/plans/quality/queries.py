"""Data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds import FEEDS
from touchline.operators.frames import map_concurrently, spread, union_labelled
from touchline.plans.quality import facts, feeds, losses
from touchline.sources import tables
from touchline.sources.store import open_warehouse, create_scratch_store


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each delivered CSV file."""
    return feeds.check_files(tables.csv_files(spark, data_dir))


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that violate warehouse constraints and list each with its reason."""
    feed_dfs = [
        spread(feed_df, "line_id") for feed_df in tables.read_feeds(spark, data_dir)
    ]
    return feeds.quarantine_rows(create_scratch_store(spark), *feed_dfs)


def feed_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cells that a load would keep or drop, per feed and metric column."""
    team_df, player_df = map(feeds.cell_profile, tables.read_feeds(spark, data_dir))
    return union_labelled("feed", {"team": team_df, "player": player_df})


def feed_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams and players with multiple name spellings. A load keeps only the first."""
    return feeds.name_conflicts(*tables.read_feeds(spark, data_dir))


def feed_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts delivered with conflicting values. A load keeps only the first."""
    feed_dfs = dict(zip(FEEDS, tables.read_feeds(spark, data_dir)))
    conflicts = map_concurrently(
        spark, lambda feed: losses.value_conflicts(feed_dfs[feed], feed), feed_dfs
    )
    return union_labelled("feed", {feed.name: df for feed, df in conflicts.items()})


def feed_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load would use or skip, per feed and reason."""
    matches_df = open_warehouse(spark, data_dir).match
    return losses.count_row_outcomes(*tables.read_feeds(spark, data_dir), matches_df)


def reconcile_team_and_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between team values and player totals for goals, shots and chances."""
    return facts.reconcile(open_warehouse(spark, data_dir))


def season_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of matches with data, per season and metric."""
    return facts.metric_coverage(open_warehouse(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts more than six standard deviations from their metric's mean."""
    return facts.find_outliers(open_warehouse(spark, data_dir))
