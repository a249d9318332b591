"""Queries that expose intermediate pipeline results for debugging reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from touchline.feeds import PLAYER_FEED, TEAM_FEED, metric_columns, parse_feed_columns
from touchline.functions.cells import as_number, column
from touchline.functions.numeric import is_finite, round_numeric
from touchline.functions.text import display_name
from touchline.operators.keyed import first_per_key, top_k_rows
from touchline.operators.ordered import with_rank
from touchline.plans.analytics.results import match_results
from touchline.plans.loading import dimensions, facts
from touchline.plans.loading.backfill import insert_if_absent
from touchline.schema import MATCH, PLAYER, PLAYER_STAT, TEAM, TEAM_STAT
from touchline.sources import deliveries, tables
from touchline.sources.store import open_warehouse, create_scratch_store
from touchline.warehouse import Warehouse


def _team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_columns(tables.team_feed(spark, data_dir), *TEAM_FEED.required)


def _player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_columns(
        tables.player_feed(spark, data_dir), *PLAYER_FEED.required
    )


def cleaned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team feed row's ids as the loader parses them: trimmed, and null if missing."""
    id_cols = ["event_id", "league_id", "season_id", "team_id"]
    return parse_feed_columns(tables.team_feed(spark, data_dir), *id_cols)


def cell_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw metric string in the player feed with its count and parsed value."""
    feed = tables.player_feed(spark, data_dir)
    cell = explode(array([column(slug) for slug in metric_columns(feed)])).alias("cell")
    cell_counts = feed.select(cell).groupBy("cell").agg(count("*").alias("cells"))
    return cell_counts.withColumn("value", as_number(col("cell")))


def parsed_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team feed's keys and its metric columns parsed as numbers."""
    return facts.read_metrics(tables.team_feed(spark, data_dir), TEAM_FEED)


def delivered_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the display name of each metric column in the readable delivery files."""
    files = deliveries.filter_readable_files(
        deliveries.parse_files(tables.csv_files(spark, data_dir))
    )
    slug_counts = (
        deliveries.header_slugs(files)
        .groupBy("slug")
        .agg(count("*").alias("file_count"))
    )
    return slug_counts.withColumn("display_name", display_name("slug"))


def keyed_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player feed rows with the non-null match and player ids required to produce facts."""
    rows = parse_feed_columns(
        tables.player_feed(spark, data_dir), *PLAYER_FEED.key, "team_id"
    )
    return rows.dropna(subset=list(PLAYER_FEED.key))


def first_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per match and player, including its team id."""
    return first_per_key(keyed_player_rows(spark, data_dir), PLAYER_FEED.key, "line_id")


def resent_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player feed rows for matches already in the warehouse."""
    matches = open_warehouse(spark, data_dir).match
    return facts.filter_known_matches(keyed_player_rows(spark, data_dir), matches)


def season_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of season id, name and league in the team feed."""
    return (
        _team_rows(spark, data_dir)
        .select("season_id", "season_name", "league_id")
        .distinct()
    )


def team_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team name candidates from both feeds, with the feed number and line that set precedence."""
    return dimensions.team_candidates(
        _team_rows(spark, data_dir), _player_rows(spark, data_dir)
    )


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed match's home and away teams, and whether they are non-null and distinct."""
    home = col("home_team_id")
    away = col("away_team_id")
    is_valid = coalesce(home != away, lit(False)).alias("proper")
    return dimensions.matches(_team_rows(spark, data_dir)).select(
        "event_id", home, away, is_valid
    )


def matches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's matches per season, grouping those without a season under `N/A`."""
    matches = dimensions.matches(_team_rows(spark, data_dir))
    return matches.groupBy("season_id").agg(count("*").alias("match_count"))


def team_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team feed's metric values in long format, before deduplication."""
    return facts.unpivot_metrics(parsed_team_metrics(spark, data_dir), TEAM_FEED)


def player_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player feed's metric values in long format, before deduplication."""
    rows = facts.read_metrics(tables.player_feed(spark, data_dir), PLAYER_FEED)
    return facts.unpivot_metrics(rows, PLAYER_FEED)


def catalogued_team_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team feed's facts with stored metric ids, dropping metrics not in the catalog."""
    values_df = facts.deduplicate_metric_values(
        parsed_team_metrics(spark, data_dir), TEAM_FEED
    )
    return facts.with_metric_id(values_df, open_warehouse(spark, data_dir).metric)


def register_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the player table with new feed players inserted and existing names unchanged."""
    store = create_scratch_store(spark, clone_of=data_dir)
    insert_if_absent(store, PLAYER, dimensions.players(_player_rows(spark, data_dir)))
    return store.read(PLAYER.name)


def stored_match_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each match's season from a store, pruning the other columns."""
    return (
        create_scratch_store(spark, clone_of=data_dir)
        .read(MATCH.name)
        .select("event_id", "season_id")
    )


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored match with its `home` and `away` team ids."""
    return open_warehouse(spark, data_dir).match.select(
        "event_id", col("home_team_id").alias("home"), col("away_team_id").alias("away")
    )


def goal_involvements(
    spark: SparkSession, data_dir: str, slugs: Sequence[str] = ("score", "assists")
) -> DataFrame:
    """Return the positive-valued player facts underlying the scorer and assist tables."""
    stats = open_warehouse(spark, data_dir).facts(PLAYER_STAT, slugs)
    return stats.filter(col("value") > 0)


def named_player_facts(
    spark: SparkSession, data_dir: str, slug: str = "score"
) -> DataFrame:
    """Return a metric's player facts enriched with season, player name and team name."""
    warehouse = open_warehouse(spark, data_dir)
    return (
        warehouse.with_season(warehouse.facts(PLAYER_STAT, [slug]))
        .join(warehouse.names(PLAYER, "player"), "player_id")
        .join(warehouse.names(TEAM, "team"), "team_id")
        .select("stat_record_id", "season_id", "event_id", "player", "team", "value")
    )


def facts_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player facts per match to help detect partial or duplicate deliveries."""
    stats = open_warehouse(spark, data_dir).player_stat
    return stats.groupBy("event_id").agg(count("*").alias("facts"))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric per team id, before teams with the same name are merged."""
    warehouse = open_warehouse(spark, data_dir)
    grouped = warehouse.team_stat.groupBy("team_id", "statistic_id")
    return warehouse.with_slug(grouped.agg(F.sum("value").alias("total")))


def player_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each metric per player."""
    warehouse = open_warehouse(spark, data_dir)
    grouped = warehouse.player_stat.groupBy("player_id", "statistic_id")
    return warehouse.with_slug(grouped.agg(avg("value").alias("mean")))


def overall_mean(spark: SparkSession, data_dir: str, slug: str = "score") -> DataFrame:
    """Return exactly one row with a metric's mean over all team facts (null if there are none)."""
    stats = open_warehouse(spark, data_dir).facts(TEAM_STAT, [slug])
    return stats.agg(count("*").alias("facts"), avg("value").alias("mean"))


def season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each team metric per season, rounded as in the reports."""
    warehouse = open_warehouse(spark, data_dir)
    grouped = warehouse.with_season(warehouse.team_stat).groupBy(
        "season_id", "statistic_id"
    )
    return warehouse.with_slug(grouped.agg(round_numeric(avg("value")).alias("mean")))


def _facts_with_sides(warehouse: Warehouse, slug: str) -> DataFrame:
    return warehouse.with_sides(warehouse.facts(TEAM_STAT, [slug]))


def team_side_means(
    spark: SparkSession, data_dir: str, slug: str = "score"
) -> DataFrame:
    """Return a metric's home and away means per team id."""
    by_team = _facts_with_sides(open_warehouse(spark, data_dir), slug).groupBy(
        "team_id"
    )
    return by_team.agg(
        avg(when(col("at_home"), col("value"))).alias("home_avg"),
        avg(when(col("away"), col("value"))).alias("away_avg"),
    )


def season_side_means(
    spark: SparkSession, data_dir: str, slug: str = "score"
) -> DataFrame:
    """Return a metric's home and away means per season."""
    by_season = _facts_with_sides(open_warehouse(spark, data_dir), slug).groupBy(
        "season_id"
    )
    return by_season.agg(
        expr("avg(value) FILTER (WHERE at_home)").alias("home_avg"),
        expr("avg(value) FILTER (WHERE away)").alias("away_avg"),
    )


def regular_players(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return players with over `threshold` positive minutes-played facts, enough for a useful mean."""
    minutes = open_warehouse(spark, data_dir).facts(PLAYER_STAT, ["minutes_played"])
    appearances = minutes.filter((col("value") > 0) & col("player_id").isNotNull())
    appearance_counts = appearances.groupBy("player_id").agg(
        count("*").alias("appearances")
    )
    return appearance_counts.filter(col("appearances") > threshold)


def players_above_average(
    spark: SparkSession, data_dir: str, slug: str = "score"
) -> DataFrame:
    """Return players whose mean for a metric exceeds its mean over all player facts."""
    stats = open_warehouse(spark, data_dir).facts(PLAYER_STAT, [slug])
    means = stats.groupBy("player_id").agg(avg("value").alias("mean")).dropna()
    with_overall = means.withColumn("overall", stats.agg(avg("value")).scalar())
    return with_overall.filter(col("mean") > col("overall"))


def team_gaps_to_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean minus the overall mean per metric, rounded after subtracting."""
    warehouse = open_warehouse(spark, data_dir)
    stats = warehouse.team_stat.filter(is_finite("value"))
    team_means = stats.groupBy("team_id", "statistic_id").agg(avg("value").alias("own"))
    overall_means = stats.groupBy("statistic_id").agg(avg("value").alias("overall"))
    diff = round_numeric(col("own") - col("overall")).alias("difference")
    return warehouse.with_slug(team_means.join(overall_means, "statistic_id")).select(
        "team_id", "slug", diff
    )


def player_ranking(
    spark: SparkSession, data_dir: str, slug: str = "score"
) -> DataFrame:
    """Rank all players by their career total for a metric. Ties share a rank."""
    stats = open_warehouse(spark, data_dir).facts(PLAYER_STAT, [slug])
    totals = stats.groupBy("player_id").agg(F.sum("value").alias("total"))
    return with_rank(totals.dropna(subset=["player_id"]), [], ["total"], "ranking")


def results_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results sorted by goal difference (home minus away), descending."""
    results = match_results(open_warehouse(spark, data_dir))
    return results.orderBy((col("home_goals") - col("away_goals")).desc(), "event_id")


def best_performances(
    spark: SparkSession, data_dir: str, slug: str = "passes_total", k: int = 10
) -> DataFrame:
    """Return the top `k` single-match player values for a metric."""
    stats = open_warehouse(spark, data_dir).facts(PLAYER_STAT, [slug])
    return top_k_rows(stats, "value", ["stat_record_id"], k)
