"""Team comparisons across all metrics. Infinite values are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    regexp_substr,
    try_divide,
    when,
)

from touchline.functions.lookups import literal_array
from touchline.functions.numeric import is_finite, round_numeric
from touchline.operators.correlation import pairwise_correlations
from touchline.operators.ordered import with_rank
from touchline.plans.analytics.results import unpivot_home_away
from touchline.schema import LEAGUE, TEAM_STAT
from touchline.session import small_tasks
from touchline.sources.scratch import materialize
from touchline.warehouse import Warehouse


def _finite_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.team_stat.filter(is_finite("value") & col("team_id").isNotNull())


def _season_sums(warehouse: Warehouse) -> DataFrame:
    return warehouse.with_slug(
        warehouse.with_season(_finite_facts(warehouse))
        .groupBy("season_id", "statistic_id", "team_id")
        .agg(count("*").alias("facts"), F.sum("value").alias("total"))
    )


def season_rankings(warehouse: Warehouse) -> DataFrame:
    """Rank teams by mean value per season and metric, and include the season-wide mean.

    Means are rounded to six decimals so that floating-point summation order cannot break a tie.
    """
    group_keys = ["season_id", "slug"]
    mean = round_numeric(col("total") / col("facts"), 6)
    team_means = _season_sums(warehouse).withColumn("avg_value", mean)
    season_totals = {"season_total": F.sum("total"), "season_facts": F.sum("facts")}
    return (
        with_rank(
            team_means, group_keys, ["avg_value"], "ranking", totals=season_totals
        )
        .withColumn("season_avg", col("season_total") / col("season_facts"))
        .select(*group_keys, "team_id", "facts", "avg_value", "season_avg", "ranking")
    )


def for_and_against(warehouse: Warehouse) -> DataFrame:
    """Compare team and opponent means per metric, over matches where both have a value."""
    side_cols = ["home_team_id", "away_team_id"]
    fixtures = warehouse.match.filter(col(side_cols[0]) != col(side_cols[1])).select(
        "event_id", *side_cols
    )

    def first_value(side: str) -> Column:
        side_record_id = when(
            col("team_id") == col(f"{side}_team_id"), col("stat_record_id")
        )
        return min_by("value", side_record_id).alias(f"{side}_value")

    # Matches compress so well that, without the hint, Spark would broadcast millions at two rows each.
    match_teams = fixtures.withColumn("team_id", explode(array(side_cols))).hint(
        "shuffle_hash"
    )
    # Including team_id in the join key drops other teams' facts and reduces skew from a hot match.
    paired = (
        _finite_facts(warehouse)
        .join(match_teams, ["event_id", "team_id"])
        .groupBy("event_id", "statistic_id", *side_cols)
        .agg(first_value("home"), first_value("away"))
        .dropna()
    )
    means = (
        unpivot_home_away(paired, "statistic_id", figure="value")
        .groupBy("team_id", "statistic_id")
        .agg(
            count("*").alias("match_count"),
            avg("value_for").alias("avg_for"),
            avg("value_against").alias("avg_against"),
            count_if(col("value_for") > col("value_against")).alias("matches_ahead"),
        )
    )
    with small_tasks(warehouse.spark):
        means = materialize(warehouse.with_slug(means))
    return means.select(
        "team_id", "slug", "match_count", "avg_for", "avg_against", "matches_ahead"
    )


def home_advantage_by_league(warehouse: Warehouse) -> DataFrame:
    """Return the count and mean of home and away facts per league and metric."""
    values_by_side = {
        "home": when(col("at_home"), col("value")),
        "away": when(col("away"), col("value")),
    }
    per_season = (
        warehouse.with_sides(_finite_facts(warehouse))
        .filter(col("at_home") | col("away"))
        .groupBy("season_id", "statistic_id")
        .agg(
            *[
                count(value).alias(f"{side}_count")
                for side, value in values_by_side.items()
            ],
            *[
                F.sum(value).alias(f"{side}_sum")
                for side, value in values_by_side.items()
            ],
        )
    )
    per_league = (
        per_season.join(warehouse.season.select("season_id", "league_id"), "season_id")
        .groupBy("league_id", "statistic_id")
        .agg(
            *[F.sum(f"{side}_count").alias(f"{side}_facts") for side in values_by_side],
            *[
                try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_count")).alias(
                    f"{side}_avg"
                )
                for side in values_by_side
            ],
        )
    )
    return (
        warehouse.with_slug(per_league)
        .join(warehouse.names(LEAGUE, "league"), "league_id")
        .select(
            "league_id",
            "slug",
            "league",
            "home_facts",
            "away_facts",
            "home_avg",
            "away_avg",
        )
    )


def year_over_year(warehouse: Warehouse) -> DataFrame:
    """Compare each team's yearly mean per metric with that of its previous available year.

    The year is the leading four digits of the season name. Seasons without them are excluded.
    """
    year = regexp_substr("name", lit(r"\A[0-9]{4}")).cast("int")
    season_years = warehouse.season.select(
        "season_id", year.alias("season_year")
    ).dropna()
    # Each window partition has one row per year, regardless of the team's fact count.
    year_window = Window.partitionBy("team_id", "slug").orderBy("season_year")
    return (
        _season_sums(warehouse)
        .join(season_years, "season_id")
        .groupBy("team_id", "slug", "season_year")
        .agg(
            F.sum("facts").alias("facts"),
            (F.sum("total") / F.sum("facts")).alias("avg_value"),
        )
        .withColumn("previous_year", lag("season_year").over(year_window))
        .withColumn("previous_avg", lag("avg_value").over(year_window))
    )


def metric_correlations(warehouse: Warehouse) -> DataFrame:
    """Compute pairwise team metric correlations over the team-match rows that have both values."""
    slugs = warehouse.recorded_slugs(TEAM_STAT)
    wide_df = warehouse.sheet(TEAM_STAT, slugs).drop("event_id", "team_id")
    slug_array = literal_array(slugs, "string")
    return pairwise_correlations(wide_df).select(
        slug_array[col("a")].alias("slug_a"),
        slug_array[col("b")].alias("slug_b"),
        "observations",
        "correlation",
    )
