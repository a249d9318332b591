"""The nine standard reports. Each works for any metric in the catalog.

Facts are not deduplicated. Reports that group by name merge entities that share a name. Facts are
always aggregated by id before joining names, so the joins process one row per team or player.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from touchline.functions.numeric import round_numeric
from touchline.operators.keyed import top_k_rows
from touchline.operators.ordered import with_rank
from touchline.schema import PLAYER, PLAYER_STAT, TEAM, TEAM_STAT
from touchline.warehouse import Warehouse


def _subtotal(prefix: str, value: Column | str = "value") -> list[Column]:
    """Return the partial sum and count that `_mean` uses to average across merged groups."""
    return [F.sum(value).alias(f"{prefix}_sum"), count(value).alias(f"{prefix}_count")]


def _mean(prefix: str) -> Column:
    return try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count"))


def _side_subtotals(
    warehouse: Warehouse, slugs: Sequence[str], group_key: str
) -> DataFrame:
    facts_df = warehouse.with_sides(warehouse.facts(TEAM_STAT, slugs))
    return facts_df.groupBy(group_key).agg(
        count("*").alias("facts"),
        *_subtotal("home", when(col("at_home"), col("value"))),
        *_subtotal("away", when(col("away"), col("value"))),
    )


def _side_means() -> list[Column]:
    return [
        round_numeric(_mean(side)).alias(f"{side}_avg") for side in ("home", "away")
    ]


def _metric_names(warehouse: Warehouse) -> DataFrame:
    return warehouse.metric.select("statistic_id", col("display_name").alias("metric"))


def list_metrics(warehouse: Warehouse) -> DataFrame:
    """List the catalog's metrics and whether each has team facts, player facts, both or none."""

    def get_used_metrics(facts_df: DataFrame, label: str) -> DataFrame:
        return facts_df.select("statistic_id").distinct().withColumn(label, lit(label))

    both_label = when(col("team").isNotNull() & col("player").isNotNull(), "both")
    return (
        warehouse.metric.join(
            get_used_metrics(warehouse.team_stat, "team"), "statistic_id", "left"
        )
        .join(get_used_metrics(warehouse.player_stat, "player"), "statistic_id", "left")
        .withColumn("applies_to", coalesce(both_label, "team", "player", lit("none")))
        .drop("team", "player")
    )


def top_teams(warehouse: Warehouse, slug: str = "score", k: int = 10) -> DataFrame:
    """Return the top `k` metric totals by team name."""
    totals_df = (
        warehouse.facts(TEAM_STAT, [slug])
        .groupBy("team_id")
        .agg(F.sum("value").alias("total"))
        .join(warehouse.names(TEAM, "team"), "team_id")
        .groupBy("team")
        .agg(F.sum("total").alias("total"))
    )
    return top_k_rows(totals_df, "total", ["team"], k)


def top_players(warehouse: Warehouse, slug: str = "score", k: int = 10) -> DataFrame:
    """Return the top `k` metric totals by player name and team name.

    A player who transferred has a separate total for each team.
    """
    totals_df = (
        warehouse.facts(PLAYER_STAT, [slug])
        .groupBy("player_id", "team_id")
        .agg(F.sum("value").alias("total"))
        .join(warehouse.names(PLAYER, "player"), "player_id")
        .join(warehouse.names(TEAM, "team"), "team_id")
        .groupBy("player", "team")
        .agg(F.sum("total").alias("total"))
    )
    return top_k_rows(totals_df, "total", ["player", "team"], k)


def team_home_away(
    warehouse: Warehouse, slug: str = "ball_possession", fact_count_threshold: int = 5
) -> DataFrame:
    """Return home and away means for team names with more than `fact_count_threshold` facts.

    Facts count towards the threshold regardless of side.
    """
    return (
        _side_subtotals(warehouse, [slug], "team_id")
        .join(warehouse.names(TEAM, "team"), "team_id")
        .groupBy("team")
        .agg(F.sum("facts").alias("facts"), *_side_means())
        .filter(col("facts") > fact_count_threshold)
        .drop("facts")
        .orderBy(desc_nulls_last("home_avg"), asc_nulls_last("team"))
    )


def home_advantage(
    warehouse: Warehouse, slugs: Sequence[str] = ("shots_total", "ball_possession")
) -> DataFrame:
    """Return the overall home and away means per metric display name."""
    return (
        _side_subtotals(warehouse, slugs, "statistic_id")
        .join(_metric_names(warehouse), "statistic_id")
        .groupBy("metric")
        .agg(*_side_means())
        .orderBy("metric")
    )


def player_summary(warehouse: Warehouse, player_id: str) -> DataFrame:
    """Return a player's total and fact count per metric display name, across all their teams."""
    return (
        warehouse.player_stat.filter(col("player_id") == player_id)
        .groupBy("statistic_id")
        .agg(*_subtotal("value"))
        .join(_metric_names(warehouse), "statistic_id")
        .groupBy("metric")
        .agg(
            F.sum("value_sum").alias("total"),
            F.sum("value_count").alias("matches_with_data"),
        )
        .orderBy(desc("total"), "metric")
    )


def team_ranking(warehouse: Warehouse, slug: str = "chances_created") -> DataFrame:
    """Rank all teams, grouped by id, on their unrounded mean for a metric."""
    means_df = (
        warehouse.facts(TEAM_STAT, [slug])
        .groupBy("team_id")
        .agg(avg("value").alias("mean"))
        .join(warehouse.names(TEAM, "team"), "team_id")
    )
    return (
        with_rank(means_df, [], ["mean"], "ranking")
        .select("team_id", "team", round_numeric("mean").alias("avg_value"), "ranking")
        .orderBy("ranking", "team_id")
    )


def teams_above_average(warehouse: Warehouse, slug: str = "score") -> DataFrame:
    """Return team names whose mean exceeds the metric's mean over all facts, and the difference."""
    subtotals_df = (
        warehouse.facts(TEAM_STAT, [slug]).groupBy("team_id").agg(*_subtotal("value"))
    )
    team_avg = col("own")
    global_avg = col("overall")
    return (
        subtotals_df.join(warehouse.names(TEAM, "team"), "team_id")
        .groupBy("team")
        .agg(_mean("value").alias("own"))
        .withColumn("overall", subtotals_df.agg(_mean("value")).scalar())
        .filter(team_avg > global_avg)
        .select(
            "team",
            round_numeric(team_avg).alias("team_avg"),
            round_numeric(global_avg).alias("global_avg"),
            round_numeric(team_avg - global_avg).alias("difference"),
        )
        .orderBy(desc("difference"), asc_nulls_last("team"))
    )
