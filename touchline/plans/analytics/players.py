"""Player comparisons within a season. Players are keyed by id, regardless of team or name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, posexplode, struct, when

from touchline.functions.cells import column
from touchline.functions.numeric import is_finite
from touchline.operators.keyed import top_k_per_group
from touchline.operators.ordered import with_rank
from touchline.schema import PLAYER, PLAYER_STAT
from touchline.session import small_tasks
from touchline.warehouse import Warehouse

SCOUTING_SLUGS = ("score", "assists", "shots_total", "chances_created", "tackles")


def season_leaderboards(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top `k` players by total for each season and metric.

    Only players in the player table are included. Totals are rounded to six decimal places, and
    ties are broken by the lower player id.
    """
    totals = (
        warehouse.with_season(warehouse.player_stat.filter(is_finite("value")))
        .groupBy("season_id", "statistic_id", "player_id")
        .agg(F.round(F.sum("value"), 6).alias("total"))
        .join(warehouse.names(PLAYER, "player"), "player_id")
    )
    order_by = [desc("total"), "player_id"]
    leaders = top_k_per_group(
        totals, ["season_id", "statistic_id"], order_by, k, "place"
    )
    return warehouse.with_slug(leaders).select(
        "season_id", "slug", "place", "player_id", "player", "total"
    )


def per_90_percentiles(
    warehouse: Warehouse,
    slugs: Sequence[str] = SCOUTING_SLUGS,
    min_minutes: float = 450,
) -> DataFrame:
    """Return per-90-minute rates and season percentiles for players with at least `min_minutes`.

    The percentile is the fraction of the season's qualifying players at or below the rate. Minutes
    count only for matches that have the metric, so missing values are never treated as zero.
    """
    match_stats = warehouse.sheet(PLAYER_STAT, ["minutes_played", *slugs])
    appearances = warehouse.with_season(
        match_stats.filter(col("minutes_played") > 0).hint("merge")
    )

    def sum_minutes_and_metric(value: Column) -> Column:
        return struct(
            F.sum(when(value.isNotNull(), col("minutes_played"))), F.sum(value)
        )

    # Aggregate all of a player's metrics in one row, then explode to one row per metric.
    metric_sums = array([sum_minutes_and_metric(column(slug)) for slug in slugs])
    group_cols = ["season_id", "index"]
    rates = (
        appearances.groupBy("season_id", "player_id")
        .agg(
            metric_sums.cast(
                "array<struct<minutes_played double, total double>>"
            ).alias("sums")
        )
        .select("season_id", "player_id", posexplode("sums").alias("index", "own"))
        .select(*group_cols, "player_id", "own.*")
        .filter(col("minutes_played") >= min_minutes)
        .withColumn("per_90", 90 * col("total") / col("minutes_played"))
    )
    with small_tasks(warehouse.spark):
        ranked = with_rank(
            rates, group_cols, ["per_90"], "rank", totals={"count": count("*")}
        )
    return ranked.select(
        "season_id",
        lit(list(slugs))[col("index")].alias("slug"),
        "player_id",
        "minutes_played",
        "total",
        "per_90",
        ((col("count") - col("rank") + 1) / col("count")).alias("percentile"),
    )
