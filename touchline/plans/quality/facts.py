"""Reconciliation, coverage and outlier checks for stored facts that violate no constraint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    stddev_pop,
    try_divide,
    xxhash64,
)

from touchline.functions.numeric import is_finite
from touchline.operators.frames import union_all
from touchline.operators.keyed import first_per_key
from touchline.schema import FACT_TABLES, PLAYER_STAT, TEAM_STAT, Table
from touchline.sources.scratch import materialize
from touchline.warehouse import Warehouse


def reconcile(
    warehouse: Warehouse,
    slugs: Sequence[str] = ("score", "shots_total", "chances_created"),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find matches where a team's metric value differs from the sum of its players' values."""

    def deduplicate_facts(table: Table) -> DataFrame:
        facts = warehouse.facts(table, slugs).filter(is_finite("value"))
        valid_facts = facts.dropna(subset=table.natural_key).drop("slug")
        return first_per_key(valid_facts, table.natural_key, "stat_record_id")

    key = TEAM_STAT.natural_key
    teams = deduplicate_facts(TEAM_STAT).select(*key, col("value").alias("team_value"))
    players = (
        deduplicate_facts(PLAYER_STAT)
        .groupBy(key)
        .agg(F.sum("value").alias("player_total"), count("*").alias("players"))
    )
    diffs = teams.join(players, key).withColumn(
        "gap", col("team_value") - col("player_total")
    )
    return warehouse.with_slug(diffs.filter(F.abs("gap") > tolerance)).select(
        "event_id", "team_id", "slug", "team_value", "player_total", "players", "gap"
    )


def metric_coverage(warehouse: Warehouse, bucket_size: int = 1000) -> DataFrame:
    """Count the matches with data for every season and metric, including zero counts.

    The metric catalog is joined to the seasons in hash buckets of about `bucket_size` metrics, so
    the join scales to any catalog size.
    """
    fact_keys = union_all(
        warehouse[table].select(
            "event_id", "statistic_id", lit(table is TEAM_STAT).alias("of_team")
        )
        for table in FACT_TABLES
    )
    per_match = fact_keys.groupBy("event_id", "statistic_id").agg(
        bool_or("of_team").alias("team"), bool_or(~col("of_team")).alias("player")
    )
    observed = (
        warehouse.with_season(per_match)
        .groupBy("season_id", "statistic_id")
        .agg(
            count_if("team").alias("with_team_facts"),
            count_if("player").alias("with_player_facts"),
            count("*").alias("with_either"),
        )
    )
    num_buckets = warehouse.metric.count() // bucket_size + 1
    bucket = pmod(xxhash64("statistic_id"), lit(num_buckets)).alias("block")
    catalog = warehouse.metric.groupBy(bucket).agg(
        collect_set("statistic_id").alias("ids")
    )
    expected = (
        warehouse.match.filter(col("season_id").isNotNull())
        .groupBy("season_id")
        .agg(count("*").alias("match_count"))
        .withColumn("block", explode(sequence(lit(0), lit(num_buckets - 1))))
        .join(materialize(catalog), "block")
        .select("season_id", "match_count", explode("ids").alias("statistic_id"))
    )
    coverage = expected.join(observed, ["season_id", "statistic_id"], "left").fillna(0)
    return warehouse.with_slug(coverage).select(
        "season_id",
        "slug",
        "match_count",
        "with_team_facts",
        "with_player_facts",
        (col("with_either") / col("match_count")).alias("coverage"),
    )


def find_outliers(warehouse: Warehouse, z_threshold: float = 6.0) -> DataFrame:
    """Find finite facts whose absolute z-score, per table and metric, exceeds `z_threshold`."""
    facts = warehouse.finite_facts()
    key = ["table_name", "statistic_id"]
    stats = facts.groupBy(key).agg(
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    valid_stats = stats.filter(
        col("varies") & is_finite("deviation") & is_finite("mean")
    )
    # Materialize so Spark sees this is small enough to broadcast and avoids shuffling the facts.
    metric_stats = materialize(valid_stats.join(warehouse.metric, "statistic_id"))
    z_score = try_divide(col("value") - col("mean"), col("deviation"))
    return (
        facts.join(metric_stats, key)
        .select(
            "table_name", "stat_record_id", "slug", "value", z_score.alias("z_score")
        )
        .filter(F.abs("z_score") > z_threshold)
    )
