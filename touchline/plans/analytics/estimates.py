"""Estimates with known error bounds: distinct counts, quantiles and confidence intervals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pandas_udf,
    percentile,
    percentile_approx,
    posexplode,
    try_divide,
    xxhash64,
)

from touchline.plans.analytics.results import match_results
from touchline.sources.scratch import materialize
from touchline.sources.store import Store
from touchline.warehouse import Warehouse

PLAYER_SKETCHES = "season_player_sketches"

# 2^14 registers give a standard error of 0.8 percent, in at most 16 kB per season.
_HLL_LG_CONFIG_K = 14


def store_player_sketches(warehouse: Warehouse, store: Store) -> None:
    """Store a HyperLogLog sketch of each season's players. Any set of seasons can be merged."""
    appearances = (
        warehouse.player_stat.groupBy("event_id", "player_id").count().dropna()
    )
    by_season = warehouse.with_season(appearances).groupBy("season_id")
    # Hash the ids first because the sketch ignores empty strings.
    sketches = by_season.agg(
        F.sum("count").alias("facts"),
        hll_sketch_agg(xxhash64("player_id"), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    leagues = warehouse.season.select("season_id", "league_id").dropna()
    store.commit(replace={PLAYER_SKETCHES: sketches.join(leagues, "season_id")})


def estimate_distinct_players(store: Store) -> DataFrame:
    """Estimate distinct players per season, per league and overall, using only stored sketches."""
    levels = lit(["season", "league", "all"])
    return (
        store.read(PLAYER_SKETCHES)
        .rollup("league_id", "season_id")
        .agg(
            levels[bit_count(grouping_id())].alias("level"),
            F.sum("facts").alias("facts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
        .where(col("facts") > 0)
        .select("level", "league_id", "season_id", "facts", "players")
    )


def metric_quantiles(warehouse: Warehouse, rank_error: float = 0.0005) -> DataFrame:
    """Return each metric's exact min and max and approximate median, 90th and 99th percentiles."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "value", list(quantiles.values()), round(1 / rank_error)
    )
    summary = (
        warehouse.finite_facts()
        .groupBy("table_name", "statistic_id")
        .agg(
            F.count("*").alias("facts"),
            F.min("value").alias("min_value"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("value").alias("max_value"),
        )
    )
    return warehouse.with_slug(summary).select(
        "table_name", "slug", "facts", "min_value", *quantiles, "max_value"
    )


def home_advantage_intervals(
    warehouse: Warehouse, num_resamples: int = 500
) -> DataFrame:
    """Return each league's mean home goal margin with a 95 percent bootstrap confidence interval.

    Uses the Poisson bootstrap, which gives each result a Poisson(1) weight in each resample, so no
    task needs a whole league. The n results with the same margin have a combined Poisson(n)
    weight, so only the histogram of margins is resampled. Seeds are derived from the data to keep
    reruns deterministic.
    """

    @pandas_udf("array<bigint>")
    def sample_weights(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = (np.random.default_rng(int(seed) % 2**64) for seed in seeds)
        return pd.Series(
            [rng.poisson(n, num_resamples) for rng, n in zip(generators, counts)]
        )

    margin = col("margin")
    count = col("count")
    weight = col("weight")
    histogram = materialize(
        match_results(warehouse)
        .groupBy("season_id", (col("home_goals") - col("away_goals")).alias("margin"))
        .count()
        .join(warehouse.season.select("season_id", "league_id").dropna(), "season_id")
        .groupBy("league_id", "margin")
        .agg(F.sum(count).alias("count"))
    )
    weights = posexplode(sample_weights(count, xxhash64("league_id", margin)))
    percentiles = (
        histogram.select("league_id", margin, weights.alias("resample", "weight"))
        .groupBy("league_id", "resample")
        .agg(try_divide(F.sum(margin * weight), F.sum(weight)).alias("mean"))
        .groupBy("league_id")
        .agg(percentile("mean", [0.025, 0.975]).alias("ends"))
    )
    observed = histogram.groupBy("league_id").agg(
        F.sum(count).alias("match_count"),
        (F.sum(margin * count) / F.sum(count)).alias("mean_margin"),
        F.min(margin).alias("lowest"),
        F.max(margin).alias("highest"),
    )
    bounds = [
        least(greatest(col("ends")[index], "lowest"), "highest").alias(name)
        for index, name in enumerate(["margin_low", "margin_high"])
    ]
    intervals = observed.join(percentiles, "league_id")
    return intervals.select("league_id", "match_count", "mean_margin", *bounds)
