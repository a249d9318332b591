"""Opponent-adjusted team ratings and match outcome forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    exp,
    greatest,
    least,
    lit,
    min_by,
    signum,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from touchline.feeds import SIDES, parse_feed_columns
from touchline.functions.numeric import is_finite
from touchline.operators.comparisons import fit_ridge_ratings
from touchline.operators.frames import create_local_df, union_all
from touchline.plans.analytics.results import unpivot_home_away, match_results, outcome
from touchline.plans.models.training import fit_class_model, held_out
from touchline.sources.scratch import materialize
from touchline.warehouse import Warehouse

OUTCOMES = ("home", "draw", "away")

_FORECAST_PENALTY = 10.0


def _pairwise_comparisons(results: DataFrame) -> DataFrame:
    margin = col("home_goals") - col("away_goals")
    return results.withColumns(
        {"a": col("home_team_id"), "b": col("away_team_id"), "margin": margin}
    )


def strength_ratings(
    warehouse: Warehouse,
    baseline: float = 100.0,
    penalty: float = 5.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit rating differences to goal margins by ridge regression, shrinking towards `baseline`."""
    ratings = fit_ridge_ratings(
        _pairwise_comparisons(match_results(warehouse)), penalty, tolerance
    )
    return ratings.select(
        col("node").alias("team_id"),
        col("comparisons").alias("match_count"),
        (col("rating") + baseline).alias("rating"),
    )


def forecast_outcomes(warehouse: Warehouse, max_margin: float = 4.0) -> DataFrame:
    """Predict home win, draw and away win probabilities for each held-out match.

    Ratings are fitted on the training matches, and unseen teams get the average rating. Logistic
    regression then maps the rating gap to probabilities. Goal margins are clipped to `max_margin`
    to limit the influence of lopsided results and data entry errors.
    """
    margin = greatest(least("margin", lit(max_margin)), lit(-max_margin))
    results = materialize(
        _pairwise_comparisons(match_results(warehouse)).select(
            "event_id", "a", "b", margin.alias("margin"), outcome().alias("outcome")
        )
    )
    is_test = held_out("event_id")
    ratings = fit_ridge_ratings(
        results.filter(~is_test), _FORECAST_PENALTY, tolerance=0.1
    )
    joined = results
    for team in "ab":
        joined = joined.join(
            ratings.toDF(team, f"matches_{team}", f"rating_{team}"), team, "left"
        )

    # A training result leaks into its own teams' ratings, overstating how predictive their gap is.
    # Correcting for its leverage approximates the leave-one-out gap.
    gap = col("rating_a") - col("rating_b")
    leverage = sum(1 / (col(f"matches_{team}") + _FORECAST_PENALTY) for team in "ab")
    adjusted = when(is_test, gap).otherwise(
        (gap - leverage * col("margin")) / (1 - leverage)
    )
    gaps = materialize(
        joined.fillna(0).select("event_id", "outcome", adjusted.alias("gap"))
    )

    scores = fit_class_model(gaps.filter(~is_test), [col("gap")], "outcome", OUTCOMES)
    max_score = greatest(*scores.values())
    odds = {
        name: exp(greatest(score - max_score, lit(-20.0)))
        for name, score in scores.items()
    }
    probabilities = [
        (odds[name] / sum(odds.values())).alias(f"p_{name}") for name in OUTCOMES
    ]
    return gaps.filter(is_test).select("event_id", "outcome", *probabilities)


def _dated_results(team_feed: DataFrame) -> DataFrame:
    """Build results from each match's first complete home and away rows, dated by the home row."""
    parsed = parse_feed_columns(
        team_feed, "event_id", "team_id", "team_qualifier", "sent_at", "score"
    )
    row = struct("team_id", "score", "sent_at")
    first_per_side = [
        min_by(row, when(col("team_qualifier") == side, col("line_id"))).alias(side)
        for side in SIDES
    ]
    return (
        parsed.dropna()
        .filter(is_finite("score"))
        .groupBy("event_id")
        .agg(*first_per_side)
        .filter(col("home.team_id") != col("away.team_id"))
        .select(
            trunc(to_date("home.sent_at"), "month").alias("month_start"),
            *[col(f"{side}.team_id").alias(f"{side}_team_id") for side in SIDES],
            *[col(f"{side}.score").alias(f"{side}_goals") for side in SIDES],
        )
    )


def elo_ratings(
    team_feed: DataFrame, initial_rating: float = 1500.0, k_factor: float = 32.0
) -> DataFrame:
    """Compute each team's Elo rating after every calendar month in which it played.

    All matches in a month use the ratings from its start, and a rating changes by `k_factor` times
    the team's mean residual (actual minus expected points). Months are processed sequentially,
    each as one distributed job.
    """
    points = (signum(col("goals_for") - col("goals_against")) + 1) / 2
    matchups = materialize(
        unpivot_home_away(_dated_results(team_feed), "month_start")
        .groupBy(unix_date("month_start").alias("month"), "team_id", "opponent_id")
        .agg(count("*").alias("matches"), F.sum(points).alias("points")),
        partition_by=["month"],
    )
    team_elo, opponent_elo = (
        coalesce(name, lit(float(initial_rating)))
        for name in ("rating", "opponent_rating")
    )
    residual = col("points") - col("matches") / (
        1 + F.pow(10.0, (opponent_elo - team_elo) / 400)
    )
    delta = coalesce(k_factor * F.sum("surprise") / F.sum("matches"), lit(0.0))

    schema = "team_id string, month_start date, match_count bigint, rating double"
    history = [create_local_df(team_feed.sparkSession, [], schema)]
    for (month,) in sorted(matchups.select("month").distinct().collect()):
        ratings = history[-1].select("team_id", "rating")
        residuals = (
            matchups.filter(col("month") == month)
            .join(ratings.toDF("opponent_id", "opponent_rating"), "opponent_id", "left")
            .join(ratings, "team_id", "left")
            .select("team_id", "month", "matches", residual.alias("surprise"))
        )
        updated_ratings = (
            union_all([residuals, ratings])
            .groupBy("team_id")
            .agg(
                date_from_unix_date(F.max("month")).alias("month_start"),
                F.sum("matches").alias("match_count"),
                (coalesce(F.max("rating"), lit(float(initial_rating))) + delta).alias(
                    "rating"
                ),
            )
        )
        history.append(materialize(updated_ratings))
    return union_all(history).filter(col("match_count").isNotNull())
