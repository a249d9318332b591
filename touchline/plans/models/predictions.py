"""Regression and classification models on match statistics, with held-out rows for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from touchline.feeds import (
    POSITIONS,
    metric_columns,
    parse_feed_columns,
    most_frequent_position,
)
from touchline.functions.cells import column
from touchline.functions.numeric import is_finite
from touchline.operators.frames import spread
from touchline.plans.models.training import fit_class_model, fit_count_model, held_out
from touchline.schema import TEAM_STAT
from touchline.sources.scratch import materialize
from touchline.warehouse import Warehouse

EXPECTED_GOALS_FEATURES = ("shots_total", "shots_on_target", "ball_possession")


def expected_goals(warehouse: Warehouse) -> DataFrame:
    """Return actual goals and goals predicted from shots and possession, per match and team."""
    stats = materialize(
        warehouse.sheet(TEAM_STAT, ["score", *EXPECTED_GOALS_FEATURES]).dropna()
    )
    is_test = held_out("event_id")
    return stats.select(
        "event_id",
        "team_id",
        is_test.alias("held_out"),
        col("score").alias("goals"),
        fit_count_model(stats.filter(~is_test), EXPECTED_GOALS_FEATURES, "score").alias(
            "predicted_goals"
        ),
    )


def impute_team_metric(
    warehouse: Warehouse, slug: str = "chances_created"
) -> DataFrame:
    """Impute one metric from all the others, returning the `estimate` and any `observed` value."""
    feature_slugs = [
        name for name in warehouse.recorded_slugs(TEAM_STAT) if name != slug
    ]
    input_cols = [f"input_{index}" for index in range(len(feature_slugs))]
    wide_df = warehouse.sheet(TEAM_STAT, [slug, *feature_slugs])
    stats = wide_df.toDF("event_id", "team_id", "observed", *input_cols)
    stats = materialize(stats.filter(coalesce(*input_cols, lit(None)).isNotNull()))
    is_test = held_out("event_id")
    train_df = stats.filter(~is_test & col("observed").isNotNull())
    return stats.select(
        "event_id",
        "team_id",
        "observed",
        is_test.alias("held_out"),
        fit_count_model(train_df, input_cols, "observed").alias("estimate"),
    )


def _log_scale(value: Column) -> Column:
    return when(is_finite(value), log1p(greatest(value, lit(0.0))))


def predict_player_positions(player_feed: DataFrame) -> DataFrame:
    """Return each player's most frequent position (`label`) and the one `predicted` from stats.

    Each metric yields two features: the player's mean on a log scale, which dampens data entry
    errors, and the share of rows in which it is recorded, which helps identify goalkeepers.
    """
    slugs = metric_columns(player_feed)
    log_values = {
        f"value_{index}": _log_scale(column(slug)) for index, slug in enumerate(slugs)
    }
    players = materialize(
        parse_feed_columns(
            spread(player_feed, "line_id"), "player_id", "position", *slugs
        )
        .dropna(subset=["player_id"])
        .withColumns(log_values)
        .groupBy("player_id")
        .agg(
            most_frequent_position().alias("label"),
            *[
                coalesce(avg(name), lit(0.0)).alias(f"{name}_mean")
                for name in log_values
            ],
            *[(count(name) / count("*")).alias(f"{name}_share") for name in log_values],
        )
    )
    features = [col(name) for name in players.columns[2:]] or [lit(0.0)]
    is_test = held_out("player_id")
    train_df = players.filter(~is_test & col("label").isNotNull())
    scores = fit_class_model(train_df, features, "label", POSITIONS)
    candidates = [
        struct(score.alias("score"), lit(n).alias("name"))
        for n, score in scores.items()
    ]
    predicted = greatest(*candidates)["name"].alias("predicted")
    return players.select("player_id", "label", is_test.alias("held_out"), predicted)
