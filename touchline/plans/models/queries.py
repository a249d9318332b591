"""Entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.models import predictions, profiles, ratings
from touchline.sources import tables
from touchline.sources.store import open_warehouse


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams by goal margin, adjusted for opponent strength."""
    return ratings.strength_ratings(open_warehouse(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each team."""
    return ratings.elo_ratings(tables.team_feed(spark, data_dir))


def match_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for held-out matches with a model trained on the rest."""
    return ratings.forecast_outcomes(open_warehouse(spark, data_dir))


def finishing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual goals with goals predicted from shots and possession."""
    return predictions.expected_goals(open_warehouse(spark, data_dir))


def impute_chances_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute chances created from a team's other metrics in the same match."""
    return predictions.impute_team_metric(open_warehouse(spark, data_dir))


def player_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every player's position with a model trained on labelled players' statistics."""
    return predictions.predict_player_positions(tables.player_feed(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by statistical profile."""
    return profiles.similar_players(open_warehouse(spark, data_dir))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six playing roles."""
    return profiles.player_roles(open_warehouse(spark, data_dir))


def team_style_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project teams onto two principal components of playing style."""
    return profiles.style_components(open_warehouse(spark, data_dir))
