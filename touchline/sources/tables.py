"""Readers for input tables stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

DELIVERIES_SCHEMA = "file_id bigint, feed string, content string"
DELETE_REQUESTS_SCHEMA = "request_id bigint, target_kind string, target_id string"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def team_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw team feed, merging file schemas because the metric columns can vary."""
    return spark.read.parquet(table_path(input_dir, "team_feed"), mergeSchema=True)


def player_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw player feed, merging file schemas because the metric columns can vary."""
    return spark.read.parquet(table_path(input_dir, "player_feed"), mergeSchema=True)


def read_feeds(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw team and player feeds."""
    return team_feed(spark, input_dir), player_feed(spark, input_dir)


def lineups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw lineups for the latest matches. They have no metric columns."""
    return spark.read.parquet(table_path(input_dir, "lineups"))


def csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the delivered CSV files, one unparsed file per row, numbered in arrival order."""
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(
        table_path(input_dir, "csv_files")
    )


def delete_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the warehouse delete requests, one row per request and target id."""
    return spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        table_path(input_dir, "delete_requests")
    )


def read_feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream a raw feed from a landing directory of Parquet files.

    The schema is inferred from the files present at startup; restart to pick up new metrics.
    """
    schema = spark.read.parquet(landing_dir, mergeSchema=True).schema
    return spark.readStream.schema(schema).parquet(landing_dir)
