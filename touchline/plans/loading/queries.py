"""Loading jobs over a directory of input tables. Jobs that write use a new scratch store."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline.feeds import PLAYER_FEED, TEAM_FEED, parse_feed_columns
from touchline.functions.numeric import finite_or_null
from touchline.operators.frames import (
    map_concurrently,
    create_local_df,
    spread,
    union_labelled,
)
from touchline.plans.loading import dimensions, facts
from touchline.plans.loading.backfill import backfill_facts
from touchline.plans.loading.deliveries import load_deliveries
from touchline.plans.loading.preview import rank_teams_from_csv
from touchline.schema import FACT_TABLES, PARENT_TABLES, TABLES, TEAM_STAT, Table
from touchline.sources import deliveries, tables
from touchline.sources.scratch import materialize, new_scratch_path
from touchline.sources.store import Store, open_warehouse, create_scratch_store
from touchline.warehouse import Warehouse


def _team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_columns(tables.team_feed(spark, data_dir), *TEAM_FEED.required)


def _player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_columns(
        tables.player_feed(spark, data_dir), *PLAYER_FEED.required
    )


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-missing cell in the readable CSV deliveries as a string."""
    return deliveries.cells(tables.csv_files(spark, data_dir))


def dim_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league dimension from the team feed."""
    return dimensions.build_leagues(_team_rows(spark, data_dir))


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension from the team feed, keeping the first name and league seen."""
    return dimensions.build_seasons(_team_rows(spark, data_dir))


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from both feeds, preferring names from the team feed."""
    return dimensions.teams(_team_rows(spark, data_dir), _player_rows(spark, data_dir))


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from the player feed, keeping the earliest name per player."""
    return dimensions.players(_player_rows(spark, data_dir))


def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match dimension from the team feed, with the season and home and away teams."""
    return dimensions.matches(_team_rows(spark, data_dir))


def backfill_player_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill player facts for existing matches and return the added facts."""
    store = create_scratch_store(spark, clone_of=data_dir)
    return backfill_facts(store, tables.player_feed(spark, data_dir), PLAYER_FEED)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing fact tables, twice to check idempotency, and return column metadata."""
    source = open_warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(append={table.name: source[table] for table in PARENT_TABLES})
    for _ in range(2):
        Store(spark, store.root).create()

    warehouse = Store(spark, store.root).warehouse()
    row_counts = warehouse.row_counts()
    columns = [
        (table.name, name, ordinal, data_type, row_counts[table])
        for table in TABLES
        for ordinal, (name, data_type) in enumerate(warehouse[table].dtypes, start=1)
    ]
    return create_local_df(
        spark,
        columns,
        "table_name string, column_name string, ordinal int, data_type string, row_count bigint",
    )


def _get_added_facts(before: Warehouse, after: Warehouse) -> Warehouse:
    """Return the added facts, identified by IDs above each table's previous maximum."""
    added_facts = {
        table: after[table].filter(col(table.primary_key) > before.last_id(table))
        for table in FACT_TABLES
    }
    return Warehouse.from_frames(after.spark, added_facts)


class _LoadInterrupted(Exception):
    """Raised to simulate an interrupted load."""


def _stop_after_team_facts(committed_tables: Sequence[Table]) -> None:
    if TEAM_STAT in committed_tables:
        raise _LoadInterrupted


def load_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV deliveries into a warehouse copy and summarise added facts by table and metric."""
    store = create_scratch_store(spark, clone_of=data_dir)
    before = store.warehouse()
    load_deliveries(store, tables.csv_files(spark, data_dir))
    after = store.warehouse()
    added_facts = _get_added_facts(before, after)
    summary_df = (
        union_labelled(
            "table_name", {table.name: added_facts[table] for table in FACT_TABLES}
        )
        .groupBy("table_name", "statistic_id")
        .agg(
            count("*").alias("facts_added"),
            F.sum(finite_or_null("value")).alias("added_total"),
        )
    )
    return after.with_slug(summary_df).select(
        "table_name", "slug", "facts_added", "added_total"
    )
