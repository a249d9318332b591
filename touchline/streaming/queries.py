"""Queries that replay input tables through the streaming jobs, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from touchline.feeds import ARRIVAL_COLUMNS, FEEDS
from touchline.schema import PLAYER_STAT
from touchline.sources import tables
from touchline.sources.store import open_warehouse, create_scratch_store
from touchline.streaming import facts, loading, monitors
from touchline.streaming.replay import replay


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into an empty store and return totals and pending row counts per table."""
    store = replay(
        create_scratch_store(spark),
        loading.load_job,
        *tables.read_feeds(spark, data_dir)
    )
    pending_count = loading.waiting_rows(store).read().count()
    pending_col = when(col("table_name") == PLAYER_STAT.name, pending_count).otherwise(
        0
    )
    return (
        store.warehouse()
        .totals()
        .withColumn("waiting_rows", pending_col.cast("bigint"))
    )


def stream_team_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated team facts, keeping the first numeric value received for each."""
    store = replay(
        create_scratch_store(spark),
        facts.team_facts_job,
        tables.team_feed(spark, data_dir),
    )
    return store.read(facts.TEAM_FACTS)


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running goal and assist totals per player and team."""
    job_factory = partial(
        facts.player_totals_job, players=open_warehouse(spark, data_dir).player
    )
    feed_df = tables.player_feed(spark, data_dir).select(*facts.TOTALS_INPUT_COLUMNS)
    return facts.player_totals(
        replay(create_scratch_store(spark), job_factory, feed_df)
    ).read()


def stream_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match results, each emitted once both the home and away rows have arrived."""
    feed_df = tables.team_feed(spark, data_dir).select(*facts.RESULTS_INPUT_COLUMNS)
    return replay(create_scratch_store(spark), facts.match_results_job, feed_df).read(
        facts.MATCH_RESULTS
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, null-key and late row counts per feed and send date."""
    raw_feeds = zip(FEEDS, tables.read_feeds(spark, data_dir))
    feeds = [
        feed_df.select(*ARRIVAL_COLUMNS, *feed_spec.key)
        for feed_spec, feed_df in raw_feeds
    ]
    store = replay(create_scratch_store(spark), monitors.feed_health_job, *feeds)
    return store.read(monitors.FEED_HEALTH).select(
        "feed", "sent_day", *monitors.HEALTH_COUNT_COLUMNS
    )


def stream_metric_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that incoming CSV files add to a copy of the catalog."""
    files_df = tables.csv_files(spark, data_dir)
    store = create_scratch_store(spark, clone_of=data_dir)
    store = replay(store, monitors.metric_discovery_job, files_df, order="file_id")
    return store.read(monitors.DISCOVERED_METRICS)
