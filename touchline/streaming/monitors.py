"""Streaming monitors for daily feed health and new metric discovery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, to_date, when

from touchline.feeds import FEEDS, read_cell
from touchline.operators.frames import union_labelled
from touchline.operators.ordered import (
    running_max,
    with_position,
    with_running_aggregates,
)
from touchline.plans.loading.catalog import new_entries
from touchline.schema import METRIC
from touchline.sources import deliveries as csv
from touchline.sources.store import Store
from touchline.streaming.runner import Changes, StreamJob

FEED_HEALTH = "feed_health"
DISCOVERED_METRICS = "discovered_metrics"

HEALTH_COUNT_COLUMNS = ("row_count", "keyless_rows", "late_rows")


def feed_health_job(
    store: Store,
    team_feed: DataFrame,
    player_feed: DataFrame,
    late_after: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Build a job that counts total, null-key and late rows per feed and send date.

    A row is late if an earlier line of its feed was sent more than `late_after` after it. This
    acts as a per-row watermark. Spark's built-in watermark only advances between micro-batches
    and drops late rows, so using it would make the counts depend on batch boundaries.
    """
    feeds = {}
    for feed_spec, raw_df in zip(FEEDS, (team_feed, player_feed)):
        event_id, entity_id = map(read_cell, feed_spec.key)
        has_null_key = event_id.isNull() | entity_id.isNull()
        feeds[feed_spec.name] = raw_df.select(
            "line_id", "sent_at", has_null_key.alias("keyless")
        )

    def update_health_counts(batch_df: DataFrame) -> Changes:
        ordered_df = with_position(batch_df, ["feed", "line_id"])
        df = with_running_aggregates(
            ordered_df, ["feed"], {"newest": running_max("sent_at")}
        )
        existing_df = store.read(FEED_HEALTH) if FEED_HEALTH in store else None
        if existing_df is not None:
            prev_max_df = existing_df.groupBy("feed").agg(
                F.max("latest_sent_at").alias("newest_before")
            )
            df = df.join(prev_max_df, "feed", "left")
            df = df.withColumn("newest", greatest("newest", "newest_before"))
        is_late = col("sent_at") + late_after < col("newest")
        counts_df = df.select(
            "feed",
            to_date("sent_at").alias("sent_day"),
            lit(1).alias("row_count"),
            col("keyless").cast("int").alias("keyless_rows"),
            when(is_late, 1).otherwise(0).alias("late_rows"),
            col("sent_at").alias("latest_sent_at"),
        )
        daily_counts_df = (
            (counts_df if existing_df is None else counts_df.unionByName(existing_df))
            .groupBy("feed", "sent_day")
            .agg(
                *[F.sum(name).alias(name) for name in HEALTH_COUNT_COLUMNS],
                F.max("latest_sent_at").alias("latest_sent_at"),
            )
        )
        return Changes(replace={FEED_HEALTH: daily_counts_df})

    return StreamJob(
        store, FEED_HEALTH, union_labelled("feed", feeds), update_health_counts
    )


def metric_discovery_job(store: Store, deliveries: DataFrame) -> StreamJob:
    """Build a job that adds new metrics from the headers of readable files to the catalog.

    `discovered_metrics` tracks each new metric's ID, first file ID and file count.
    """
    store.create([METRIC])
    header_slugs_df = csv.header_slugs(
        csv.filter_readable_files(csv.parse_files(deliveries))
    )

    def register_metrics(batch_df: DataFrame) -> Changes:
        slug_stats_df = batch_df.groupBy("slug").agg(
            F.min("file_id").alias("first_file_id"), count("*").alias("file_count")
        )
        new_metrics = new_entries(
            slug_stats_df, store.warehouse(), order=["first_file_id", "slug"]
        )
        discovered_df = new_metrics.rows.select(
            "slug", "statistic_id", "first_file_id", "file_count"
        )
        if DISCOVERED_METRICS in store:
            batch_counts_df = slug_stats_df.select(
                "slug", col("file_count").alias("more")
            )
            existing_df = store.read(DISCOVERED_METRICS).join(
                batch_counts_df, "slug", "left"
            )
            file_count = col("file_count") + coalesce("more", lit(0))
            discovered_df = discovered_df.union(
                existing_df.withColumn("file_count", file_count).drop("more")
            )
        return Changes(
            append={METRIC.name: new_metrics.rows} if new_metrics.size else {},
            replace={DISCOVERED_METRICS: discovered_df},
        )

    return StreamJob(store, DISCOVERED_METRICS, header_slugs_df, register_metrics)
