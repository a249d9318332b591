"""Streaming facts, totals and results from feeds that may redeliver any row at any time.

Rows must arrive in `line_id` order. Deduplication uses `line_id` alone to pick the first value.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from touchline.feeds import PLAYER_FEED, SIDES, TEAM_FEED, parse_feed_columns
from touchline.functions.numeric import is_finite
from touchline.operators.frames import union_all
from touchline.plans.analytics.results import outcome
from touchline.plans.loading.facts import read_metrics, unpivot_metrics
from touchline.sources.store import Store
from touchline.streaming.buckets import DEFAULT_NUM_BUCKETS, BucketedTable
from touchline.streaming.runner import Changes, StreamJob

log = logging.getLogger(__name__)

NewSlotPredicate = Callable[[str], Column]

TEAM_FACTS = "live_team_facts"
PLAYER_TOTALS = "live_player_totals"
MATCH_RESULTS = "live_match_results"

_TOTALS_METRICS = {"goals": "score", "assists": "assists"}

# Feed columns required to compute player totals and match results.
TOTALS_INPUT_COLUMNS = (
    "line_id",
    "event_id",
    "player_id",
    "team_id",
    *_TOTALS_METRICS.values(),
)
RESULTS_INPUT_COLUMNS = ("line_id", "event_id", "team_id", "team_qualifier", "score")


def aggregate_first_non_null(
    stream_df: DataFrame, key_columns: Sequence[str], slots: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the first non-null value of each slot per key. Requires update output mode.

    A slot is an output column that is null until a value arrives, then a struct of `line_id` and
    `value`. All slots for a key share one state row, which also holds the key's `last_line`.
    Partial aggregation collapses duplicates of a hot key before they reach the state store.
    """
    first_value_exprs = [
        F.min(when(value.isNotNull(), struct("line_id", value.alias("value")))).alias(
            name
        )
        for name, value in slots.items()
    ]
    return stream_df.groupBy(*key_columns).agg(
        *first_value_exprs, F.max("line_id").alias("last_line")
    )


def _build_first_non_null_job(
    store: Store,
    name: str,
    slots_df: DataFrame,
    build_changes: Callable[[DataFrame, NewSlotPredicate], Changes],
) -> StreamJob:
    """Build a job over `aggregate_first_non_null` output that detects newly populated slots.

    A slot is new if its `line_id` exceeds the high-water mark of earlier batches. The mark is
    committed with each batch's changes, so it survives a restart on any machine.
    """
    progress_table = f"{name}_progress"

    def process_batch(batch_df: DataFrame) -> Changes:
        line_ids_df, high_water_mark = batch_df.select("last_line"), None
        if progress_table in store:
            (high_water_mark,) = store.read(progress_table).first()
            if late_count := line_ids_df.filter(
                col("last_line") <= high_water_mark
            ).count():
                log.warning(
                    "%s: %d keys came again or late, before line %d.",
                    name,
                    late_count,
                    high_water_mark,
                )
            line_ids_df = line_ids_df.union(store.read(progress_table))

        def is_new(slot: str) -> Column:
            return (
                isnotnull(slot)
                if high_water_mark is None
                else col(slot)["line_id"] > high_water_mark
            )

        progress_df = line_ids_df.agg(F.max("last_line").alias("last_line"))
        return build_changes(batch_df, is_new) | Changes(
            replace={progress_table: progress_df}
        )

    return StreamJob(store, name, slots_df, process_batch)


def team_facts_job(store: Store, team_feed: DataFrame) -> StreamJob:
    """Append each team fact when its first value arrives. Redeliveries only add missing metrics.

    State is tracked per slug, so the feed can gain metric columns between runs.
    """
    key_columns = [*TEAM_FEED.key, "slug"]
    metrics_df = unpivot_metrics(read_metrics(team_feed, TEAM_FEED), TEAM_FEED)

    def append_new_facts(batch_df: DataFrame, is_new: NewSlotPredicate) -> Changes:
        facts_df = batch_df.filter(is_new("first")).select(
            *key_columns, "first.value", "first.line_id"
        )
        return Changes(append={TEAM_FACTS: facts_df})

    return _build_first_non_null_job(
        store,
        TEAM_FACTS,
        aggregate_first_non_null(metrics_df, key_columns, {"first": col("value")}),
        append_new_facts,
    )


def player_totals(store: Store, buckets: int = DEFAULT_NUM_BUCKETS) -> BucketedTable:
    """Return the table maintained by `player_totals_job`."""
    return BucketedTable(store, PLAYER_TOTALS, "player_id", buckets)


def player_totals_job(
    store: Store,
    player_feed: DataFrame,
    players: DataFrame,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Maintain goal and assist totals per player and team, counting each match only once."""
    feed_df = parse_feed_columns(player_feed, *TOTALS_INPUT_COLUMNS).dropna(
        subset=list(PLAYER_FEED.key)
    )
    slots = {
        name: when(col(slug).isNotNull(), struct("team_id", col(slug).alias("number")))
        for name, slug in _TOTALS_METRICS.items()
    }
    player_names_df = players.select("player_id", col("name").alias("player"))

    def update_totals(batch_df: DataFrame, is_new: NewSlotPredicate) -> Changes:
        increments_df = union_all(
            batch_df.filter(is_new(name)).select(
                "player_id",
                f"{name}.value.team_id",
                col(f"{name}.value.number").alias(name),
            )
            for name in _TOTALS_METRICS
        )
        increments_df = increments_df.dropna(subset=["team_id"]).fillna(0.0)
        existing_dfs, rewrite_buckets = player_totals(store, buckets).open(
            increments_df
        )
        grouped = union_all([increments_df, *existing_dfs]).groupBy(
            "player_id", "team_id"
        )
        totals_df = grouped.agg(*[F.sum(name).alias(name) for name in _TOTALS_METRICS])
        enriched_df = totals_df.join(player_names_df, "player_id", "left")
        return rewrite_buckets(
            enriched_df.select("player_id", "team_id", "player", *_TOTALS_METRICS)
        )

    return _build_first_non_null_job(
        store,
        PLAYER_TOTALS,
        aggregate_first_non_null(feed_df, PLAYER_FEED.key, slots),
        update_totals,
    )


def match_results_job(store: Store, team_feed: DataFrame) -> StreamJob:
    """Append each match result once both the home and away scores have arrived, however late."""
    feed_df = (
        parse_feed_columns(team_feed, *RESULTS_INPUT_COLUMNS)
        .dropna()
        .filter(is_finite("score"))
    )
    slots = {
        side: when(col("team_qualifier") == side, struct("team_id", "score"))
        for side in SIDES
    }

    def append_new_results(batch_df: DataFrame, is_new: NewSlotPredicate) -> Changes:
        completed_df = batch_df.dropna().filter(is_new("home") | is_new("away"))
        results_df = completed_df.select(
            "event_id",
            *[col(f"{side}.value.team_id").alias(f"{side}_team_id") for side in SIDES],
            *[col(f"{side}.value.score").alias(f"{side}_goals") for side in SIDES],
        )
        return Changes(
            append={MATCH_RESULTS: results_df.withColumn("outcome", outcome())}
        )

    return _build_first_non_null_job(
        store,
        MATCH_RESULTS,
        aggregate_first_non_null(feed_df, ["event_id"], slots),
        append_new_results,
    )
