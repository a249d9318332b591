"""Streaming load of both feeds into the eight warehouse tables.

The final rows match those of a full batch load, regardless of micro-batch boundaries or which
feed is ahead. Two auxiliary tables handle late-arriving data:

- `waiting_player_rows` buffers player rows whose match has not arrived yet, with no expiry.
- `provisional_cells` tracks the stored cells to backfill from a later team row: a match's home or
  away team whose row has not arrived, and the name of a team seen only in the player feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from touchline.feeds import FEEDS, PLAYER_FEED, SIDES, parse_feed_columns
from touchline.operators.frames import union_all
from touchline.operators.keyed import anti_join, first_per_key
from touchline.plans.loading.dimensions import Labels
from touchline.plans.loading.facts import filter_known_matches
from touchline.plans.loading.loader import Additions, Intake, new_rows
from touchline.schema import FACT_TABLES, MATCH, PARENT_TABLES, TEAM, Table
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.store import Store
from touchline.streaming.buckets import DEFAULT_NUM_BUCKETS, BucketedTable
from touchline.streaming.runner import Changes, StreamJob

PENDING_PLAYER_ROWS = "waiting_player_rows"
PROVISIONAL_CELLS = "provisional_cells"

_LATE_ARRIVING_COLUMNS = {MATCH: ["home_team_id", "away_team_id"], TEAM: ["name"]}
_CELL_KEY_COLUMNS = ["column", "key"]


def waiting_rows(store: Store, buckets: int = DEFAULT_NUM_BUCKETS) -> BucketedTable:
    """Return the table of pending player rows whose match has not arrived yet."""
    return BucketedTable(store, PENDING_PLAYER_ROWS, "event_id", buckets)


def load_job(
    store: Store,
    team_feed: DataFrame,
    player_feed: DataFrame,
    labels: Labels = Labels(),
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Insert each batch's new rows, parent tables first. Names and lengths are not validated.

    Only new keys are inserted, so a batch that fails between the parent and fact commits can be
    retried safely.
    """
    store.create()
    pending_table = waiting_rows(store, buckets)
    feeds_df = union_all(
        parse_feed_columns(raw_df).select(struct("*").alias(feed.name))
        for feed, raw_df in zip(FEEDS, (team_feed, player_feed))
    )

    def load_batch(batch_df: DataFrame) -> Changes:
        team_df, incoming_player_df = (
            batch_df.filter(col(feed.name).isNotNull()).select(f"{feed.name}.*")
            for feed in FEEDS
        )
        warehouse = store.warehouse()
        pending_dfs = [pending_table.read()] if PENDING_PLAYER_ROWS in store else []
        match_ids_df = union_all(
            df.select("event_id") for df in [incoming_player_df, *pending_dfs]
        ).distinct()
        known_ids_df = warehouse.match.select("event_id").union(
            team_df.select("event_id").distinct()
        )
        # Few matches are missing at a time, so filter on those rather than on all known matches.
        missing_ids_df = materialize(
            anti_join(match_ids_df, known_ids_df.hint("shuffle_hash"), ["event_id"])
        )
        unmatched_df = materialize(
            filter_known_matches(
                incoming_player_df.dropna(subset=list(PLAYER_FEED.key)), missing_ids_df
            )
        )
        ready_dfs = [
            materialize(anti_join(df, missing_ids_df, ["event_id"]))
            for df in pending_dfs
        ]

        player_df = union_all([incoming_player_df, *ready_dfs])
        additions = new_rows(
            warehouse, *map(Intake.from_rows, (team_df, player_df)), labels
        )
        _upsert_dimensions(store, additions, _extract_cell_values(team_df))

        existing_dfs, rewrite_buckets = pending_table.open(
            union_all([unmatched_df, *ready_dfs])
        )
        still_pending_dfs = [
            filter_known_matches(df, missing_ids_df) for df in existing_dfs
        ]
        return Changes(append=additions.to_append(FACT_TABLES)) | rewrite_buckets(
            union_all([unmatched_df, *still_pending_dfs])
        )

    return StreamJob(store, "load", feeds_df, load_batch)


def _extract_cell_values(team_df: DataFrame) -> DataFrame:
    """Return the batch's first `value` for each match's home and away team and each team's name."""
    sides_df = team_df.filter(col("team_qualifier").isin(*SIDES)).select(
        concat("team_qualifier", lit("_team_id")), "event_id", "team_id", "line_id"
    )
    names_df = team_df.select(lit("name"), "team_id", "team_name", "line_id")
    return first_per_key(
        sides_df.union(names_df).toDF(*_CELL_KEY_COLUMNS, "value", "line_id"),
        _CELL_KEY_COLUMNS,
        "line_id",
    )


def _upsert_dimensions(
    store: Store, additions: Additions, cell_values_df: DataFrame
) -> None:
    """Append new dimension rows, backfill resolved cells, and record those still provisional."""
    append = additions.to_append(PARENT_TABLES)
    remove = {}
    cell_dfs = [
        additions.by_table[table]
        .rows.select(explode(lit(columns)), table.primary_key)
        .toDF(*_CELL_KEY_COLUMNS)
        for table, columns in _LATE_ARRIVING_COLUMNS.items()
    ]
    if PROVISIONAL_CELLS in store:
        cell_dfs.append(store.read(PROVISIONAL_CELLS))
        resolved_df, resolved_counts = materialize_with_metrics(
            cell_values_df.join(cell_dfs[-1], _CELL_KEY_COLUMNS, "left_semi"),
            **{
                t.name: count_if(col("column").isin(c))
                for t, c in _LATE_ARRIVING_COLUMNS.items()
            },
        )
        for table in _LATE_ARRIVING_COLUMNS:
            if resolved_counts[table.name]:
                updated_df = materialize(
                    _backfill_resolved_cells(store.read(table.name), table, resolved_df)
                )
                remove[table.name] = updated_df.select(table.primary_key)
                append[table.name] = updated_df.unionByName(
                    additions.by_table[table].rows
                )
    unresolved_df = anti_join(union_all(cell_dfs), cell_values_df, _CELL_KEY_COLUMNS)
    store.commit(
        append=append, remove=remove, replace={PROVISIONAL_CELLS: unresolved_df}
    )


def _backfill_resolved_cells(
    df: DataFrame, table: Table, resolved_df: DataFrame
) -> DataFrame:
    """Return only the rows that have a resolved cell, with the resolved values applied."""
    columns = _LATE_ARRIVING_COLUMNS[table]
    updates_df = (
        resolved_df.filter(col("column").isin(columns))
        .groupBy(col("key").alias(table.primary_key))
        .agg(map_from_entries(collect_list(struct("column", "value"))).alias("late"))
    )
    # A cell can resolve to null, so check for the map key rather than for a non-null value.
    update_exprs = {
        name: when(map_contains_key("late", name), col("late")[name]).otherwise(
            col(name)
        )
        for name in columns
    }
    return df.join(updates_df, table.primary_key).withColumns(update_exprs).drop("late")
