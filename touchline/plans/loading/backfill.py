"""Backfill missing rows in a single table without running a full load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.feeds import FeedKind, metric_columns, read_cell, parse_feed_columns
from touchline.operators.keyed import anti_join
from touchline.plans.loading import bundles
from touchline.schema import Table
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.store import Store
from touchline.warehouse import Warehouse


def read_backfill_rows(
    raw_df: DataFrame, kind: FeedKind, warehouse: Warehouse
) -> tuple[DataFrame, dict[int, str]]:
    """Return parsed feed rows limited to existing matches and metrics, and the metric slugs by id.

    Rows for other matches usually make up most of a feed, so only their match id is parsed.
    """
    catalog = warehouse.slugs_by_id(metric_columns(raw_df))
    match_ids = warehouse.match.select("event_id")
    matched_df = raw_df.join(
        match_ids,
        read_cell("event_id", raw_df["event_id"]) == match_ids["event_id"],
        "semi",
    )
    return (
        materialize(
            parse_feed_columns(matched_df, *kind.key, *kind.carried, *catalog.values())
        ),
        catalog,
    )


def insert_if_absent(store: Store, table: Table, df: DataFrame) -> None:
    """Append rows with new keys, leaving existing rows unchanged. Keys in `df` must be unique."""
    new_rows = anti_join(df, store.read(table.name), table.natural_key)
    store.commit(append={table.name: new_rows})


def backfill_facts(store: Store, raw_df: DataFrame, kind: FeedKind) -> DataFrame:
    """Append missing facts for existing matches and metrics, and return the inserted rows.

    No other table is modified: unknown matches and metrics are skipped, and the referenced teams
    and players are not required to exist.
    """
    warehouse, table = store.warehouse(), kind.table
    last_id = warehouse.last_id(table)
    with scratch_scope(store.spark):
        rows, catalog = read_backfill_rows(raw_df, kind, warehouse)
        incoming = bundles.from_feed(
            rows, kind, bundles.numbers_in_columns(rows, catalog)
        )
        existing = bundles.MatchSet(rows).keep(
            bundles.held_metrics(warehouse[table], kind, catalog)
        )
        missing = bundles.without_held(incoming, existing, kind)
        new_facts = bundles.numbered_facts(missing, table, after=last_id)
        if new_facts.size:
            store.commit(append={table.name: new_facts.rows})
    return store.read(table.name).filter(col(table.primary_key) > last_id)
