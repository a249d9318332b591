"""Migrate an existing warehouse from a relational database."""

from collections.abc import Mapping

from touchline.operators.frames import map_concurrently
from touchline.plans.maintenance.layout import write_clustered
from touchline.schema import RELATIONAL_NAMES, Table
from touchline.sources.jdbc import Database
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.store import Store
from touchline.warehouse import Warehouse


def import_database(
    store: Store,
    database: Database,
    source_names: Mapping[Table, str] = RELATIONAL_NAMES,
) -> dict[Table, int]:
    """Copy the given tables into a new store, preserving ids, and return row counts per table.

    Tables are read over separate connections, so avoid writing to the database during the import.
    """
    if existing_tables := [table for table in source_names if table.name in store]:
        raise ValueError(
            f"The store already has {existing_tables}; import into a new one."
        )
    spark = store.spark
    with scratch_scope(spark):
        # Sorting scans its input twice, so materialize first to avoid a second database read.
        staged = map_concurrently(
            spark,
            lambda t: materialize(database.read_as(t, source_names[t])),
            source_names,
        )
        write_clustered(Warehouse.from_frames(spark, staged), store, list(source_names))
    return store.warehouse().row_counts(list(source_names))
