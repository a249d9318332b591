"""Maintenance jobs over a directory of input tables. Changes are applied to a scratch copy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from touchline.functions.numeric import finite_or_null
from touchline.operators.frames import spread, union_labelled
from touchline.plans.maintenance import corrections, layout, player_totals
from touchline.plans.maintenance.dump import write_dump
from touchline.plans.maintenance.extracts import extract_totals, write_extracts
from touchline.plans.maintenance.merging import merge_metrics
from touchline.schema import FACT_TABLES, MATCH, Table
from touchline.sources import tables
from touchline.sources.scratch import new_scratch_path
from touchline.sources.store import open_warehouse, create_scratch_store
from touchline.warehouse import Warehouse


def _count_deleted_rows(
    before: Warehouse, after: Warehouse, changed_tables: Sequence[Table]
) -> DataFrame:
    before_counts_df = before.totals(changed_tables).select(
        "table_name", col("row_count").alias("rows_before")
    )
    return before_counts_df.join(after.totals(changed_tables), "table_name").select(
        "table_name",
        "rows_before",
        (col("rows_before") - col("row_count")).alias("rows_deleted"),
        col("row_count").alias("rows_after"),
        "value_total",
    )


def upsert_corrected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections from the team feed into the stored facts and return the changes."""
    store = create_scratch_store(spark, clone_of=data_dir)
    return corrections.upsert_team_facts(store, tables.team_feed(spark, data_dir))


def replace_matches_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all player facts for existing matches that were redelivered."""
    store = create_scratch_store(spark, clone_of=data_dir)
    return corrections.replace_matches(store, tables.player_feed(spark, data_dir))


def refresh_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player totals table, then subtract the matches requested for deletion."""
    warehouse = open_warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    player_totals.build_totals(store, warehouse)
    player_totals.subtract_matches(
        store, warehouse, tables.delete_requests(spark, data_dir)
    )
    return player_totals.read_totals(store)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite matches and facts in clustered order and summarise the output by season or metric."""
    store = create_scratch_store(spark)
    layout.write_clustered(open_warehouse(spark, data_dir), store)

    def summarise_table(table: Table) -> DataFrame:
        value = (
            finite_or_null("value")
            if table in FACT_TABLES
            else lit(None).cast("double")
        )
        return (
            store.read(table.name)
            .groupBy(col(table.layout[0]).alias("filter_value"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("event_id").alias("event_count"),
                F.sum(value).alias("value_total"),
            )
            .withColumn("filter_value", col("filter_value").cast("string"))
        )

    return union_labelled(
        "table_name", {t.name: summarise_table(t) for t in layout.CLUSTERED_TABLES}
    )


def merge_duplicate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge metrics sharing a display name into the oldest and return moved or dropped facts."""
    return merge_metrics(create_scratch_store(spark, clone_of=data_dir))


def export_relational_dump(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all tables for bulk loading and return dumped and rejected row counts per table."""
    return write_dump(
        open_warehouse(spark, data_dir), target or new_scratch_path(spark, "dump")
    )


def split_warehouse_by_league(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a separate warehouse for each league and return row counts per league and table."""
    target = target or new_scratch_path(spark, "extracts")
    write_extracts(open_warehouse(spark, data_dir), target)
    return extract_totals(spark, target)
