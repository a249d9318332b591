"""Merge duplicate metric catalog entries caused by variations in header spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from touchline.operators.frames import map_concurrently, union_labelled
from touchline.operators.keyed import find_duplicate_rows
from touchline.plans.maintenance.repair import quarantine_of
from touchline.schema import FACT_TABLES, METRIC, Table
from touchline.sources.scratch import materialize, materialize_with_count
from touchline.sources.store import Store


def merge_metrics(store: Store) -> DataFrame:
    """Deduplicate metrics by display name, keeping the oldest and remapping facts to it.

    A fact is quarantined instead if its new key conflicts with a fact of the surviving metric or
    an older remapped fact. All changes are committed atomically. Returns each fact of a retired
    metric with its `old_slug`, `new_slug` and `action` (`moved` or `dropped`).
    """
    warehouse = store.warehouse()
    oldest_metric = F.min(struct("statistic_id", "slug")).alias("survivor")
    survivors_df = materialize(
        warehouse.metric.groupBy("display_name").agg(oldest_metric)
    )
    metric_mapping_df, duplicate_count = materialize_with_count(
        warehouse.metric.join(survivors_df, "display_name")
        .filter("statistic_id != survivor.statistic_id")
        .select("statistic_id", "slug", "survivor.*")
        .toDF("statistic_id", "old_slug", "new_id", "new_slug")
    )
    affected_dfs = map_concurrently(
        store.spark,
        lambda t: _facts_to_remap(warehouse[t], t, metric_mapping_df),
        FACT_TABLES,
    )

    if duplicate_count:
        rows_to_append = {}
        for table, facts_df in affected_dfs.items():
            dropped_df = facts_df.filter("dropped").select(table.columns)
            rows_to_append[quarantine_of(table)] = dropped_df.withColumn(
                "reason", lit("merged_metric")
            )
            rows_to_append[table.name] = facts_df.filter("NOT dropped").withColumn(
                "statistic_id", col("new_id")
            )
        keys_to_remove = {
            table.name: metric_mapping_df.select("statistic_id")
            for table in (METRIC, *FACT_TABLES)
        }
        store.commit(append=rows_to_append, remove=keys_to_remove)

    def build_merge_report(table: Table) -> DataFrame:
        primary_key = table.primary_key
        table_by_action = {"moved": table.name, "dropped": quarantine_of(table)}
        keys_by_action = {
            action: store.read(name).select(primary_key)
            for action, name in table_by_action.items()
            if name in store
        }
        report_df = affected_dfs[table].join(
            union_labelled("action", keys_by_action), primary_key
        )
        return report_df.select(primary_key, "old_slug", "new_slug", "action")

    return union_labelled(
        "table_name", {table.name: build_merge_report(table) for table in FACT_TABLES}
    )


def _facts_to_remap(
    facts_df: DataFrame, table: Table, metric_mapping_df: DataFrame
) -> DataFrame:
    """Return facts of retired metrics with their new metric, marking key conflicts as `dropped`."""
    primary_key = table.primary_key
    affected_df = facts_df.join(metric_mapping_df, "statistic_id")
    survivor_facts_df = facts_df.join(
        metric_mapping_df.select(col("new_id").alias("statistic_id")),
        "statistic_id",
        "semi",
    )
    candidates_df = union_labelled(
        "moves",
        {
            False: survivor_facts_df,
            True: affected_df.withColumn("statistic_id", col("new_id")),
        },
    )
    duplicates_df = find_duplicate_rows(
        candidates_df.withColumn("turn", struct("moves", primary_key)),
        table.unique,
        "turn",
    )
    flagged_df = affected_df.join(
        duplicates_df.select(primary_key, lit(True).alias("dropped")),
        primary_key,
        "left",
    )
    return materialize(flagged_df.fillna({"dropped": False}))
