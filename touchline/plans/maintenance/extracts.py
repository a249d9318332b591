"""Export a self-contained extract of all eight tables for each league."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    regexp_replace,
    substring,
)

from touchline.functions.numeric import finite_or_null
from touchline.operators.frames import map_concurrently, union_all, union_labelled
from touchline.schema import (
    FACT_TABLES,
    LEAGUE,
    MATCH,
    METRIC,
    PLAYER,
    SEASON,
    TABLES,
    TEAM,
    Table,
)
from touchline.sources.published import overwrite_parquet
from touchline.sources.scratch import materialize, scratch_scope
from touchline.warehouse import Warehouse

_PARTITION_COLUMN = "extract"
# Up to this many leagues, one file per task and league is cheaper than shuffling the facts again.
_LEAGUE_COUNT_THRESHOLD = 64


def write_extracts(warehouse: Warehouse, target: str) -> None:
    """Write each table to `<target>/<table>`, partitioned by league, overwriting earlier extracts.

    A league's extract contains its seasons, their matches and facts, and every team, player and
    metric they reference. Rows not reachable from a stored league are excluded.

    Broadcast joins are avoided because IDs and partition names compress so well that Spark
    underestimates their size, even with millions of rows.
    """
    spark = warehouse.spark
    has_few_leagues = warehouse.league.count() <= _LEAGUE_COUNT_THRESHOLD
    extract_dfs = {
        LEAGUE: warehouse.league.withColumn(
            _PARTITION_COLUMN, _folder_name(col("league_id"))
        )
    }
    parent_by_table = {SEASON: LEAGUE, MATCH: SEASON} | dict.fromkeys(
        FACT_TABLES, MATCH
    )

    def write_table(table: Table, df: DataFrame) -> None:
        df = df.select(*table.columns, _PARTITION_COLUMN)
        if not (has_few_leagues and table in FACT_TABLES):
            # Rebalance to write small leagues to one file each and split large ones across files.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        overwrite_parquet(df, f"{target}/{table}", [_PARTITION_COLUMN])

    def get_referenced_rows(dimension: Table) -> DataFrame:
        references_df = union_all(
            _read_extract_table(spark, target, table).select(
                col(field.name).alias("key"), _PARTITION_COLUMN
            )
            for table in parent_by_table
            for field in table.foreign_keys
            if field.parent is dimension
        )
        referenced_keys_df = references_df.distinct().withColumnRenamed(
            "key", dimension.primary_key
        )
        return referenced_keys_df.join(
            warehouse[dimension].hint("shuffle_hash"), dimension.primary_key
        )

    with scratch_scope(spark):
        partition_lookups = {}
        for table, parent in parent_by_table.items():
            if parent not in partition_lookups:
                parent_keys_df = extract_dfs[parent].select(
                    parent.primary_key, _PARTITION_COLUMN
                )
                partition_lookups[parent] = materialize(parent_keys_df).hint(
                    "shuffle_hash"
                )
            extract_dfs[table] = warehouse[table].join(
                partition_lookups[parent], parent.primary_key
            )
        map_concurrently(
            spark, lambda table: write_table(table, extract_dfs[table]), extract_dfs
        )
    map_concurrently(
        spark,
        lambda table: write_table(table, get_referenced_rows(table)),
        (TEAM, PLAYER, METRIC),
    )


def open_extract(spark: SparkSession, target: str, league_id: str) -> Warehouse:
    """Open one league's extract as a warehouse. Partition pruning skips other leagues' files."""
    partition_filter = col(_PARTITION_COLUMN) == _folder_name(lit(league_id))
    return Warehouse(
        spark,
        lambda table: _read_extract_table(spark, target, table)
        .filter(partition_filter)
        .drop(_PARTITION_COLUMN),
    )


def extract_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return the written `row_count` and `value_total` (finite values) per league and table."""
    extracts_df = union_labelled(
        "table_name", {t.name: _read_extract_table(spark, target, t) for t in TABLES}
    )
    totals_df = extracts_df.groupBy(_PARTITION_COLUMN, "table_name").agg(
        count("*").alias("row_count"),
        F.sum(finite_or_null("value")).alias("value_total"),
    )
    table_name_col = explode(lit([table.name for table in TABLES])).alias("table_name")
    league_tables_df = _read_extract_table(spark, target, LEAGUE).select(
        "league_id", _PARTITION_COLUMN, table_name_col
    )
    report_df = league_tables_df.join(
        totals_df, [_PARTITION_COLUMN, "table_name"], "left"
    ).fillna({"row_count": 0})
    return report_df.select("league_id", "table_name", "row_count", "value_total")


def _folder_name(league_id: Column) -> Column:
    """Build a filesystem-safe partition name that is unique even if IDs differ only in case."""
    sanitised_id = substring(regexp_replace(league_id, r"\W", "_"), 1, 40)
    return concat_ws("-", sanitised_id, md5(league_id))


def _read_extract_table(spark: SparkSession, target: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema.add(_PARTITION_COLUMN, "string")).parquet(
        f"{target}/{table}"
    )
