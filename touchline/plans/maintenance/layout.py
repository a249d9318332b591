"""Partition and cluster tables for data skipping, as a substitute for indexes.

Facts are partitioned by metric, so a report reads only the metrics it needs. Within a partition,
team facts are sorted by match and player facts by team and player; matches are sorted by season.
Each file then covers a narrow key range, so filters can skip files using Parquet statistics. Player
fact lookups by match or player use each row group's dictionary or Bloom filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.schema import FACT_TABLES, MATCH, Table
from touchline.sources.store import Store
from touchline.warehouse import Warehouse

CLUSTERED_TABLES = (MATCH, *FACT_TABLES)


def cluster_rows(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort by the layout columns, then by primary key to split hot keys."""
    cluster_columns = list(dict.fromkeys([*table.layout, table.primary_key]))
    return df.repartitionByRange(*cluster_columns).sortWithinPartitions(
        *cluster_columns
    )


def write_clustered(
    source: Warehouse, target: Store, tables: Sequence[Table] = CLUSTERED_TABLES
) -> None:
    """Rewrite tables in clustered order. Rewriting in place also compacts small files."""
    target.commit(
        replace={table.name: cluster_rows(source[table], table) for table in tables}
    )
