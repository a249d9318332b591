"""The eight warehouse tables as DataFrames, with query helpers for the long-format fact tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from touchline import schema
from touchline.functions.lookups import literal_map
from touchline.functions.numeric import finite_or_null, is_finite
from touchline.operators.frames import create_local_df, union_all, union_labelled
from touchline.schema import Table
from touchline.session import small_tasks
from touchline.sources.scratch import materialize
from touchline.sources.tables import table_path


def collect_catalog(catalog_df: DataFrame) -> dict[int, str]:
    """Collect catalog rows into a mapping of metric ID to slug, sorted by slug."""
    rows = catalog_df.select("statistic_id", "slug").collect()
    return dict(sorted(rows, key=lambda row: row.slug or ""))


def _table(table: Table) -> property:
    return property(
        lambda warehouse: warehouse[table], doc=f"The rows of {table.name}."
    )


class Warehouse:
    """A read-only view of the eight warehouse tables, each opened lazily on first access."""

    league = _table(schema.LEAGUE)
    season = _table(schema.SEASON)
    team = _table(schema.TEAM)
    player = _table(schema.PLAYER)
    match = _table(schema.MATCH)
    metric = _table(schema.METRIC)
    team_stat = _table(schema.TEAM_STAT)
    player_stat = _table(schema.PLAYER_STAT)

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        last_ids: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self._open_table = open_table
        self._last_ids = dict(last_ids or {})
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse from a directory's `<name>.parquet` tables, using declared schemas."""
        return cls(
            spark,
            lambda table: spark.read.schema(table.schema).parquet(
                table_path(data_dir, table.name)
            ),
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dfs: Mapping[Table, DataFrame]
    ) -> "Warehouse":
        """Create a warehouse from the given DataFrames. Omitted tables are empty."""
        return cls(
            spark,
            lambda t: dfs[t] if t in dfs else create_local_df(spark, [], t.schema),
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def union(self, other: "Warehouse") -> "Warehouse":
        """Return the table-by-table union of two warehouses."""
        return Warehouse(
            self.spark, lambda table: self[table].unionByName(other[table])
        )

    def totals(self, tables: Sequence[Table] = schema.TABLES) -> DataFrame:
        """Return each table's `row_count` and `value_total` (sum of finite facts, null if none)."""

        def select_measures(table: Table) -> DataFrame:
            value = (
                finite_or_null("value")
                if table in schema.FACT_TABLES
                else lit(None).cast("double")
            )
            return self[table].select(lit(1).alias("rows"), value.alias("value"))

        zero_counts = [(table.name, 0) for table in tables]
        defaults_df = create_local_df(
            self.spark, zero_counts, "table_name string, rows int"
        )
        measures_df = union_labelled(
            "table_name", {table.name: select_measures(table) for table in tables}
        )
        aggs = F.sum("rows").alias("row_count"), F.sum("value").alias("value_total")
        return (
            union_all([defaults_df.coalesce(1), measures_df])
            .groupBy("table_name")
            .agg(*aggs)
        )

    def row_counts(self, tables: Sequence[Table] = schema.TABLES) -> dict[Table, int]:
        """Return the row count of each table."""
        union_df = union_labelled(
            "name", {table.name: self[table].select() for table in tables}
        )
        counts = dict(union_df.groupBy("name").count().collect())
        return {table: counts.get(table.name, 0) for table in tables}

    def last_id(self, table: Table) -> int:
        """Return the highest ID ever assigned in the catalog or a fact table. New IDs follow it."""
        if table.name not in self._last_ids:
            self._last_ids[table.name] = (
                self[table].agg(F.max(table.primary_key)).first()[0] or 0
            )
        return self._last_ids[table.name]

    def slugs_by_id(self, slugs: Sequence[str] | None = None) -> dict[int, str]:
        """Map metric IDs to slugs, sorted by slug and optionally filtered to `slugs`."""
        slug_filter = lit(True) if slugs is None else col("slug").isin(list(slugs))
        return collect_catalog(self.metric.filter(slug_filter))

    def recorded_slugs(self, table: Table) -> list[str]:
        """Return the sorted slugs that have facts in `table`. The catalog may list many more."""
        used_ids_df = self[table].select("statistic_id").distinct()
        id_to_slug = collect_catalog(
            self.metric.join(used_ids_df, "statistic_id", "left_semi")
        )
        return list(dict.fromkeys(id_to_slug.values()))

    def facts(self, table: Table, slugs: Sequence[str]) -> DataFrame:
        """Return the facts for the given metrics, with a `slug` column added.

        Metric IDs are resolved first so that the filter is pushed down to the scan, pruning the
        partitions and row groups of all other metrics.
        """
        id_to_slug = self.slugs_by_id(slugs)
        slug = literal_map(id_to_slug, "bigint", "string")[col("statistic_id")]
        return (
            self[table]
            .filter(col("statistic_id").isin(list(id_to_slug)))
            .withColumn("slug", slug)
        )

    def finite_facts(self) -> DataFrame:
        """Return rows with finite values from both fact tables, labelled with `table_name`."""
        facts_df = union_labelled(
            "table_name", {t.name: self[t] for t in schema.FACT_TABLES}
        )
        return facts_df.filter(is_finite("value"))

    def sheet(
        self, table: Table, slugs: Sequence[str], finite_only: bool = True
    ) -> DataFrame:
        """Pivot facts to wide format: one row per match and team or player, one column per slug.

        Duplicates resolve to the lowest `stat_record_id`. Missing facts are null, never 0.
        """
        id_to_slug = self.slugs_by_id(slugs)
        key_cols = [name for name in table.unique if name != "statistic_id"]
        facts_df = (
            self[table]
            .filter(col("statistic_id").isin(list(id_to_slug)))
            .dropna(subset=key_cols)
        )
        if finite_only:
            facts_df = facts_df.filter(is_finite("value"))

        def first_value(slug: str) -> Column:
            matches_slug = col("statistic_id").isin(
                [i for i, name in id_to_slug.items() if name == slug]
            )
            return min_by("value", when(matches_slug, col("stat_record_id"))).alias(
                slug
            )

        if not slugs:
            return facts_df.select(key_cols)
        wide_df = facts_df.groupBy(key_cols).agg(
            *map(first_value, dict.fromkeys(slugs))
        )
        # Write with positional column names, since slugs that differ only in case would collide.
        renamed_df = wide_df.toDF(
            *[f"column_{index}" for index in range(len(wide_df.columns))]
        )
        with small_tasks(self.spark):
            return materialize(renamed_df).toDF(*wide_df.columns)

    def with_slug(self, df: DataFrame) -> DataFrame:
        """Replace `statistic_id` with `slug`, dropping rows whose metric is not in the catalog."""
        slugs_df = self.metric.select("statistic_id", "slug")
        return df.join(slugs_df, "statistic_id").drop("statistic_id")

    def with_season(self, df: DataFrame) -> DataFrame:
        """Add `season_id` from the match table, dropping rows that have no season."""
        seasons_df = self.match.filter(col("season_id").isNotNull()).select(
            "event_id", "season_id"
        )
        return df.join(seasons_df, "event_id")

    def with_sides(self, facts_df: DataFrame) -> DataFrame:
        """Inner join facts to the match table and add `season_id`, `at_home` and `away`.

        A team may be both the home and away team of a match, or neither.
        """
        side_flags = {
            "at_home": col("team_id") == col("home_team_id"),
            "away": col("team_id") == col("away_team_id"),
        }
        joined_df = facts_df.join(self.match.drop("status"), "event_id")
        return joined_df.withColumns(side_flags).drop("home_team_id", "away_team_id")

    def names(self, table: Table, alias: str) -> DataFrame:
        """Select a dimension table's primary key and its `name` column, renamed to `alias`."""
        return self[table].select(table.primary_key, col("name").alias(alias))
