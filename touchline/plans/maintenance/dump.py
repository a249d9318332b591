"""Export all eight tables for bulk loading into a relational database with constraints enabled.

The dump contains a directory of CSV files with headers for each table, the DDL in `schema.sql`, and
rows that violate constraints under `rejected`. An unquoted empty field represents null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from touchline.operators.frames import map_concurrently, union_labelled
from touchline.operators.keyed import anti_join, find_duplicate_rows
from touchline.plans.quality.constraints import column_faults, dangles, sift_rows
from touchline.schema import PARENT_TABLES, RELATIONAL_NAMES, TABLES, Field, Table
from touchline.sources import files, wide_csv
from touchline.sources.published import overwrite_csv, overwrite_parquet
from touchline.sources.scratch import materialize, materialize_with_count, scratch_scope
from touchline.warehouse import Warehouse

# Maps each rejection reason, in validation order, to its count column in the report.
REJECTION_COUNT_COLUMNS = {
    "null": "null_rows",
    "too_long": "overlong_rows",
    "missing_parent": "orphan_rows",
    "repeated_key": "repeated_rows",
}

_SQL_TYPES = {"long": "BIGINT", "double": "DOUBLE PRECISION"}


def write_dump(warehouse: Warehouse, target: str) -> DataFrame:
    """Overwrite the dump and return source, rejected and read-back row counts per table.

    Rows that reference a rejected row are also rejected. Rows that pass the initial check are
    written directly from the scan, without further validation.
    """
    spark, accepted_dfs = warehouse.spark, {}

    def dump_table(table: Table) -> DataFrame:
        clean_df, flagged_df = sift_rows(
            warehouse[table], table, Warehouse.from_frames(spark, accepted_dfs)
        )
        valid_df, rejected_df = _split_valid_and_rejected(flagged_df, table)
        output_df = clean_df.unionByName(valid_df)
        overwrite_parquet(rejected_df, f"{target}/rejected/{RELATIONAL_NAMES[table]}")
        overwrite_csv(output_df, f"{target}/{RELATIONAL_NAMES[table]}")
        return (
            materialize(output_df.select(table.primary_key))
            if table in PARENT_TABLES
            else output_df
        )

    with scratch_scope(spark):
        while pending_tables := [
            table for table in TABLES if table not in accepted_dfs
        ]:
            ready_tables = [
                t
                for t in pending_tables
                if all(f.parent in accepted_dfs for f in t.foreign_keys)
            ]
            accepted_dfs |= map_concurrently(spark, dump_table, ready_tables)
    files.write_bytes(spark, f"{target}/schema.sql", generate_ddl().encode())
    return _build_dump_report(warehouse, target)


def read_dump(spark: SparkSession, target: str) -> Warehouse:
    """Read the dumped tables using their declared schemas."""
    return Warehouse(
        spark,
        lambda t: wide_csv.read_csv(spark, f"{target}/{RELATIONAL_NAMES[t]}", t.schema),
    )


def generate_ddl() -> str:
    """Generate standard SQL DDL for the eight tables, in load order."""

    def build_column_ddl(field: Field) -> str:
        sql_type = (
            f"VARCHAR({field.length})"
            if field.length
            else _SQL_TYPES[field.type.typeName()]
        )
        parts = [f'"{field.name}"', sql_type, *["NOT NULL"] * field.required]
        if field.parent:
            parts.append(f'REFERENCES "{RELATIONAL_NAMES[field.parent]}"')
        return " ".join(parts + ["ON DELETE CASCADE"] * field.cascade)

    def build_table_ddl(table: Table) -> str:
        lines = list(map(build_column_ddl, table.fields))
        for constraint_type, key_columns in zip(("PRIMARY KEY", "UNIQUE"), table.keys):
            lines.append(f'{constraint_type} ("' + '", "'.join(key_columns) + '")')
        body = ",\n".join(f"    {line}" for line in lines)
        return f'CREATE TABLE "{RELATIONAL_NAMES[table]}" (\n{body}\n);\n'

    return "\n".join(map(build_table_ddl, TABLES))


def _split_valid_and_rejected(
    flagged_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into valid rows and rejected rows with a `reason` column."""
    reasons = [
        when(is_violated, reason)
        for (reason, _), is_violated in column_faults(table).items()
    ]
    reasons += [when(dangles(field), "missing_parent") for field in table.foreign_keys]
    checked_df = flagged_df.select(*table.columns, coalesce(*reasons).alias("reason"))
    valid_df = checked_df.filter(isnull("reason"))
    rejected_df = checked_df.filter(isnotnull("reason"))
    if table.unique:
        duplicates_df = materialize_with_count(
            find_duplicate_rows(valid_df, table.unique, table.primary_key)
        ).rows
        valid_df = anti_join(valid_df, duplicates_df, [table.primary_key])
        rejected_df = rejected_df.union(
            duplicates_df.withColumn("reason", lit("repeated_key"))
        )
    return valid_df.drop("reason"), rejected_df


def _build_dump_report(warehouse: Warehouse, target: str) -> DataFrame:
    def read_rejection_reasons(table: Table) -> DataFrame:
        reader = warehouse.spark.read.schema("reason string")
        return reader.parquet(f"{target}/rejected/{RELATIONAL_NAMES[table]}")

    rejected_df = union_labelled(
        "table_name", {table.name: read_rejection_reasons(table) for table in TABLES}
    )
    count_exprs = [
        count_if(col("reason") == reason).alias(name)
        for reason, name in REJECTION_COUNT_COLUMNS.items()
    ]
    source_counts_df = warehouse.totals().select(
        "table_name", col("row_count").alias("source_rows")
    )
    dump_totals_df = read_dump(warehouse.spark, target).totals()
    name_mapping = {table.name: name for table, name in RELATIONAL_NAMES.items()}
    return (
        source_counts_df.join(
            rejected_df.groupBy("table_name").agg(*count_exprs), "table_name", "left"
        )
        .fillna(0)
        .join(
            dump_totals_df.withColumnRenamed("row_count", "dumped_rows"), "table_name"
        )
        .replace(name_mapping, subset="table_name")
    )
