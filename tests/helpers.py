"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec

import duckdb

from touchline import Warehouse
from touchline.operators.frames import create_local_df
from touchline.schema import TABLES, TABLES_BY_NAME

INPUT_TABLES = ["team_feed", "player_feed", "csv_files", "delete_requests", "lineups"]
INPUT_TABLES += [table.name for table in TABLES]

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def rows(df) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    return a == b


def assert_rows_equal(df, expected, ordered=False):
    """Assert that `df` has the expected rows, with a float tolerance for summation order."""
    actual = rows(df)
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from its package's `sql` module, if any."""
    module = query.__module__.removesuffix("queries") + "sql"
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


def run_duckdb(data_dir: str, statement: str):
    """Run a statement in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def feed(spark, csv_text: str):
    """Build a raw feed DataFrame from CSV text, adding a sequential `line_id`."""
    header, *records = csv.reader(io.StringIO(csv_text.strip("\n")))
    columns_ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in header)
    numbered_rows = [
        (line_id, *record) for line_id, record in enumerate(records, start=1)
    ]
    return create_local_df(spark, numbered_rows, f"line_id bigint, {columns_ddl}")


def warehouse(spark, **tables) -> Warehouse:
    """Build a Warehouse from lists of rows, keyed by table name without the `wh_` prefix."""
    table_rows = {TABLES_BY_NAME[f"wh_{name}"]: data for name, data in tables.items()}
    return Warehouse.from_frames(
        spark,
        {
            table: create_local_df(spark, data, table.schema)
            for table, data in table_rows.items()
        },
    )


def collect_tables(store) -> dict[str, list[tuple]]:
    """Collect the sorted rows of the store's eight tables, keyed by table name."""
    return {
        table.name: sorted(rows(store.read(table.name)), key=repr) for table in TABLES
    }


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Force large-table query plans on small inputs: multiple partitions and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}
