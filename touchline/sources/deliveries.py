"""Parse delivered CSV files, each of which has its own header.

Deliveries are a DataFrame with one row per file: `file_id` in arrival order, `feed` (`team` or
`player`) and the raw `content`. Column names are handled as data rather than schema, so files with
different headers are read in a single scan, and `xT` and `xt` remain distinct metrics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)

from touchline.feeds import FEEDS, METADATA_COLUMNS
from touchline.functions.cells import is_missing
from touchline.functions.csv_text import count_fields, split_fields, split_lines
from touchline.functions.text import natural_sort_key
from touchline.operators.frames import evaluate_once, spread
from touchline.operators.ordered import POSITION, with_position

STATUS_OK = "ok"

_BLOCK_LINES = 1000


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `<input_dir>/team` and `<input_dir>/player` as deliveries, numbered in path order."""
    feed_names = ",".join(feed.name for feed in FEEDS)
    files_df = spark.read.format("binaryFile").load(
        f"{input_dir.rstrip('/')}/{{{feed_names}}}/*"
    )
    positions_df = with_position(
        files_df.select("path"), [natural_sort_key("path"), "path"]
    )
    return files_df.join(positions_df, "path").select(
        (col(POSITION) + 1).alias("file_id"),
        element_at(split("path", "/"), -2).alias("feed"),
        col("content").cast("string").alias("content"),
        "path",
    )


def parse_files(deliveries_df: DataFrame) -> DataFrame:
    """Parse and validate each file into a row of `file_id`, `feed`, `header`, `lines`, `verdict`.

    `verdict` is `ok` or the first validation error: `no_header`, `repeated_header`
    (case-insensitive), `missing_column` or `extra_fields`.
    """
    lines, header = col("lines"), col("header")
    lines_df = spread(deliveries_df, "file_id", task_rows=1).select(
        "file_id", "feed", evaluate_once(lines=split_lines(col("content")))
    )
    parsed_df = lines_df.select(
        "file_id",
        "feed",
        evaluate_once(
            header=coalesce(split_fields(get(lines, 0)), array()),
            lines=F.slice(lines, 2, size(lines)),
        ),
    )
    required_columns = coalesce(
        *[when(col("feed") == feed.name, lit(list(feed.required))) for feed in FEEDS]
    )
    distinct_names = array_distinct(transform(header, lambda name: lower(name)))
    validation_status = (
        when(size(header) == 0, "no_header")
        .when(size(distinct_names) < size(header), "repeated_header")
        .when(size(array_except(required_columns, header)) > 0, "missing_column")
        .when(array_max(transform(lines, count_fields)) > size(header), "extra_fields")
        .otherwise(STATUS_OK)
    )
    return parsed_df.withColumn("verdict", validation_status)


def filter_readable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that passed structural validation."""
    return parsed_df.filter(col("verdict") == STATUS_OK)


def records(parsed_df: DataFrame, reshuffle: bool = False) -> DataFrame:
    """Return one row per record: `file_id`, `feed`, 1-based `record_no`, `header` and `fields`.

    `reshuffle` repartitions the lines before splitting them, for files too large for one task.
    """
    df = parsed_df.select(
        "file_id", "feed", "header", posexplode("lines").alias("index", "line")
    )
    if reshuffle:
        df = df.repartition("file_id", expr(f"index div {_BLOCK_LINES}"))
    return df.select(
        "file_id",
        "feed",
        (col("index") + 1).cast("bigint").alias("record_no"),
        "header",
        split_fields(col("line")).alias("fields"),
    )


def field_by_header(name: str) -> Column:
    """Look up a field by header name; null if the column is absent or the record is too short."""
    return get("fields", array_position("header", name).cast("int") - 1)


def cells(deliveries_df: DataFrame, large_file_bytes: int = 1 << 22) -> DataFrame:
    """Return each non-missing cell of the valid files as text, with its file, record and column."""
    has_large_file = not deliveries_df.filter(
        octet_length("content") > large_file_bytes
    ).isEmpty()
    cells_df = records(
        filter_readable_files(parse_files(deliveries_df)), reshuffle=has_large_file
    ).select(
        "file_id",
        "record_no",
        "header",
        posexplode_outer("fields").alias("index", "cell"),
    )
    column_name = get("header", "index").alias("column_name")
    non_missing_df = cells_df.filter(~is_missing(col("cell")))
    return non_missing_df.select("file_id", "record_no", column_name, "cell")


def header_slugs(parsed_df: DataFrame) -> DataFrame:
    """Return `file_id`, `feed` and `slug` for each metric column, including header-only files."""
    columns_df = parsed_df.select("file_id", "feed", explode("header").alias("slug"))
    return columns_df.filter(~col("slug").isin(*METADATA_COLUMNS))
