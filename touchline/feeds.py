"""Column definitions and cell parsing for the wide-format team and player feeds.

A raw feed is a DataFrame of unparsed string columns from the source file, plus a unique, sortable
`line_id` that records arrival order. It may also have a `sent_at` column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    lit,
    transform,
    when,
)

from touchline.functions.cells import as_id, as_number, as_text, column
from touchline.schema import PLAYER_STAT, TEAM_STAT, Table

ARRIVAL_COLUMNS = ("line_id", "sent_at")

# Metadata columns. Any feed column that is neither metadata nor an arrival column is a metric.
ID_COLUMNS = ("event_id", "league_id", "season_id", "team_id", "player_id")
NAME_COLUMNS = ("season_name", "team_name", "player_name")
LABEL_COLUMNS = (
    "team_qualifier",
    "event_status",
    "match_status",
    "starter",
    "position",
)
METADATA_COLUMNS = ID_COLUMNS + NAME_COLUMNS + LABEL_COLUMNS

# Valid labels. Any other spelling is treated as no side or position.
SIDES = ("home", "away")
POSITIONS = ("DF", "FW", "GK", "MF")


@dataclass(frozen=True)
class FeedKind:
    """Definition of a feed: its key, pass-through and required columns, and target fact table."""

    name: str
    key: tuple[str, str]
    carried: tuple[str, ...]
    required: tuple[str, ...]
    table: Table


TEAM_FEED = FeedKind(
    name="team",
    key=("event_id", "team_id"),
    carried=(),
    required=(
        "event_id",
        "league_id",
        "season_id",
        "season_name",
        "team_id",
        "team_name",
        "team_qualifier",
    ),
    table=TEAM_STAT,
)
# Players change teams, so each fact stores the team from its source row.
PLAYER_FEED = FeedKind(
    name="player",
    key=("event_id", "player_id"),
    carried=("team_id",),
    required=("event_id", "team_id", "team_name", "player_id", "player_name"),
    table=PLAYER_STAT,
)
FEEDS = (TEAM_FEED, PLAYER_FEED)


def metric_columns(feed_df: DataFrame) -> list[str]:
    """Return a feed's metric slugs: all column names except the arrival and metadata columns."""
    return [
        name
        for name in feed_df.columns
        if name not in ARRIVAL_COLUMNS + METADATA_COLUMNS
    ]


def read_cell(name: str, cell: Column | None = None) -> Column:
    """Parse a cell as an ID, string or number based on its column `name`; null if invalid."""
    cell = column(name) if cell is None else cell
    if name in ARRIVAL_COLUMNS:
        return cell
    if name in ID_COLUMNS:
        return as_id(cell.cast("string"))
    if name in METADATA_COLUMNS:
        return as_text(cell.cast("string"))
    return as_number(cell.cast("string"))


def parse_feed_columns(raw_df: DataFrame, *names: str) -> DataFrame:
    """Parse the named columns of a raw feed (all by default) and return them with `line_id`."""
    output_cols = list(dict.fromkeys(["line_id", *(names or raw_df.columns)]))
    slugs = [name for name in metric_columns(raw_df) if name in output_cols]
    if len(slugs) <= 1:
        return raw_df.select([read_cell(name).alias(name) for name in output_cols])

    # Parse all metrics with one array transform. A parser per column would generate a method too
    # large for the JVM to compile, making the whole scan several times slower.
    raw_metrics = array([column(slug).cast("string") for slug in slugs])
    non_metric_cols = [
        read_cell(name).alias(name) for name in output_cols if name not in slugs
    ]
    parsed_df = raw_df.select(
        *non_metric_cols, transform(raw_metrics, as_number).alias("numbers")
    )
    metric_exprs = {slug: f"numbers[{index}]" for index, slug in enumerate(slugs)}
    return parsed_df.selectExpr(
        [metric_exprs.get(name, name) for name in output_cols]
    ).toDF(*output_cols)


def most_frequent_position() -> Column:
    """Aggregate to the most frequent valid position, or null. Ties follow `POSITIONS` order."""
    counts = array([count_if(col("position") == label) for label in POSITIONS])
    mode_index = array_position(counts, array_max(counts)).cast("int")
    return when(array_max(counts) > 0, element_at(lit(list(POSITIONS)), mode_index))
