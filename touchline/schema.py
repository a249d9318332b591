"""Schemas of the eight warehouse tables: types, keys, foreign keys, length limits and file layout.

The data files do not enforce these constraints. Loads, audits, repairs and deletes all derive
their rules from these definitions.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID_LENGTH = 50


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` makes it a foreign key; `cascade` enables cascading deletes."""

    name: str
    type: DataType = StringType()
    length: int | None = None
    required: bool = False
    parent: "Table | None" = None
    cascade: bool = False


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition whose first field is the primary key.

    Files are partitioned by `partition_by` and sorted by `sort_by`. `lookup_by` lists additional
    columns that are used in point lookups but are not clustered by the sort order.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return self.name

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def is_numbered(self) -> bool:
        """Whether the primary key is a surrogate that loads increment from the current maximum."""
        return self.fields[0].type == LongType()

    @property
    def natural_key(self) -> list[str]:
        """The columns a load uses to match incoming rows to existing ones."""
        return list(self.unique or [self.primary_key])

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The column sets that must be unique: the primary key and the unique key, if any."""
        return [key for key in [(self.primary_key,), self.unique] if key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def layout(self) -> list[str]:
        """The on-disk sort order, chosen so that common filters skip most files."""
        return [*self.partition_by, *self.sort_by] or [self.primary_key]


def _text_key(name: str) -> Field:
    return Field(name, length=ID_LENGTH, required=True)


def _serial_key(name: str) -> Field:
    return Field(name, LongType(), required=True)


def _foreign_key(
    parent: Table, name: str | None = None, cascade: bool = False
) -> Field:
    key = parent.fields[0]
    return Field(name or key.name, key.type, key.length, parent=parent, cascade=cascade)


LEAGUE = Table(
    "wh_league",
    (
        _text_key("league_id"),
        Field("name", length=100, required=True),
        Field("country", length=100),
    ),
)
SEASON = Table(
    "wh_season",
    (
        _text_key("season_id"),
        Field("name", length=50, required=True),
        _foreign_key(LEAGUE, cascade=True),
    ),
)
TEAM = Table(
    "wh_team", (_text_key("team_id"), Field("name", length=100, required=True))
)
PLAYER = Table(
    "wh_player", (_text_key("player_id"), Field("name", length=150, required=True))
)
MATCH = Table(
    "wh_match",
    (
        _text_key("event_id"),
        _foreign_key(SEASON),
        Field("status", length=50),
        _foreign_key(TEAM, "home_team_id"),
        _foreign_key(TEAM, "away_team_id"),
    ),
    sort_by=("season_id", "home_team_id", "away_team_id"),
)
METRIC = Table(
    "wh_metric",
    (
        _serial_key("statistic_id"),
        Field("slug", length=100, required=True),
        Field("display_name", length=150, required=True),
    ),
    unique=("slug",),
)
TEAM_STAT = Table(
    "wh_team_stat",
    (
        _serial_key("stat_record_id"),
        _foreign_key(MATCH, cascade=True),
        _foreign_key(TEAM),
        _foreign_key(METRIC),
        Field("value", DoubleType(), required=True),
    ),
    unique=("event_id", "team_id", "statistic_id"),
    partition_by=("statistic_id",),
    sort_by=("event_id", "team_id"),
)
PLAYER_STAT = Table(
    "wh_player_stat",
    (
        _serial_key("stat_record_id"),
        _foreign_key(MATCH, cascade=True),
        _foreign_key(PLAYER),
        _foreign_key(TEAM),
        _foreign_key(METRIC),
        Field("value", DoubleType(), required=True),
    ),
    unique=("event_id", "player_id", "statistic_id"),
    partition_by=("statistic_id",),
    sort_by=("team_id", "player_id", "event_id"),
    lookup_by=("event_id", "player_id"),
)

# In dependency order: every table comes after the tables it references.
PARENT_TABLES = (LEAGUE, SEASON, TEAM, PLAYER, MATCH, METRIC)
FACT_TABLES = (TEAM_STAT, PLAYER_STAT)
TABLES = PARENT_TABLES + FACT_TABLES
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Table names used when the warehouse is stored in a relational database.
RELATIONAL_NAMES = {
    LEAGUE: "league",
    SEASON: "season",
    TEAM: "team",
    PLAYER: "player",
    MATCH: "match",
    METRIC: "statistics",
    TEAM_STAT: "team_statistics",
    PLAYER_STAT: "player_statistics",
}
