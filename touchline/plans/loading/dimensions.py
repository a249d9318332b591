"""Build leagues, seasons, teams, players and matches from parsed feeds.

When rows conflict, the earliest is kept, even if its name is missing or too long. Validation is
left to the loader. Rows with a null key are dropped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from touchline.operators.frames import union_all, union_labelled
from touchline.operators.keyed import first_per_key
from touchline.schema import LEAGUE, PLAYER, SEASON, TEAM, Table

UNKNOWN_SEASON_ID = "N/A"


@dataclass(frozen=True)
class Labels:
    """Default values for attributes of new leagues and matches that the feeds do not supply."""

    league_name: str = "LaLiga"
    country: str = "Spain"
    match_status: str = "closed"


def deduplicate_candidates(
    candidates: Mapping[Table, Sequence[DataFrame]],
) -> DataFrame:
    """Return the first candidate per table and key: `table_name`, `key` and the other columns.

    Candidates have their table's columns plus `line_id`, and earlier DataFrames take precedence.
    All tables share two shuffles. Feeds repeat the same few names on most lines, so a hash
    aggregate removes duplicates first, leaving few rows for the sort that picks among variants.
    """
    combined = union_all(
        df.withColumnRenamed(table.primary_key, "key")
        .withColumns({"table_name": lit(table.name), "rank": lit(rank)})
        .filter(col("key").isNotNull())
        for table, dfs in candidates.items()
        for rank, df in enumerate(dfs)
    )
    variants = combined.groupBy(combined.drop("line_id").columns).agg(
        F.min("line_id").alias("line_id")
    )
    deduplicated = first_per_key(
        variants, ["table_name", "key"], struct("rank", "line_id")
    )
    return deduplicated.drop("rank", "line_id")


def select_table_rows(table: Table, deduplicated: DataFrame) -> DataFrame:
    """Select one table's rows from the output of `deduplicate_candidates`."""
    table_rows = deduplicated.filter(col("table_name") == table.name)
    return table_rows.select(col("key").alias(table.primary_key), *table.columns[1:])


def _build_dimension(table: Table, *candidates: DataFrame) -> DataFrame:
    return select_table_rows(table, deduplicate_candidates({table: candidates}))


def _league_candidates(team_rows: DataFrame, defaults: Labels) -> DataFrame:
    default_cols = {"name": lit(defaults.league_name), "country": lit(defaults.country)}
    return team_rows.select("league_id", "line_id").withColumns(default_cols)


def _season_candidates(team_rows: DataFrame) -> DataFrame:
    rows_with_league = team_rows.filter(col("league_id").isNotNull())
    return rows_with_league.selectExpr(
        "season_id", "season_name AS name", "league_id", "line_id"
    )


def _name_candidates(df: DataFrame, entity: str) -> DataFrame:
    return df.selectExpr("line_id", f"{entity}_id", f"{entity}_name AS name")


def dimension_candidates(
    team_rows: DataFrame,
    player_rows: DataFrame,
    match_rows: DataFrame,
    defaults: Labels,
) -> dict[Table, list[DataFrame]]:
    """Collect candidate rows per dimension from both feeds, plus season `N/A` if a match uses it."""
    missing_season = match_rows.filter(col("season_id") == UNKNOWN_SEASON_ID)
    return {
        LEAGUE: [_league_candidates(team_rows, defaults)],
        SEASON: [
            _season_candidates(team_rows),
            missing_season.selectExpr("season_id", "season_id AS name"),
        ],
        TEAM: [_name_candidates(df, "team") for df in (team_rows, player_rows)],
        PLAYER: [_name_candidates(player_rows, "player")],
    }


def build_leagues(team_rows: DataFrame, defaults: Labels = Labels()) -> DataFrame:
    """Build the league dimension with one row per league id in the team feed."""
    return _build_dimension(LEAGUE, _league_candidates(team_rows, defaults))


def build_seasons(team_rows: DataFrame) -> DataFrame:
    """Build the season dimension from each season's first row with a non-null league."""
    return _build_dimension(SEASON, _season_candidates(team_rows))


def team_candidates(*feeds: DataFrame) -> DataFrame:
    """Return all rows with a team id, tagged with the 1-based `feed_no` of their source feed."""
    by_feed = {
        feed_no: _name_candidates(df, "team")
        for feed_no, df in enumerate(feeds, start=1)
    }
    return union_labelled("feed_no", by_feed).filter(col("team_id").isNotNull())


def teams(*feeds: DataFrame) -> DataFrame:
    """Build the team dimension from all feeds. Names from earlier feeds take precedence."""
    return _build_dimension(TEAM, *[_name_candidates(df, "team") for df in feeds])


def players(player_rows: DataFrame) -> DataFrame:
    """Build the player dimension, taking each player's name from their first row."""
    return _build_dimension(PLAYER, _name_candidates(player_rows, "player"))


def _first_team(side: str) -> Column:
    return min_by("team_id", when(col("team_qualifier") == side, col("line_id")))


def matches(team_rows: DataFrame, defaults: Labels = Labels()) -> DataFrame:
    """Build each match from its first row's season and the teams on its first home and away rows.

    Qualifiers must match exactly, so `Home` is ignored. One aggregation computes all three values.
    """
    return (
        team_rows.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            coalesce(min_by("season_id", "line_id"), lit(UNKNOWN_SEASON_ID)).alias(
                "season_id"
            ),
            lit(defaults.match_status).alias("status"),
            _first_team("home").alias("home_team_id"),
            _first_team("away").alias("away_team_id"),
        )
    )
