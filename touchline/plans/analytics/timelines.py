"""Match-by-match timelines for teams and players.

Matches have no date, so they are ordered by the provider's send time, then by id. One club may
field teams in hundreds of groups, so a timeline is not assumed to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lag, min_by, to_date, when

from touchline.feeds import parse_feed_columns
from touchline.functions.numeric import is_finite
from touchline.operators.keyed import first_per_key
from touchline.operators.ordered import (
    CHUNK_ROWS,
    POSITION,
    running_max,
    running_min,
    running_sum,
    with_lookback_window,
    with_position,
    with_running_aggregates,
)


def _build_timeline(df: DataFrame, entity_col: str) -> DataFrame:
    """Keep the first row without nulls per match and entity, and add its chronological position."""
    deduplicated = first_per_key(df.dropna(), ["event_id", entity_col], "line_id").drop(
        "line_id"
    )
    return with_position(deduplicated, [entity_col, "sent_at", "event_id"])


def team_form(
    team_feed: DataFrame, window_size: int = 5, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return mean goals over the last `window_size` matches and the scoring streak per team and match."""
    rows = parse_feed_columns(team_feed, "event_id", "team_id", "sent_at", "score")
    timeline = _build_timeline(rows.filter(is_finite("score")), "team_id")
    with_form = with_lookback_window(
        timeline,
        ["team_id"],
        window_size - 1,
        lambda window: {
            "form_avg": avg("score").over(window.rowsBetween(1 - window_size, 0))
        },
        chunk_rows,
    )
    position = col(POSITION)
    running_aggs = {
        "start": running_min(position - 1),
        "last_blank": running_max(when(col("score") <= 0, position)),
    }
    return with_running_aggregates(
        with_form, ["team_id"], running_aggs, chunk_rows
    ).select(
        "team_id",
        "event_id",
        (position - col("start")).alias("match_no"),
        col("score").alias("goals"),
        "form_avg",
        (position - coalesce("last_blank", "start")).alias("scoring_streak"),
    )


def team_spells(player_feed: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Group each player's consecutive matches for a team into spells. Rejoining starts a new spell."""
    rows = parse_feed_columns(
        player_feed, "event_id", "player_id", "team_id", "sent_at"
    )
    with_previous_team = with_lookback_window(
        _build_timeline(rows, "player_id"),
        ["player_id"],
        1,
        lambda window: {"previous_team_id": lag("team_id").over(window)},
        chunk_rows,
    )
    team_changed = ~col("team_id").eqNullSafe(col("previous_team_id"))
    running_aggs = {"spell_no": running_sum(team_changed.cast("bigint"))}
    return (
        with_running_aggregates(
            with_previous_team, ["player_id"], running_aggs, chunk_rows
        )
        .groupBy("player_id", "spell_no", "team_id")
        .agg(
            min_by("previous_team_id", POSITION).alias("previous_team_id"),
            count("*").alias("match_count"),
            to_date(F.min("sent_at")).alias("first_day"),
            to_date(F.max("sent_at")).alias("last_day"),
        )
    )
