"""Match results derived from stored goals, and the standings and aggregates built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from touchline.feeds import SIDES
from touchline.operators.ordered import with_rank
from touchline.schema import TEAM_STAT
from touchline.warehouse import Warehouse


def match_results(warehouse: Warehouse, slug: str = "score") -> DataFrame:
    """Return home and away scores for matches between distinct teams where both scores are finite."""
    goals = warehouse.sheet(TEAM_STAT, [slug])
    results = warehouse.match.filter(col("home_team_id") != col("away_team_id"))
    for side in SIDES:
        team_col = f"{side}_team_id"
        results = results.join(
            goals.toDF("event_id", team_col, f"{side}_goals"), ["event_id", team_col]
        )
    return results.select(
        "event_id",
        "season_id",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
    )


def outcome() -> Column:
    """Classify a result as `home`, `draw` or `away` from `home_goals` and `away_goals`."""
    home = col("home_goals")
    away = col("away_goals")
    return when(home > away, "home").when(home < away, "away").otherwise("draw")


def unpivot_home_away(
    results: DataFrame, *passthrough_cols: str, figure: str = "goals"
) -> DataFrame:
    """Unpivot each result into one row per team.

    Each row has `team_id`, `opponent_id`, `at_home`, `{figure}_for` and `{figure}_against`.
    """

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            lit(side == "home").alias("at_home"),
            col(f"{side}_{figure}").alias(f"{figure}_for"),
            col(f"{opponent_side}_{figure}").alias(f"{figure}_against"),
        )

    return results.select(
        *passthrough_cols,
        inline(
            array(build_team_struct("home", "away"), build_team_struct("away", "home"))
        ),
    )


def _win_draw_loss_counts(
    wins_col: str, draws_col: str, losses_col: str, counted: Column | bool = True
) -> list[Column]:
    scored = col("goals_for")
    conceded = col("goals_against")
    return [
        count_if((scored > conceded) & counted).alias(wins_col),
        count_if((scored == conceded) & counted).alias(draws_col),
        count_if((scored < conceded) & counted).alias(losses_col),
    ]


def standings(warehouse: Warehouse) -> DataFrame:
    """Rank each season's teams by points, goal difference and goals scored; ties share a rank."""
    results = match_results(warehouse).filter(col("season_id").isNotNull())
    team_totals = (
        unpivot_home_away(results, "season_id")
        .groupBy("season_id", "team_id")
        .agg(
            count("*").alias("played"),
            *_win_draw_loss_counts("won", "drawn", "lost"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
        .withColumn("points", 3 * col("won") + col("drawn"))
        .withColumn("difference", col("goals_for") - col("goals_against"))
    )
    ranked = with_rank(
        team_totals, ["season_id"], ["points", "difference", "goals_for"], "place"
    )
    return ranked.drop("difference")


def head_to_head(warehouse: Warehouse) -> DataFrame:
    """Return the all-time record for each pair of opponents; `team_a` has the lower id."""
    return (
        unpivot_home_away(match_results(warehouse))
        .filter(col("team_id") < col("opponent_id"))
        .groupBy(col("team_id").alias("team_a"), col("opponent_id").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            *_win_draw_loss_counts("wins_a", "draws", "wins_b"),
            F.sum("goals_for").alias("goals_a"),
            F.sum("goals_against").alias("goals_b"),
        )
    )


def league_season_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up results, goals and team counts by season, league and country, with a grand total."""
    rollup_cols = ["country", "league_id", "season_id"]
    count_cols = ["match_count", "home_wins", "draws", "away_wins"]
    at_home = col("at_home")
    # Count each match on its home row only, but keep both rows for the distinct team count.
    team_totals = (
        unpivot_home_away(match_results(warehouse), "season_id")
        .groupBy("season_id", "team_id")
        .agg(
            count_if(at_home).alias("match_count"),
            *_win_draw_loss_counts(*count_cols[1:], counted=at_home),
            F.sum("goals_for").alias("goals"),
        )
    )
    levels = lit(["season", "league", "country", "all"])
    return (
        team_totals.join(warehouse.season.select("season_id", "league_id"), "season_id")
        .join(warehouse.league.select("league_id", "country"), "league_id")
        .rollup(*rollup_cols)
        .agg(
            levels[bit_count(grouping_id())].alias("level"),
            *[F.sum(name).alias(name) for name in count_cols],
            F.sum("goals").alias("goals"),
            count_distinct("team_id").alias("teams"),
        )
        .filter(col("match_count") > 0)
        .withColumn("goals_per_match", col("goals") / col("match_count"))
        .select("level", *rollup_cols, *count_cols, "goals_per_match", "teams")
    )
