"""Per-match summary of loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from touchline.feeds import SIDES
from touchline.functions.numeric import finite_or_null
from touchline.operators.frames import union_labelled
from touchline.warehouse import Warehouse


def match_overview(warehouse: Warehouse) -> DataFrame:
    """Return each match with its team names, fact counts and sum of finite fact values."""
    facts = {"team_facts": warehouse.team_stat, "player_facts": warehouse.player_stat}
    counts = [count_if(col("kind") == kind).alias(kind) for kind in facts]
    total = F.sum(finite_or_null("value")).alias("value_total")
    fact_summary = union_labelled("kind", facts).groupBy("event_id").agg(*counts, total)
    matches = warehouse.match.join(fact_summary, "event_id", "left").fillna(
        0, list(facts)
    )
    for side in SIDES:
        team_names = warehouse.team.toDF(f"{side}_team_id", f"{side}_team")
        matches = matches.join(team_names, f"{side}_team_id", "left")
    return matches.select("event_id", "home_team", "away_team", *facts, "value_total")
