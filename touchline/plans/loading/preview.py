"""Build a leaderboard directly from a team CSV to preview a feed before loading it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from touchline.feeds import TEAM_FEED, metric_columns, parse_feed_columns
from touchline.plans.loading import catalog, dimensions, facts
from touchline.plans.reports.standard import top_teams
from touchline.schema import METRIC, TEAM, TEAM_STAT
from touchline.sources import wide_csv
from touchline.sources.scratch import materialize
from touchline.warehouse import Warehouse


def rank_teams_from_csv(
    spark: SparkSession,
    team_csv: str,
    metric: str = "score",
    k: int = 10,
    multiline: bool = False,
) -> DataFrame:
    """Return `place`, `team` and `total` for the top `k` team names by the sum of a metric.

    Facts and names are built as in a regular load, but constraints are not validated.
    """
    raw_df = wide_csv.read_feed(spark, team_csv, TEAM_FEED, multiline)
    selected_slugs = [slug for slug in metric_columns(raw_df) if slug == metric]
    rows = materialize(
        parse_feed_columns(raw_df, *TEAM_FEED.key, "team_name", *selected_slugs)
    )
    metrics = catalog.build_catalog(rows)
    tables = {
        METRIC: metrics,
        TEAM: dimensions.teams(rows),
        TEAM_STAT: facts.with_metric_id(
            facts.deduplicate_metric_values(rows, TEAM_FEED), metrics
        ),
    }
    leaders = top_teams(Warehouse.from_frames(spark, tables), metric, k)
    # An unpartitioned window is safe here because it only processes the top k rows.
    place = row_number().over(Window.orderBy(desc("total"), asc_nulls_last("team")))
    return leaders.select(place.alias("place"), "team", "total")
