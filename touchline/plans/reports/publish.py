"""Run and publish all standard reports in one job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.operators.frames import map_concurrently, create_local_df
from touchline.plans.reports import standard
from touchline.sources.published import overwrite_parquet
from touchline.sources.scratch import scratch_scope
from touchline.warehouse import Warehouse


@dataclass(frozen=True)
class ReportOptions:
    """Report parameters: the player to summarise, the leaderboard size and the metric slugs."""

    player_id: str
    k: int = 10
    goals: str = "score"
    assists: str = "assists"
    possession: str = "ball_possession"
    shots: str = "shots_total"
    chances: str = "chances_created"


# The `ReportOptions` fields that hold a metric slug.
REPORT_METRICS = ("goals", "assists", "possession", "shots", "chances")

REPORTS = {
    "list_metrics": lambda wh, opts: standard.list_metrics(wh),
    "top_teams": lambda wh, opts: standard.top_teams(wh, opts.goals, opts.k),
    "team_home_away": lambda wh, opts: standard.team_home_away(wh, opts.possession),
    "top_scorers": lambda wh, opts: standard.top_players(wh, opts.goals, opts.k),
    "top_assists": lambda wh, opts: standard.top_players(wh, opts.assists, opts.k),
    "home_advantage": lambda wh, opts: standard.home_advantage(
        wh, [opts.shots, opts.possession]
    ),
    "player_summary": lambda wh, opts: standard.player_summary(wh, opts.player_id),
    "team_ranking": lambda wh, opts: standard.team_ranking(wh, opts.chances),
    "teams_above_average": lambda wh, opts: standard.teams_above_average(
        wh, opts.goals
    ),
}


def publish_reports(
    warehouse: Warehouse, output_dir: str, options: ReportOptions
) -> DataFrame:
    """Write each report to `<output_dir>/<report>` and return the row counts read back.

    Preserves each report's sort order and overwrites the output of any previous run.
    """
    spark = warehouse.spark

    def publish_report(name: str) -> tuple[str, int]:
        report_df = REPORTS[name](warehouse, options)
        path = f"{output_dir}/{name}"
        overwrite_parquet(report_df, path)
        return name, spark.read.schema(report_df.schema).parquet(path).count()

    with scratch_scope(spark):
        row_counts = map_concurrently(spark, publish_report, REPORTS)
    return create_local_df(
        spark, row_counts.values(), "report string, row_count bigint"
    )
