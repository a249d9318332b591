"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tests.helpers import LARGE_DATA_CONF, settings, warehouse
from touchline.operators.keyed import flag_possible_duplicates
from touchline.operators.ordered import with_rank
from touchline.operators.overlap import frequent_pairs
from touchline.plans.maintenance.dump import write_dump
from touchline.queries import all_queries
from touchline.schema import TEAM_STAT
from touchline.streaming.loading import load_job

PURE_SQL_QUERIES = [
    "head_to_head",
    "player_team_spells",
    "read_wide_csv",
    "season_metric_coverage",
    "season_standings",
    "team_form",
    "team_ranking",
    "teammate_partnerships",
    "teams_above_average",
    "top_scorers",
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark):
    """Return a function that captures every physical plan executed to build and evaluate a DataFrame."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return [recent.apply(index) for index in range(recent.size())]

    def capture_plans(build_df) -> str:
        previous_ids = {execution.executionId() for execution in get_executions()}
        build_df().write.format("noop").mode("overwrite").save()
        plans = [
            e.physicalPlanDescription()
            for e in get_executions()
            if e.executionId() not in previous_ids
        ]
        return "\n".join(plan.partition("== Initial Plan ==")[0] for plan in plans)

    return capture_plans


@pytest.mark.parametrize("name", PURE_SQL_QUERIES)
def test_large_table_plans_avoid_broadcasts_cartesian_products_and_python(
    spark, sample_tables, plans_run_by, name
):
    with settings(spark, LARGE_DATA_CONF):
        plan = plans_run_by(lambda: all_queries()[name](spark, sample_tables))
    assert "FileScan" in plan
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)
    assert not re.search(
        r"Window .*\n.*Sort .*\n(.*QueryStage.*\n)?.*Exchange SinglePartition", plan
    )


def test_leaderboards_apply_group_limit_before_shuffle(spark, sample_tables, plan_of):
    plan = plan_of(all_queries()["season_player_leaderboards"](spark, sample_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


# Spark's default AQE skew join settings, scaled down to trigger on a few rows.
SKEW_JOIN_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def compute_frequent_pairs(df, member_expr, group_expr):
    memberships_df = df.selectExpr(
        f"{member_expr} AS member", f"{group_expr} AS squad", "1 AS weight"
    )
    return frequent_pairs(memberships_df, ["squad"], at_least=2)


@pytest.fixture
def plans_of_job(spark, plans_run_by):
    """Return a function that captures the executed plans of a job that returns no DataFrame."""

    def capture_plans(job, *args) -> str:
        def build_df():
            job(*args)
            return spark.range(0)

        return plans_run_by(build_df)

    return capture_plans


def test_dump_does_not_join_facts_to_orphan_rows(spark, plans_of_job, tmp_path):
    wh = warehouse(
        spark, team_stat=[(1, None, None, None, 1.0), (2, "gone", None, None, 2.0)]
    )
    assert "Join [stat_record_id#" not in plans_of_job(write_dump, wh, str(tmp_path))
    csv_contents = [
        path.read_text() for path in (tmp_path / "team_statistics").glob("*.csv")
    ]
    assert [line for text in csv_contents for line in text.splitlines()[1:]] == [
        "1,,,,1.0"
    ]


def test_coarse_mode_flags_all_duplicates_and_preserves_rows(spark):
    df = spark.range(1040).selectExpr(
        "string(id % 1000) AS key", "id % 1000 < 40 AS repeats"
    )
    flagged = flag_possible_duplicates(
        df, ["key"], coarse=True, sieve_words=8
    ).collect()
    assert len(flagged) == 1040
    assert all(row.may_repeat for row in flagged if row.repeats)
    assert 80 < sum(row.may_repeat for row in flagged) < 200
