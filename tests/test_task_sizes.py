"""Test that fact table jobs cap input size per task, even if the session allows larger partitions."""

import uuid

import pytest

from tests.helpers import assert_rows_equal, settings
from touchline import Warehouse
from touchline.plans.analytics.players import per_90_percentiles
from touchline.plans.analytics.teams import for_and_against
from touchline.schema import MATCH, METRIC, PLAYER, PLAYER_STAT, TEAM, TEAM_STAT
from touchline.session import PARTITION_SIZE_SETTINGS, small_tasks

SPLIT = "spark.sql.files.maxPartitionBytes"
OPENING = "spark.sql.files.openCostInBytes"
FACT_COUNT = 40_000


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Build a warehouse with two teams of one player each and two metrics per match."""
    facts_path = str(tmp_path_factory.mktemp("league") / "facts")
    spark.range(FACT_COUNT, numPartitions=1).selectExpr(
        "id AS stat_record_id",
        "string(id div 4) AS event_id",
        "string(id % 2) AS player_id",
        "string(id % 2) AS team_id",
        "id div 2 % 2 AS statistic_id",
        "double(id % 2 + 1) AS value",
    ).write.option("parquet.block.size", 16 << 10).parquet(facts_path)
    facts_df = spark.read.parquet(facts_path)
    ids_df = spark.range(2)
    side_exprs = "'0' AS home_team_id", "'1' AS away_team_id"
    frames = {
        TEAM: ids_df.selectExpr("string(id) AS team_id"),
        PLAYER: ids_df.selectExpr("string(id) AS player_id"),
        METRIC: ids_df.selectExpr(
            "id AS statistic_id", "if(id = 0, 'minutes_played', 'score') slug"
        ),
        MATCH: spark.range(FACT_COUNT // 4).selectExpr(
            "string(id) event_id", "'S' season_id", *side_exprs
        ),
    }
    frames |= {
        table: facts_df.select(table.columns) for table in (TEAM_STAT, PLAYER_STAT)
    }
    return Warehouse.from_frames(spark, frames)


@pytest.fixture
def largest_read(spark, league, monkeypatch):
    """Scale down partition sizes and yield a function returning the test's maximum rows read per task."""
    monkeypatch.setitem(PARTITION_SIZE_SETTINGS, SPLIT, 48 << 10)
    monkeypatch.setitem(PARTITION_SIZE_SETTINGS, "parquet.block.size", 16 << 10)
    context = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_max_records_read() -> int:
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        status_store = context._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        task_lists = [
            status_store.taskList(stage_id, 0, 1000)
            for job in jobs
            for stage_id in job.stageIds
        ]
        tasks = [
            task_list.apply(index)
            for task_list in task_lists
            for index in range(task_list.size())
        ]
        return max(
            task.taskMetrics().get().inputMetrics().recordsRead() for task in tasks
        )

    context.setLocalProperty("spark.jobGroup.id", job_group)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield get_max_records_read
    spark.conf.unset("spark.sql.files.minPartitionNum")
    context.setLocalProperty("spark.jobGroup.id", None)


def test_small_tasks_only_lowers_settings_and_restores_them_on_failure(spark):
    with settings(spark, {SPLIT: "1g", OPENING: "1k"}):
        with pytest.raises(KeyError), small_tasks(spark):
            with small_tasks(spark):
                assert spark.conf.get(OPENING) == "1k"
            assert spark.conf.get(SPLIT) == str(PARTITION_SIZE_SETTINGS[SPLIT])
            raise KeyError
        assert spark.conf.get(SPLIT) == "1g"
        assert spark.conf.get("parquet.block.size", None) is None


def test_fact_writes_limit_task_size(league, store, largest_read):
    store.commit(append={PLAYER_STAT.name: league.player_stat})
    assert largest_read() < FACT_COUNT / 2
    assert store.read(PLAYER_STAT.name).count() == FACT_COUNT


def test_for_and_against_limits_task_size(league, largest_read):
    goals_df = for_and_against(league).filter("slug = 'score'").drop("slug")
    match_count = FACT_COUNT // 4
    assert_rows_equal(
        goals_df,
        [("0", match_count, 1.0, 2.0, 0), ("1", match_count, 2.0, 1.0, match_count)],
    )
    assert largest_read() < FACT_COUNT / 2


def test_per_90_percentiles_limits_task_size(league, largest_read):
    rates_df = per_90_percentiles(league).select(
        "slug", "player_id", "total", "per_90", "percentile"
    )
    assert_rows_equal(
        rates_df,
        [
            ("score", "0", FACT_COUNT / 4, 90.0, 1.0),
            ("score", "1", FACT_COUNT / 2, 90.0, 1.0),
        ],
    )
    assert largest_read() < FACT_COUNT / 2
