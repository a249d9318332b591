from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, collect_tables, feed, rows
from tests.samples import PLAYER_HEADER, TEAM_CSV, TEAM_HEADER
from touchline import Store
from touchline.operators.frames import create_local_df
from touchline.sources.tables import read_feed_stream
from touchline.streaming import facts, loading, monitors
from touchline.streaming.replay import ReplaySource, replay


def catch_up(store, make_job, *sources) -> Store:
    """Simulate a process restart by reopening the store from its path and running the job."""
    reopened = Store(store.spark, store.root)
    make_job(reopened, *[source.stream() for source in sources]).catch_up()
    return reopened


def collect_without_record_ids(store):
    return {
        name: sorted(
            (row[1:] if name.endswith("_stat") else row for row in table), key=repr
        )
        for name, table in collect_tables(store).items()
    }


def test_late_team_rows_resolve_names_and_sides_like_batch_load(spark, store):
    lines = ["m1,L,S,s,A,Alba,home", "m2,L,S,s,,,home", "m1,L,S,s,B,Brisa,away"]
    lines += [
        "m2,L,S,s,A,Renamed,home",
        "m1,L,S,s,A,Renamed,away",
        "m3,L,S,s,B,Renamed,away",
    ]
    team_df = feed(spark, "\n".join([TEAM_HEADER, *lines]))
    player_df = feed(spark, f"{PLAYER_HEADER}\nm1,B,Brisa CF,p1,Ana")
    tables = collect_tables(replay(store, loading.load_job, team_df, player_df))
    assert tables["wh_team"] == [("A", "Alba"), ("B", "Brisa")]
    assert [row[3:] for row in tables["wh_match"]] == [
        ("A", "B"),
        (None, None),
        (None, "B"),
    ]


@pytest.mark.parametrize("parts", [1, 4])
def test_fact_is_emitted_once_regardless_of_batch_boundaries(spark, store, parts):
    lines = ["m,,,,A,,,junk,1", "m,,,,A,,,2,5", ",,,,A,,,7,7", " m ,,,,A,,,3,6"]
    raw_df = feed(spark, "\n".join([f"{TEAM_HEADER},score,fouls", *lines]))
    store = replay(store, facts.team_facts_job, raw_df, parts=parts)
    expected = [("m", "A", "score", 2.0, 2), ("m", "A", "fouls", 1.0, 1)]
    assert_rows_equal(store.read(facts.TEAM_FACTS), expected)


def test_match_result_is_emitted_once_when_both_sides_have_arrived(spark, store):
    lines = ["m1,,,,A,,home,1", "m2,,,,A,,home,1", "m1,,,,B,,away,inf"]
    lines += ["m1,,,,C,,home,9", "m1,,,,B,,away,2", "m2,,,,B,,Away,0"]
    lines += ["m1,,,,B,,away,0", "m3,,,,A,,away,0", "m3,,,,A,,home,0"]
    source = ReplaySource(
        feed(spark, "\n".join([f"{TEAM_HEADER},score", *lines])), "line_id", parts=3
    )
    first = ("m1", "A", "B", 1.0, 2.0, "away")
    second = ("m3", "A", "A", 0.0, 0.0, "draw")
    for part, expected in enumerate([[], [first], [first, second]]):
        source.deliver(part)
        assert_rows_equal(
            catch_up(store, facts.match_results_job, source).read(facts.MATCH_RESULTS),
            expected,
        )


@pytest.mark.parametrize("job", [facts.team_facts_job, facts.match_results_job])
def test_results_do_not_depend_on_processing_time(spark, store, capsys, job):
    source = ReplaySource(feed(spark, TEAM_CSV), "line_id", parts=1)
    source.deliver(0)
    job(store, source.stream()).rows.explain(extended=True)
    assert "timestamp" not in capsys.readouterr().out.lower()


@pytest.mark.parametrize("parts", [1, 3])
def test_lateness_is_evaluated_per_row(spark, store, parts):
    times = [(10, 0), (9, 0), None, (12, 1), (11, 0), (10, 5)]
    data = [
        (
            line_id,
            sent_at and datetime(2024, 1, sent_at[0], 12, 0, sent_at[1]),
            "m" if line_id else " ",
            "A",
            "p",
        )
        for line_id, sent_at in enumerate(times)
    ]
    id_fields = "event_id string, team_id string, player_id string"
    raw_df = create_local_df(
        spark, data, f"line_id bigint, sent_at timestamp_ntz, {id_fields}"
    )
    store = replay(
        store,
        monitors.feed_health_job,
        raw_df,
        raw_df.filter("line_id = 5"),
        parts=parts,
    )
    expected = [
        ("team", date(2024, 1, 9), 1, 0, 0),
        ("team", date(2024, 1, 10), 2, 1, 1),
        ("team", date(2024, 1, 11), 1, 0, 1),
        ("team", date(2024, 1, 12), 1, 0, 0),
        ("team", None, 1, 0, 0),
        ("player", date(2024, 1, 10), 1, 0, 0),
    ]
    assert_rows_equal(store.read(monitors.FEED_HEALTH).drop("latest_sent_at"), expected)


def test_continuous_run_leaves_session_conf_unchanged(spark, store):
    source = ReplaySource(feed(spark, TEAM_CSV).coalesce(1), "line_id", parts=2)
    source.deliver(0)
    original_conf = spark.conf.getAll
    query = facts.team_facts_job(store, source.stream()).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read(facts.TEAM_FACTS).count() == 50
    assert spark.conf.getAll == original_conf
