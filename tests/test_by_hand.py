"""Test queries against hand-computed results on a small synthetic dataset."""

from datetime import datetime
from math import inf, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import assert_rows_equal
from tests.samples import PLAYER_HEADER, TEAM_HEADER
from touchline.queries import all_queries
from touchline.schema import TABLES

SCORE, SHOTS, MINUTES = 1, 2, 3
STAR_PLAYER_ID = "fx:player:7"

# m5 has the same home and away team, m6 has no season, and m7 has no away team and no facts.
MATCHES = [("m1", "S1", "A", "B"), ("m2", "S1", "B", "C"), ("m3", "S1", "A", "C")]
MATCHES += [("m4", "S2", "B", "A"), ("m5", "S2", "D", "D"), ("m6", None, "C", "A")]
MATCHES += [("m7", "S2", "E", None)]
TEAM_FACTS = [
    *[
        ("m1", "A", SCORE, 2),
        ("m1", "B", SCORE, 0),
        ("m2", "B", SCORE, 1),
        ("m2", "C", SCORE, 1),
    ],
    *[("m3", "A", SCORE, inf), ("m3", "A", SCORE, 2), ("m3", "C", SCORE, 0)],
    *[("m4", "B", SCORE, 3), ("m4", "A", SCORE, 1), ("m4", "B", SCORE, 5)],
    *[
        ("m5", "D", SCORE, 3),
        ("m6", "C", SCORE, 0),
        ("m6", "A", SCORE, 0),
        (None, "A", SCORE, 9),
    ],
    *[
        ("m1", "A", SHOTS, 8),
        ("m1", "B", SHOTS, 2),
        ("m2", "B", SHOTS, 2),
        ("m1", None, SHOTS, 7),
    ],
]
# Ten friendlies absent from the match table. The star player and q play all ten; r plays nine.
FRIENDLY_MATCH_FACTS = [
    (f"f{n}", player, "A", MINUTES, 0 if (n, player) == (0, "r") else 90)
    for n in range(10)
    for player in (STAR_PLAYER_ID, "q", "r")
]
PLAYER_FACTS = [
    *[
        ("m1", STAR_PLAYER_ID, "A", MINUTES, 450),
        ("m1", STAR_PLAYER_ID, "A", SCORE, 1),
        ("m1", STAR_PLAYER_ID, "A", SCORE, 4),
    ],
    *[("m1", "q", "A", MINUTES, 900), ("m1", "q", "A", SCORE, 2)],
    *[("m2", "r", "B", MINUTES, 450), ("m2", "r", "B", SCORE, 0)],
    *[
        ("m2", "s", "B", MINUTES, 449),
        ("m2", "s", "B", SCORE, 1),
        ("m3", "s", None, SCORE, 1),
    ],
    *[("m3", "t", None, SCORE, 9), ("f1", "q", "B", SCORE, 3), *FRIENDLY_MATCH_FACTS],
]
WAREHOUSE_ROWS = {
    "wh_league": [("L1", "One", "Spain"), ("L2", "One", None)],
    "wh_season": [("S1", "2019/20", "L1"), ("S2", "2022 Cup", "L2")],
    "wh_team": [("A", "Alba"), ("B", "Brisa")],
    "wh_player": [(STAR_PLAYER_ID, "Ana"), ("q", "Bo"), ("r", None), ("s", "Bo")],
    "wh_match": [
        (event_id, season_id, "closed", *team_ids)
        for event_id, season_id, *team_ids in MATCHES
    ],
    "wh_metric": [
        (SCORE, "score", "S"),
        (SHOTS, "shots_total", "T"),
        (MINUTES, "minutes_played", "M"),
    ],
    "wh_team_stat": [
        (record_id, *fact) for record_id, fact in enumerate(TEAM_FACTS, start=1)
    ],
    "wh_player_stat": [
        (record_id, *fact) for record_id, fact in enumerate(PLAYER_FACTS, start=1)
    ],
}
# The first field of each row is sent_at in MM-DD format.
FEEDS = {
    "team_feed": f"""sent_at,{TEAM_HEADER},score
02-01,e2,L,S,s,A,Alba,home,0
02-01,e2,L,S,s,B,Brisa,away,0
01-05, e1 ,L,,,A,Alba,home,2
01-05,e1,L,S,s,B,brisa,away,1
01-09,e1,L,S,s,A,ALBA,home,7
03-01,e3,L,S,s,A,Alba,home,junk
03-02,e3,L,S,s,A,,home,4
,e4,L,S,s,A,Alba,Home,1
03-03,,L,S,s,C,Costa,away,1""",
    "player_feed": f"""sent_at,{PLAYER_HEADER},score
03-01,e3,A,,p,Ana,1
01-05,e1,A,,p,Ana,NA
01-20,m1,A,,p,Ana M.,x
02-01,e2,B,,p,Ana M.,1
02-02,e1,B,,p,,2
,e9,A,,q,Bo,1
02-03,e1,A,,,Cy,1""",
}

# Expected Elo score for A against B in February, after A's win in January.
FAVOURITE_EXPECTED_SCORE = 1 / (1 + 10 ** (-32 / 400))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for table in TABLES:
        records = [dict(zip(table.columns, row)) for row in WAREHOUSE_ROWS[table.name]]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    for name, csv_text in FEEDS.items():
        header, *lines = (line.split(",") for line in csv_text.splitlines())
        records = [
            {"line_id": n} | dict(zip(header, line))
            for n, line in enumerate(lines, start=1)
        ]
        for record in records:
            month_day = record["sent_at"]
            record["sent_at"] = (
                datetime.fromisoformat(f"2024-{month_day}") if month_day else None
            )
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")
    delivery = {
        "file_id": [1],
        "feed": ["player"],
        "content": [f"{PLAYER_HEADER},runs_3rd_zone"],
    }
    pq.write_table(pa.table(delivery), data_dir / "csv_files.parquet")
    return str(data_dir)


def test_result_ordering_and_metric_display_names(spark, folder):
    queries = all_queries()
    by_margin_df = queries["results_by_margin"](spark, folder).select("event_id")
    assert_rows_equal(by_margin_df, zip(["m1", "m3", "m4", "m2", "m6"]), ordered=True)
    top_performances_df = queries["best_performances"](
        spark, folder, "minutes_played", k=2
    )
    assert_rows_equal(
        top_performances_df.select("player_id", "value"),
        [("q", 900.0), (STAR_PLAYER_ID, 450.0)],
        ordered=True,
    )
    metric_names_df = queries["delivered_metric_names"](spark, folder)
    assert_rows_equal(metric_names_df, [("runs_3rd_zone", 1, "Runs 3Rd Zone")])
