import sqlite3
from urllib.parse import urlparse

import duckdb
import pytest

from tests.helpers import rows, settings, warehouse
from touchline.operators.frames import create_local_df
from touchline.plans.maintenance import layout, player_totals
from touchline.schema import LEAGUE, MATCH, METRIC, PLAYER_STAT, SEASON, TEAM_STAT
from touchline.sources import files
from touchline.sources.tables import DELETE_REQUESTS_SCHEMA


def requests(spark, *records):
    return create_local_df(spark, records, DELETE_REQUESTS_SCHEMA)


def add(store, table, *records):
    store.commit(
        append={table.name: create_local_df(store.spark, records, table.schema)}
    )


def test_subtract_matches_is_idempotent_and_handles_extreme_values(spark, store):
    facts = [("m1", "p", 1e300), ("m1", "p", 1e17), ("m2", "p", 0.1), (None, "p", 0.2)]
    facts += [("m1", "q", 1.0), ("ghost", "r", 3e12), ("m2", "r", float("inf"))]
    source_warehouse = warehouse(
        spark,
        metric=[(1, "x", "X")],
        match=[(event_id, None, None, None, None) for event_id in ("m1", "m2")],
        player_stat=[
            (n, event_id, player_id, None, 1, value)
            for n, (event_id, player_id, value) in enumerate(facts)
        ],
    )
    player_totals.build_totals(store, source_warehouse)
    for _ in range(2):
        delete_requests_df = requests(
            spark, (1, "match", "m1"), (2, "match", "m1"), (2, "match", "ghost")
        )
        player_totals.subtract_matches(store, source_warehouse, delete_requests_df)
        assert sorted(rows(player_totals.read_totals(store))) == [
            ("p", "x", 2, 0.3),
            ("r", "x", 1, 3e12),
        ]


def test_player_facts_use_delta_encoded_ids_and_event_id_bloom_filter(spark, store):
    facts = [(n, f"m{n}", "p", "t", 1, 1.0) for n in range(400)]
    layout.write_clustered(warehouse(spark, player_stat=facts), store, [PLAYER_STAT])
    (path,) = store.read(PLAYER_STAT.name).inputFiles()
    column_chunks = duckdb.sql(
        "SELECT path_in_schema, encodings, bloom_filter_length"
        f" FROM parquet_metadata('{urlparse(path).path}')"
    )
    column_metadata = {
        name: (encodings, bloom_length)
        for name, encodings, bloom_length in column_chunks.fetchall()
    }
    assert "DELTA" in column_metadata["stat_record_id"][0]
    assert 0 < column_metadata["event_id"][1] < 100_000
