import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import raise_error

from tests.helpers import assert_rows_equal, rows, settings
from tests.samples import PLAYER_HEADER
from touchline import Store
from touchline.operators.frames import map_concurrently, create_local_df
from touchline.schema import TABLES, TEAM, TEAM_STAT
from touchline.sources import deliveries
from touchline.sources.published import overwrite_parquet
from touchline.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from touchline.sources.store import StaleStoreError
from touchline.sources.tables import DELIVERIES_SCHEMA

# Synthetic edge-case strings for the tests.
EDGE_CASE_TEXTS = [
    "a,b",
    'q"r',
    '"',
    " padded\t",
    "two\nlines",
    "cr\r\nlf",
    "\\",
    '\\"',
    "",
    None,
    "é#",
]


def teams(spark, *ids):
    return create_local_df(spark, [(team, team.lower()) for team in ids], TEAM.schema)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_create_adds_empty_typed_tables_and_preserves_existing_data(spark, store):
    store.commit(append={TEAM.name: teams(spark, "A")})
    store.create()
    reopened = Store(spark, store.root)
    reopened.create()
    assert reopened.version == store.version
    for table in TABLES:
        assert reopened.read(table.name).schema == table.schema
        assert reopened.read(table.name).count() == (table is TEAM)


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.commit(append={TEAM.name: teams(spark, "A")})
    failing_df = spark.range(1).select(
        raise_error("executor lost").cast("string").alias("note")
    )
    with pytest.raises(Exception, match="executor lost"):
        store.commit(replace={TEAM.name: teams(spark, "B"), "notes": failing_df})
    reopened = Store(spark, store.root)
    assert "notes" not in reopened
    reopened.commit(append={TEAM.name: teams(spark, "C")})
    assert_rows_equal(reopened.read(TEAM.name), [("A", "a"), ("C", "c")])


def test_warehouse_snapshot_is_isolated_from_later_commits(spark, store):
    store.commit(append={TEAM.name: teams(spark, "A")})
    snapshot = store.warehouse()
    store.commit(replace={TEAM.name: teams(spark, "B")})
    assert (rows(snapshot.team), rows(store.warehouse().team)) == (
        [("A", "a")],
        [("B", "b")],
    )


def test_removing_rows_rewrites_only_affected_files(spark, store, tmp_path):
    teams(spark, "A", "B").coalesce(1).write.parquet(str(tmp_path / "wh_team.parquet"))
    store.clone(str(tmp_path), [TEAM])
    for team_ids in ("CD", "EF"):
        store.commit(append={TEAM.name: teams(spark, *team_ids).coalesce(1)})
    cloned_file, older_file, newer_file = store.files(TEAM.name)

    def make_keys(*ids):
        return {TEAM.name: teams(spark, *ids).select("team_id")}

    store.commit(remove=make_keys("Z"))
    assert store.files(TEAM.name) == [cloned_file, older_file, newer_file]
    renamed_df = create_local_df(spark, [("E", "new")], TEAM.schema)
    store.commit(remove=make_keys("E", "E"), append={TEAM.name: renamed_df})
    assert store.files(TEAM.name)[:2] == [cloned_file, older_file]
    assert local_path(newer_file).parent == local_path(*store.unused_folders())
    store.commit(remove=make_keys("A"))
    assert store.files(TEAM.name)[0] == older_file
    assert dict(rows(store.read(TEAM.name))) == dict(
        B="b", C="c", D="d", E="new", F="f"
    )
    assert store.read(TEAM.name).count() == 5


def test_removed_files_stay_excluded_in_cloned_and_moved_stores(spark, store, tmp_path):
    source = tmp_path / "two words"
    teams(spark, *"ABCD").repartition(4).write.parquet(str(source / "wh_team.parquet"))
    store.clone(str(source), [TEAM])
    store.commit(append={TEAM.name: teams(spark, *"EFGH").repartition(4)})
    store.commit(remove={TEAM.name: teams(spark, "A", "E").select("team_id")})
    assert_rows_equal(
        spark.read.parquet(*map(unquote, store.files(TEAM.name))),
        zip("BCDFGH", "bcdfgh"),
    )

    clone = Store(spark, str(tmp_path / "clone"))
    clone.clone(store.root, [TEAM])
    moved = Store(
        spark, str(shutil.copytree(local_path(store.root), tmp_path / "moved"))
    )
    for store_copy in (clone, moved):
        store_copy.commit(remove={TEAM.name: teams(spark, "B", "F").select("team_id")})
        assert_rows_equal(store_copy.read(TEAM.name), zip("CDGH", "cdgh"))


def test_replaced_folders_are_listed_as_unused_and_left_in_place(spark, store):
    store.commit(append={TEAM.name: teams(spark, "A")})
    replaced_folders = store.folders(TEAM.name)
    assert store.unused_folders() == []
    store.commit(replace={TEAM.name: teams(spark, "B")})
    assert store.unused_folders() == replaced_folders


def test_id_high_water_mark_persists_after_row_is_removed(spark, store):
    def make_facts(*ids):
        return {
            TEAM_STAT.name: create_local_df(
                spark, [(n, "m", "A", 1, 1.0) for n in ids], schema
            )
        }

    schema, max_ids = TEAM_STAT.schema, []
    for mode, ids in [
        ("append", [3, 9]),
        ("append", [5]),
        ("append", []),
        ("replace", [4]),
    ]:
        store.commit(**{mode: make_facts(*ids)})
        max_ids.append(Store(spark, store.root).warehouse().last_id(TEAM_STAT))
    assert max_ids == [9, 9, 9, 9]


def test_commit_from_stale_writer_fails(spark, store):
    stale_store = Store(spark, store.root)
    store.commit(append={TEAM.name: teams(spark, "A")})
    with pytest.raises(StaleStoreError):
        stale_store.commit(append={TEAM.name: teams(spark, "A")})


def test_writes_to_clone_leave_source_unchanged(spark, store, tmp_path):
    facts = [(1, "m", "A", 3, 1.0), (2, None, None, None, 2.0), (3, "m", "B", 4, 3.0)]
    source = str(tmp_path / "wh_team_stat.parquet")
    create_local_df(spark, facts[:1], TEAM_STAT.schema).write.parquet(source)
    store.clone(str(tmp_path), [TEAM_STAT])
    for batch in (facts[1:2], [], facts[2:]):
        store.commit(
            append={TEAM_STAT.name: create_local_df(spark, batch, TEAM_STAT.schema)}
        )
    assert_rows_equal(store.read(TEAM_STAT.name), facts)
    store.commit(
        replace={TEAM_STAT.name: store.read(TEAM_STAT.name).filter("value > 9")}
    )
    assert rows(store.read(TEAM_STAT.name)) == []
    assert rows(spark.read.parquet(source)) == facts[:1]


def test_scratch_tables_use_checkpoint_dir_and_scope_removes_only_its_own(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(
            spark, lambda n: materialize(spark.range(n)), [3]
        ).values()
        assert scoped_df.count() == 3
    assert (
        local_path(get_checkpoint_dir(spark))
        in local_path(unscoped_df.inputFiles()[0]).parents
    )
    assert not local_path(scoped_df.inputFiles()[0]).exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_overwrite_parquet_keeps_last_successful_write_and_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("mine")
    for row_count, num_partitions in [(40, 4), (3, 1), (0, 1), (9, 2)]:
        overwrite_parquet(
            spark.range(row_count, numPartitions=num_partitions), str(tmp_path)
        )
        assert_rows_equal(spark.read.parquet(str(tmp_path)), zip(range(row_count)))
    with pytest.raises(Exception, match="executor lost"):
        overwrite_parquet(
            spark.range(1).filter(raise_error("executor lost").isNull()), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).count() == 9
    assert (tmp_path / "_notes.txt").read_text() == "mine" and not list(
        tmp_path.glob(".draft*")
    )


def test_parse_files_assigns_first_matching_verdict(spark):
    verdicts = {
        None: "no_header",
        "﻿\r\n\n": "no_header",
        "event_id,EVENT_ID\n1,2,3": "repeated_header",
        PLAYER_HEADER.replace("team_name", "Team_Name")
        + "\n1,2,3,4,5,6": "missing_column",
        f"{PLAYER_HEADER}\n1,2,3,4,5,": "extra_fields",
        f'{PLAYER_HEADER}\n1,2,3,4,"5,6"\n1': "ok",
        PLAYER_HEADER: "ok",
    }
    files = [(n, "player", content) for n, content in enumerate(verdicts)]
    parsed_df = deliveries.parse_files(create_local_df(spark, files, DELIVERIES_SCHEMA))
    assert_rows_equal(
        parsed_df.select("file_id", "verdict"), enumerate(verdicts.values())
    )


def test_delivery_cells_remain_strings_and_missing_values_are_dropped(spark):
    content = f'﻿"runs, deep",{PLAYER_HEADER}\r\n 2 ,007,"NA",""\r\n\r\n,,,,,"a""b"'
    files_df = create_local_df(
        spark, [(9, "player", content), (10, "team", content)], DELIVERIES_SCHEMA
    )
    expected = [(9, 1, "runs, deep", " 2 "), (9, 1, "event_id", "007")]
    expected += [(9, 2, "player_name", 'a"b')]
    assert_rows_equal(deliveries.cells(files_df), expected)
