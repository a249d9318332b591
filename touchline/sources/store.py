"""Parquet tables with atomic commits.

Every write goes to a new directory, `<root>/<table>/write_id=<id>`, and becomes visible once a
JSON commit file in `<root>/_commits` lists it. A failed job therefore never exposes partial data
to readers or restarts, and a single commit can update multiple tables. Data files are never
modified or deleted: row deletes are copy-on-write, and the old file is tombstoned.
"""

import copy
import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    instr,
    lit,
    ltrim,
    sort_array,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from touchline.functions.cells import column
from touchline.operators.frames import map_concurrently, create_local_df, union_all
from touchline.schema import TABLES, TABLES_BY_NAME, Table
from touchline.session import small_tasks
from touchline.sources import files
from touchline.sources.scratch import new_scratch_path
from touchline.sources.tables import table_path
from touchline.warehouse import Warehouse

TableFrames = Mapping[str, DataFrame]

_FILE_COLUMN = "_file"
# Stripping this prefix from a path gives the file key. Keys of store-written files start with the
# write id, which keeps the store relocatable. Keys of external files start with a slash.
_FILE_PREFIX_PATTERN = r"^.*/write_id=|^[^/]*/*(?=/)"


class StaleStoreError(RuntimeError):
    """Another writer committed after this store was opened; reopen it and rerun the job."""


def _build_table_entry(schema: StructType, parts: Sequence[str] = ()) -> dict:
    """Build a table's commit file entry. Each part is a write id or a cloned directory's path.

    `retired` maps each part to the keys of its tombstoned files.
    """
    return {
        "schema": schema.toNullable().jsonValue(),
        "parts": list(parts),
        "retired": {},
    }


def _evolve_schema(entry: dict, schema: StructType) -> dict:
    """Return the entry with any new columns of `schema` appended, such as a feed's new metrics."""
    current_schema = StructType.fromJson(entry["schema"])
    fields = [
        *current_schema,
        *(field for field in schema if field.name not in current_schema.names),
    ]
    return entry | {"schema": StructType(fields).toNullable().jsonValue()}


def _is_cloned(part: str) -> bool:
    return "/" in part


def _file_key(path: str) -> str:
    return re.sub(_FILE_PREFIX_PATTERN, "", path)


def _file_key_column(path: Column) -> Column:
    """Compute `_file_key` per row without a regex, which would cost more than reading the row."""
    managed_key = substring_index(path, "/write_id=", -1)
    external_key = concat(lit("/"), ltrim(substr(path, instr(path, "/")), lit("/")))
    return when(path.contains("/write_id="), managed_key).otherwise(external_key)


def _parquet_options(table: Table) -> dict[str, str]:
    """Return options to delta-encode ascending ids (halving fact tables) and add Bloom filters."""
    return {
        "parquet.writer.version": "v2",
        f"parquet.enable.dictionary#{table.primary_key}": "false",
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{f"parquet.bloom.filter.enabled#{name}": "true" for name in table.lookup_by},
    }


class Store:
    """A snapshot of the tables under `root` at open time, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        commit_path = files.last_glob_match(spark, f"{self.root}/_commits/*.json")
        empty_state = {"version": 0, "tables": {}, "batches": {}}
        self._state = (
            json.loads(files.read_bytes(spark, commit_path))
            if commit_path
            else empty_state
        )

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the last batch committed by the stream, or -1 if there is none."""
        return self._state["batches"].get(stream_name, -1)

    def folders(self, name: str) -> list[str]:
        """List the directories that contain a table's data files."""
        return [self._folder(name, part) for part in self._parts(name)]

    def files(self, name: str) -> list[str]:
        """List a table's active Parquet files, for external readers."""
        tombstones = {key for keys in self._retired(name).values() for key in keys}
        listings = [
            sorted(self._scan(name, [part]).inputFiles()) for part in self._parts(name)
        ]
        return [
            path
            for paths in listings
            for path in paths
            if _file_key(path) not in tombstones
        ]

    def unused_folders(self) -> list[str]:
        """List the directories no table references: replaced data and uncommitted writes.

        They are safe to delete while no job is running on the store, unless a clone shares them.
        """
        referenced_dirs = {
            path for name in self._state["tables"] for path in self.folders(name)
        }
        write_dirs = files.matches(self.spark, f"{self.root}/*/write_id=*")
        return [path for path in write_dirs if path not in referenced_dirs]

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows, with columns in schema order."""
        return self._scan(name, self._parts(name), located=False).drop("write_id")

    def warehouse(self) -> Warehouse:
        """Return a snapshot of the warehouse tables that is isolated from later commits."""
        snapshot = copy.copy(self)
        entries = self._state["tables"]
        last_ids = {
            name: entry["last_id"]
            for name, entry in entries.items()
            if "last_id" in entry
        }
        return Warehouse(self.spark, lambda table: snapshot.read(table.name), last_ids)

    def create(self, tables: Iterable[Table] = TABLES) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        if missing := [table for table in tables if table.name not in self]:
            self._publish(
                {
                    table.name: _build_table_entry(table.schema) | {"last_id": 0}
                    for table in missing
                }
            )

    def clone(self, source_path: str, tables: Iterable[Table] = TABLES) -> None:
        """Shallow-clone any missing tables from another store or a directory of tables.

        Clones share the source's files, so cloning is instant at any size. Changing a clone never
        modifies the source, which must not be moved or deleted.
        """
        source = Store(self.spark, source_path)

        def clone_entry(table: Table) -> dict:
            name = table.name
            if not source.version:
                return _build_table_entry(table.schema, [table_path(source.root, name)])
            tombstones = {
                source._folder(name, p): keys
                for p, keys in source._retired(name).items()
            }
            return source._state["tables"][name] | {
                "parts": source.folders(name),
                "retired": tombstones,
            }

        if missing := [table for table in tables if table.name not in self]:
            self._publish({table.name: clone_entry(table) for table in missing})

    def commit(
        self,
        append: TableFrames | None = None,
        replace: TableFrames | None = None,
        remove: TableFrames | None = None,
        batch: Mapping[str, int] | None = None,
    ) -> None:
        """Update multiple tables atomically. New rows may be derived from the tables they update.

        `remove` holds delete keys over a subset of a table's columns. Matching rows are deleted
        before any are appended, and only the files containing them are rewritten. `batch` records
        a stream's progress in the same commit, so that a replayed batch can be detected.
        """
        append, replace, remove = append or {}, replace or {}, remove or {}
        if replace.keys() & {*append, *remove}:
            raise ValueError(
                "One commit cannot both replace a table and change it otherwise."
            )

        def stage_changes(name: str) -> dict:
            if name in replace or name not in self:
                data = {**append, **replace}[name]
                return self._write(
                    name,
                    data,
                    _build_table_entry(TABLES_BY_NAME.get(name, data).schema),
                )
            entry = self._state["tables"][name]
            data = [append[name]] if name in append else []
            if name in remove and (
                affected_files := self._files_with(name, remove[name])
            ):
                entry = self._without_files(name, affected_files)
                data += self._survivors(name, affected_files, remove[name])
                if name in TABLES_BY_NAME:
                    data = [
                        union_all(data).sortWithinPartitions(
                            TABLES_BY_NAME[name].layout
                        )
                    ]
            if name in append and name not in TABLES_BY_NAME:
                entry = _evolve_schema(entry, append[name].schema)
            return self._write(name, union_all(data), entry) if data else entry

        with small_tasks(self.spark):
            self._publish(
                map_concurrently(
                    self.spark, stage_changes, {**append, **replace, **remove}
                ),
                batch,
            )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._state["tables"][name]["schema"])

    def _parts(self, name: str) -> list[str]:
        return self._state["tables"][name]["parts"]

    def _folder(self, name: str, part: str) -> str:
        return part if _is_cloned(part) else f"{self.root}/{name}/write_id={part}"

    def _retired(self, name: str) -> dict[str, list[str]]:
        return self._state["tables"][name].get("retired", {})

    def _scan(
        self, name: str, parts: Collection[str], located: bool = True
    ) -> DataFrame:
        """Read `parts`, adding each row's part as `write_id` and, if `located`, its file key."""
        schema = self._schema(name).add("write_id", "string")

        def read_parts(group: Sequence[str], **options: str) -> DataFrame:
            reader = self.spark.read.schema(schema).options(**options)
            df = reader.parquet(*[self._folder(name, part) for part in group])
            file_key = _file_key_column(col("_metadata.file_path"))
            if tombstones := [
                key for part in group for key in self._retired(name).get(part, ())
            ]:
                # Spark pushes path filters down to the listing, so these files are never opened.
                df = df.filter(~file_key.isin(tombstones))
            return df.select(
                *map(column, schema.names), *[file_key.alias(_FILE_COLUMN)] * located
            )

        dfs = [
            read_parts([p]).withColumn("write_id", lit(p))
            for p in filter(_is_cloned, parts)
        ]
        if write_ids := [part for part in parts if not _is_cloned(part)]:
            dfs.append(read_parts(write_ids, basePath=f"{self.root}/{name}"))
        if not dfs:
            return create_local_df(
                self.spark,
                [],
                schema.add(_FILE_COLUMN, "string") if located else schema,
            )
        return union_all(dfs)

    def _files_with(self, name: str, keys_df: DataFrame) -> dict[str, list[str]]:
        """Return the files containing rows that match `keys_df`, grouped by part."""
        matched_df = self._scan(name, self._parts(name)).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return dict(
            matched_df.groupBy("write_id")
            .agg(sort_array(collect_set(_FILE_COLUMN)))
            .collect()
        )

    def _without_files(self, name: str, removed_files: Mapping[str, list[str]]) -> dict:
        """Return the table's entry with `removed_files` tombstoned and empty parts dropped."""
        file_keys = [key for keys in removed_files.values() for key in keys]
        previous = self._retired(name)
        remaining_df = self._scan(name, self._parts(name)).filter(
            ~col(_FILE_COLUMN).isin(file_keys)
        )
        non_empty_parts = {
            row.write_id for row in remaining_df.select("write_id").distinct().collect()
        }
        parts = [part for part in self._parts(name) if part in non_empty_parts]
        tombstones = {
            part: [*previous.get(part, ()), *removed_files.get(part, ())]
            for part in parts
        }
        tombstones = {part: keys for part, keys in tombstones.items() if keys}
        return self._state["tables"][name] | {"parts": parts, "retired": tombstones}

    def _survivors(
        self, name: str, affected_files: Mapping[str, list[str]], keys_df: DataFrame
    ) -> list[DataFrame]:
        """Return the rows in `affected_files` that do not match `keys_df`.

        Each store-written file is rewritten as one file, so a sorted table's ranges stay disjoint.
        External files can be any size, so they keep Spark's input partitioning.
        """
        scan_df = self._scan(name, affected_files)
        retained_df = scan_df.join(keys_df, keys_df.columns, "left_anti")
        scanned_files = set(map(_file_key, scan_df.inputFiles()))

        def filter_by_files(selected: list[str]) -> DataFrame:
            return (
                retained_df
                if scanned_files == set(selected)
                else retained_df.filter(col(_FILE_COLUMN).isin(selected))
            )

        file_keys = [key for part in affected_files for key in affected_files[part]]
        managed_files = [key for key in file_keys if not key.startswith("/")]
        external_files = [key for key in file_keys if key.startswith("/")]
        rewrite_dfs = [filter_by_files(external_files)] if external_files else []
        if managed_files:
            partition_ids_df = create_local_df(
                self.spark,
                enumerate(managed_files),
                f"_task int, {_FILE_COLUMN} string",
            )
            managed_df = filter_by_files(managed_files).join(
                partition_ids_df, _FILE_COLUMN
            )
            rewrite_dfs.append(managed_df.repartitionById(len(managed_files), "_task"))
        return rewrite_dfs

    def _write(self, name: str, df: DataFrame, entry: dict) -> dict:
        """Write `df` to a new directory and return the table's entry with the new part added."""
        table = TABLES_BY_NAME.get(name)
        part = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        schema = StructType.fromJson(entry["schema"])
        df = df.select(*map(column, schema.names)).to(schema)
        entry = entry | {"parts": [*entry["parts"], part]}
        write_dir = self._folder(name, part)
        if not (table and table.is_numbered):
            files.write_parquet(df, write_dir)
            return entry

        # Track the id high-water mark so that the ids of deleted rows are never reused.
        observation = Observation()
        df = df.observe(observation, F.max(table.primary_key).alias("last_id"))
        files.write_parquet(
            df, write_dir, table.partition_by, **_parquet_options(table)
        )
        previous_max_id = self.warehouse().last_id(table) if name in self else 0
        return entry | {
            "last_id": max(previous_max_id, observation.get["last_id"] or 0)
        }

    def _publish(
        self, entries: Mapping[str, dict], batch: Mapping[str, int] | None = None
    ) -> None:
        state = {
            "version": self.version + 1,
            "tables": {**self._state["tables"], **entries},
            "batches": {**self._state["batches"], **(batch or {})},
        }
        path = f"{self.root}/_commits/{state['version']:012d}.json"
        try:
            files.write_text_atomically(self.spark, path, json.dumps(state))
        except FileExistsError as error:
            raise StaleStoreError(
                f"{self.root} changed since it was opened."
            ) from error
        self._state = state


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at `location`, a store or a directory of `<name>.parquet` tables."""
    store = Store(spark, location)
    return (
        store.warehouse() if store.version else Warehouse.from_folder(spark, location)
    )


def create_scratch_store(spark: SparkSession, clone_of: str | None = None) -> Store:
    """Create a store in the shared scratch directory, empty or cloned from another warehouse."""
    store = Store(spark, new_scratch_path(spark, "store"))
    if clone_of is not None:
        store.clone(clone_of)
    return store
