"""CLI command handlers. Docstrings are used as help text and return values as exit codes."""

import json
from argparse import Namespace
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds import PLAYER_FEED, TEAM_FEED
from touchline.operators.frames import union_labelled
from touchline.plans.loading import deliveries
from touchline.plans.loading.backfill import backfill_facts
from touchline.plans.loading.dimensions import Labels
from touchline.plans.loading.loader import load_csv
from touchline.plans.loading.migration import import_database
from touchline.plans.maintenance import corrections, deletes, exports
from touchline.plans.maintenance.cycle import run_cycle
from touchline.plans.maintenance.dump import write_dump
from touchline.plans.maintenance.extracts import extract_totals, write_extracts
from touchline.plans.maintenance.layout import write_clustered
from touchline.plans.maintenance.merging import merge_metrics
from touchline.plans.maintenance.repair import repair_facts
from touchline.plans.quality import constraints
from touchline.plans.reports.publish import (
    REPORT_METRICS,
    ReportOptions,
    publish_reports,
)
from touchline.plans.reports.views import run_sql
from touchline.queries import all_queries
from touchline.schema import TABLES, Table
from touchline.sources import tables
from touchline.sources.deliveries import read_folder
from touchline.sources.jdbc import Database
from touchline.sources.store import Store, open_warehouse
from touchline.sources.wide_csv import read_feed
from touchline.streaming.loading import load_job

AUDITS = {
    "unique": constraints.check_unique,
    "foreign key": constraints.check_foreign_keys,
    "not null": constraints.check_not_null,
    "length": constraints.check_lengths,
}


def _build_labels(args: Namespace) -> Labels:
    return Labels(args.league_name, args.country, args.match_status)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    return Database(spark, args.url, properties)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _print_counts(counts: Mapping[Table, int], label: str) -> None:
    for table, count in counts.items():
        print(f"{table.name}: {count} {label}")


def load(spark: SparkSession, args: Namespace) -> int:
    """Load a team CSV and a player CSV. Idempotent; exits with 1 if the load is rejected."""
    store = Store(spark, args.store)
    report = load_csv(
        store, args.team_csv, args.player_csv, _build_labels(args), args.multiline
    )
    for table in TABLES:
        print(
            f"{table.name}: {report.built[table]} new, {report.violations[table]} faulty"
        )
    if report.faults:
        for row in spark.read.parquet(report.faults).take(args.show):
            print(
                f"{row.table_name} {row.row_key}: {row.fault} ({row.constraint_name})"
            )
        print(f"All faults are listed in {report.faults}")
    return 0 if report.accepted else 1


def load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load the files in FOLDER/team and FOLDER/player, parsing each with its own header."""
    store = Store(spark, args.store)
    files = read_folder(spark, args.folder)
    _print_counts(deliveries.load_deliveries(store, files, _build_labels(args)), "new")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the Parquet feed files added to the two inboxes since the last run."""
    feeds = [
        tables.read_feed_stream(spark, inbox)
        for inbox in (args.team_inbox, args.player_inbox)
    ]
    load_job(Store(spark, args.store), *feeds, _build_labels(args)).start(
        args.every
    ).awaitTermination()


def clone(spark: SparkSession, args: Namespace) -> None:
    """Create a store as a shallow clone of another store or a folder of wh_*.parquet tables."""
    Store(spark, args.store).clone(args.source)


def import_db(spark: SparkSession, args: Namespace) -> None:
    """Create a store by importing the eight tables from a relational database over JDBC."""
    _print_counts(
        import_database(Store(spark, args.store), _build_database(spark, args)),
        "imported",
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing player facts for existing matches, without overwriting existing facts."""
    feed_df = read_feed(spark, args.player_csv, PLAYER_FEED, args.multiline)
    _write_or_show(backfill_facts(Store(spark, args.store), feed_df, PLAYER_FEED), args)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert corrected team facts for existing matches, keeping the latest numeric value."""
    feed_df = read_feed(spark, args.team_csv, TEAM_FEED, args.multiline)
    _write_or_show(
        corrections.upsert_team_facts(Store(spark, args.store), feed_df), args
    )


def replace_matches(spark: SparkSession, args: Namespace) -> None:
    """Replace all player facts for the existing matches that are redelivered in a CSV."""
    feed_df = read_feed(spark, args.player_csv, PLAYER_FEED, args.multiline)
    _write_or_show(corrections.replace_matches(Store(spark, args.store), feed_df), args)


def delete(spark: SparkSession, args: Namespace) -> int:
    """Apply a Parquet table of delete requests; exits with 1 if foreign keys block any."""
    store = Store(spark, args.store)
    requests_df = spark.read.schema(tables.DELETE_REQUESTS_SCHEMA).parquet(
        args.requests
    )
    counts_before = store.warehouse().row_counts()
    blocked = (
        deletes.apply_requests(store, requests_df)
        .groupBy("target_kind")
        .count()
        .collect()
    )
    counts_after = store.warehouse().row_counts()
    _print_counts(
        {table: counts_before[table] - counts_after[table] for table in TABLES},
        "deleted",
    )
    for kind, count in blocked:
        print(f"{kind}: {count} requested but kept")
    return 1 if blocked else 0


def audit(spark: SparkSession, args: Namespace) -> int:
    """List constraint violations; exits with 1 if there are any."""
    warehouse = open_warehouse(spark, args.store)
    audit_df = union_labelled(
        "audit", {name: check(warehouse) for name, check in AUDITS.items()}
    )
    failed_checks = audit_df.filter("violations > 0").collect()
    for row in failed_checks:
        print(f"{row.audit} {row.table_name}({row.constraint_name}): {row.violations}")
    return 1 if failed_checks else 0


def repair(spark: SparkSession, args: Namespace) -> None:
    """Move orphaned and duplicate facts to the store's quarantine tables."""
    _write_or_show(repair_facts(Store(spark, args.store)), args)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge metrics that share a display name into the oldest one."""
    _write_or_show(merge_metrics(Store(spark, args.store)), args)


def maintain(spark: SparkSession, args: Namespace) -> int:
    """Run delete, repair and load in order as one job; exits with 1 if the load is rejected."""
    requests_df = spark.read.schema(tables.DELETE_REQUESTS_SCHEMA).parquet(
        args.requests
    )
    team_df = read_feed(spark, args.team_csv, TEAM_FEED, args.multiline)
    player_df = read_feed(spark, args.player_csv, PLAYER_FEED, args.multiline)
    changes_df, report = run_cycle(
        Store(spark, args.store), requests_df, team_df, player_df, _build_labels(args)
    )
    _write_or_show(changes_df, args)
    return 0 if report.accepted else 1


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite all tables in clustering order, compacting the small files left by repeated loads."""
    store = Store(spark, args.store)
    write_clustered(store.warehouse(), store, TABLES)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the store's folders that are no longer referenced by any table."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the nine standard reports under TARGET."""
    options = ReportOptions(
        args.player, args.k, **{name: vars(args)[name] for name in REPORT_METRICS}
    )
    published_df = publish_reports(
        open_warehouse(spark, args.store), args.target, options
    )
    for name, count in published_df.collect():
        print(f"{name}: {count} rows in {args.target}/{name}")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the eight tables."""
    _write_or_show(run_sql(open_warehouse(spark, args.store), args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined read-only query on a store or a folder of input tables."""
    _write_or_show(
        all_queries()[args.name](spark, args.source, **args.parameters), args
    )


def export_sheet(spark: SparkSession, args: Namespace) -> None:
    """Export team facts as a wide-format CSV to the new folder TARGET."""
    exports.export_team_sheet(
        open_warehouse(spark, args.store), args.target, args.metrics
    )


def export_dump(spark: SparkSession, args: Namespace) -> None:
    """Export all tables and their definitions under TARGET for bulk loading into a database."""
    _write_or_show(write_dump(open_warehouse(spark, args.store), args.target), args)


def export_leagues(spark: SparkSession, args: Namespace) -> None:
    """Export a self-contained warehouse for each league under TARGET."""
    write_extracts(open_warehouse(spark, args.store), args.target)
    _write_or_show(extract_totals(spark, args.target), args)


def export_db(spark: SparkSession, args: Namespace) -> int:
    """Append both fact tables over JDBC; if exported facts are stale, lists them and exits with 1."""
    try:
        summary_df = exports.export_facts(
            open_warehouse(spark, args.store), _build_database(spark, args)
        )
    except exports.OutdatedRowsError as error:
        print(error)
        _write_or_show(error.rows, args)
        return 1
    _write_or_show(summary_df, args)
    return 0
