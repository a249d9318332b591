"""Load CSV deliveries whose schema varies between files. Invalid files are rejected in full."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.feeds import FEEDS, METADATA_COLUMNS, FeedKind, read_cell
from touchline.functions.cells import as_number
from touchline.functions.lookups import literal_map
from touchline.operators.keyed import first_per_key
from touchline.plans.loading.dimensions import Labels
from touchline.plans.loading.loader import Intake, new_rows, write_new_rows
from touchline.plans.quality.feeds import constraint_violation
from touchline.schema import Table
from touchline.sources import deliveries as csv
from touchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from touchline.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_FILES_TABLE = "refused_files"


def load_deliveries(
    store: Store,
    deliveries: DataFrame,
    defaults: Labels = Labels(),
    split_threshold: int = 20_000,
) -> dict[Table, int]:
    """Load valid files in arrival order and return the number of rows added per table.

    A file is rejected if it is unreadable or any of its records violates a constraint. The store's
    `refused_files` table records the reason and the first invalid record. If any file has more
    than `split_threshold` records, records are parsed in blocks instead of file by file.

    A header that produces an overlong slug does not cause a rejection. The affected rows are
    stored, and a warning reports where they are listed.
    """
    store.create()
    with scratch_scope(store.spark):
        files, file_stats = materialize_with_metrics(
            csv.parse_files(deliveries), longest=F.max(size("lines"))
        )
        raw_records = csv.records(
            csv.filter_readable_files(files),
            reshuffle=(file_stats["longest"] or 0) > split_threshold,
        )
        records = materialize(_read_records(raw_records))
        rejected = materialize(_find_rejected_files(files, records))
        _record_rejected_files(
            store, rejected.join(deliveries.drop("feed", "content"), "file_id")
        )

        def filter_accepted(df: DataFrame, kind: FeedKind) -> DataFrame:
            return df.filter(col("feed") == kind.name).join(
                rejected, "file_id", "left_anti"
            )

        intakes = [
            _build_intake(filter_accepted(files, kind), filter_accepted(records, kind))
            for kind in FEEDS
        ]
        inserts = new_rows(store.warehouse(), *intakes, defaults)
        if violations_location := inserts.find_faults(store):
            log.warning(
                "Loaded rows break a constraint; they are listed in %s",
                violations_location,
            )
        write_new_rows(store, inserts)
    return inserts.sizes


def _read_records(records: DataFrame) -> DataFrame:
    """Parse records into metadata columns and an array of metric (`name`, `value`) structs."""

    def parse_metric(name: Column, raw_value: Column) -> Column:
        value = when(~name.isin(*METADATA_COLUMNS), as_number(raw_value))
        return struct(name.alias("name"), value.alias("value"))

    raw_metadata = {name: csv.field_by_header(name) for name in METADATA_COLUMNS}
    metrics = F.filter(
        zip_with("header", "fields", parse_metric),
        lambda cell: cell["value"].isNotNull(),
    )
    return (
        records.withColumns(raw_metadata | {"numbers": metrics})
        .withColumns({name: read_cell(name) for name in METADATA_COLUMNS})
        .drop("header", "fields")
    )


def _find_rejected_files(files: DataFrame, records: DataFrame) -> DataFrame:
    unreadable = files.filter(col("verdict") != csv.STATUS_OK).select(
        "file_id", "feed", col("verdict").alias("reason")
    )
    violation = constraint_violation({name: col(name) for name in METADATA_COLUMNS})
    validation_results = records.select(
        "file_id", "feed", violation.alias("reason"), "record_no"
    )
    invalid_records = validation_results.filter(col("reason").isNotNull())
    first_violations = first_per_key(invalid_records, ["file_id"], "record_no")
    return first_violations.unionByName(unreadable, allowMissingColumns=True)


def _record_rejected_files(store: Store, rejected: DataFrame) -> None:
    """Merge rejected files into the rejection log, deduplicating so that reloads are idempotent."""
    if REJECTED_FILES_TABLE in store:
        rejected = rejected.unionByName(
            store.read(REJECTED_FILES_TABLE), allowMissingColumns=True
        )
    store.commit(replace={REJECTED_FILES_TABLE: rejected.distinct()})


def _build_intake(files: DataFrame, records: DataFrame) -> Intake:
    rows = records.withColumn("line_id", struct("file_id", "record_no"))
    return Intake(rows, csv.header_slugs(files).select("slug"), _values_by_metric_id)


def _values_by_metric_id(catalog: Mapping[int, str]) -> Column:
    ids_by_slug = literal_map(
        {slug: metric_id for metric_id, slug in catalog.items()}, "string", "bigint"
    )
    entries = transform(
        "numbers", lambda cell: struct(ids_by_slug[cell["name"]], cell["value"])
    )
    return map_from_entries(sort_array(entries))
