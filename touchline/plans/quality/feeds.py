"""Pre-load checks for feed data that a load would reject, drop or silently resolve."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    length,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from touchline.feeds import (
    ID_COLUMNS,
    PLAYER_FEED,
    TEAM_FEED,
    FeedKind,
    metric_columns,
    read_cell,
)
from touchline.functions.cells import as_number, as_text, column
from touchline.functions.numeric import finite_or_null, is_finite
from touchline.operators.frames import (
    evaluate_once,
    create_local_df,
    spread,
    union_all,
    union_labelled,
)
from touchline.schema import ID_LENGTH, PLAYER, SEASON, TEAM
from touchline.sources.deliveries import parse_files
from touchline.sources.store import Store

# Maps each name column in the feeds to the dimension table it populates.
_TABLE_BY_NAME_COLUMN = {
    "season_name": SEASON,
    "team_name": TEAM,
    "player_name": PLAYER,
}
_LENGTH_LIMITS = dict.fromkeys(ID_COLUMNS, ID_LENGTH) | {
    name: table["name"].length for name, table in _TABLE_BY_NAME_COLUMN.items()
}


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def constraint_violation(cells: Mapping[str, Column]) -> Column:
    """Return the constraint these ids and names violate, or null. Missing columns count as null.

    The reason is the first that applies of `too_long`, `missing_name` and `season_without_league`.
    """
    cols = dict.fromkeys(_LENGTH_LIMITS, lit(None).cast("string")) | dict(cells)
    too_long = _any(
        length(cols[name]) > limit for name, limit in _LENGTH_LIMITS.items()
    )
    missing_name = _any(
        cols[table.primary_key].isNotNull() & cols[name].isNull()
        for name, table in _TABLE_BY_NAME_COLUMN.items()
    )
    return (
        when(too_long, "too_long")
        .when(missing_name, "missing_name")
        .when(
            cols["season_id"].isNotNull() & cols["league_id"].isNull(),
            "season_without_league",
        )
    )


def with_rejection_reason(raw: DataFrame, kind: FeedKind) -> DataFrame:
    """Add `rejection_reason`: `missing_key`, else any constraint violation, else null."""
    names = [name for name in _LENGTH_LIMITS if name in raw.columns]
    parsed = raw.select(
        "*", evaluate_once(**{f"_{name}": read_cell(name) for name in names})
    )
    cells = {name: col(f"_{name}") for name in names}
    missing_key = _any(cells[name].isNull() for name in kind.key)
    reason = when(missing_key, "missing_key").otherwise(constraint_violation(cells))
    return parsed.select(*map(column, raw.columns), reason.alias("rejection_reason"))


def quarantine_rows(
    store: Store, team_feed: DataFrame, player_feed: DataFrame
) -> DataFrame:
    """Split each feed, unchanged, into `<feed>_feed_accepted` and `<feed>_feed_quarantine`.

    Returns `feed`, `line_id` and `reason` of the quarantined rows. The accepted rows always load.
    """
    outputs = {}
    for kind, raw in {TEAM_FEED: team_feed, PLAYER_FEED: player_feed}.items():
        validated = with_rejection_reason(raw, kind)
        is_valid = col("rejection_reason").isNull()
        outputs[f"{kind.name}_feed_accepted"] = validated.filter(is_valid).drop(
            "rejection_reason"
        )
        outputs[f"{kind.name}_feed_quarantine"] = validated.filter(~is_valid)
    store.commit(replace=outputs)
    return union_labelled(
        "feed",
        {
            kind.name: store.read(f"{kind.name}_feed_quarantine").select(
                "line_id", col("rejection_reason").alias("reason")
            )
            for kind in (TEAM_FEED, PLAYER_FEED)
        },
    )


def check_files(deliveries: DataFrame) -> DataFrame:
    """Report each delivered file's parse status, header field count and record count."""
    return parse_files(deliveries).select(
        "file_id",
        "feed",
        "verdict",
        size("header").alias("header_fields"),
        size("lines").cast("bigint").alias("records"),
    )


def cell_profile(raw: DataFrame) -> DataFrame:
    """Profile each metric column: missing, numeric and unparseable counts, and the value range."""
    slugs = metric_columns(raw)
    raw_values = array([column(slug).cast("string") for slug in slugs]).cast(
        "array<string>"
    )
    cells = spread(raw, "line_id").select(posexplode(raw_values).alias("index", "cell"))
    parsed = cells.select(
        "index",
        as_text(col("cell")).alias("text"),
        as_number(col("cell")).alias("value"),
    )
    counts = {
        "missing_cells": F.count("*") - F.count("text"),
        "number_cells": F.count("value"),
        "junk_cells": F.count("text") - F.count("value"),
        "infinite_cells": count_if(~is_finite("value")),
    }
    profile = parsed.groupBy("index").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min(finite_or_null("value")).alias("min_value"),
        F.max(finite_or_null("value")).alias("max_value"),
        avg(finite_or_null("value")).alias("mean_value"),
    )
    slug_lookup = create_local_df(
        raw.sparkSession, enumerate(slugs), "index int, slug string"
    )
    return (
        slug_lookup.join(profile, "index", "left").drop("index").fillna(0, list(counts))
    )


def name_conflicts(team_feed: DataFrame, player_feed: DataFrame) -> DataFrame:
    """Find teams and players with inconsistent names and report the most frequent spelling."""
    entity_names = union_all(
        raw.select(
            lit(kind).alias("kind"),
            read_cell(f"{kind}_id").alias("entity_id"),
            read_cell(f"{kind}_name").alias("name"),
        )
        for kind, raw in [
            ("team", team_feed),
            ("team", player_feed),
            ("player", player_feed),
        ]
    )
    name_counts = entity_names.dropna().groupBy("kind", "entity_id", "name").count()
    return (
        name_counts.groupBy("kind", "entity_id")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("named_rows"),
            min_by("name", struct(-col("count"), "name")).alias("usual_name"),
            F.max("count").alias("usual_rows"),
        )
        .filter(col("spellings") > 1)
    )
