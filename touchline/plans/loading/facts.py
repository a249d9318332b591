"""Unpivot wide feed rows into long-format facts: one value per match, team or player, and metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from touchline.feeds import FeedKind, metric_columns, parse_feed_columns
from touchline.functions.cells import column
from touchline.functions.lookups import literal_array
from touchline.operators.frames import spread


def read_metrics(
    raw_df: DataFrame, kind: FeedKind, slugs: Sequence[str] | None = None
) -> DataFrame:
    """Parse the id and metric columns needed for facts, optionally limiting metrics to `slugs`."""
    selected_slugs = [
        slug for slug in metric_columns(raw_df) if slugs is None or slug in slugs
    ]
    return parse_feed_columns(
        spread(raw_df, "line_id"), *kind.key, *kind.carried, *selected_slugs
    )


def metric_values(slugs: Sequence[str]) -> Column:
    """Combine the given parsed metric columns into one array column."""
    return array([column(slug) for slug in slugs]).cast("array<double>")


def unpivot_metrics(df: DataFrame, kind: FeedKind) -> DataFrame:
    """Unpivot to ids, `slug` and `value`, dropping null keys and values but keeping duplicates."""
    slugs = metric_columns(df)
    id_cols = ["line_id", *kind.key, *kind.carried]
    return (
        df.dropna(subset=list(kind.key))
        .select(*id_cols, posexplode(metric_values(slugs)).alias("index", "value"))
        .filter(col("value").isNotNull())
        .select(*id_cols, _slug_at_index(slugs), "value")
    )


def deduplicate_metric_values(
    df: DataFrame,
    kind: FeedKind,
    latest: bool = False,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Return the first (or latest) non-null value per key and metric as ids, `slug` and `value`.

    Each metric is deduplicated independently, so a resent row fills in values that were missing or
    unparseable in earlier rows. Rows are shuffled in wide format and unpivoted afterwards, which
    divides the shuffled row count by the number of metrics. If `matches` is given, other matches
    are excluded.
    """
    slugs = metric_columns(df)
    if not slugs:
        return unpivot_metrics(df, kind).drop("line_id")
    agg_fn = max_by if latest else min_by

    def aggregate_metric(value: Column) -> Column:
        line_with_value = when(value.isNotNull(), col("line_id"))
        fields = {name: name for name in kind.carried} | {"value": value}
        return struct(
            [agg_fn(v, line_with_value).alias(name) for name, v in fields.items()]
        )

    cells = array([aggregate_metric(column(slug)) for slug in slugs]).alias("cells")
    wide_df = df.dropna(subset=list(kind.key)).groupBy(*kind.key).agg(cells)
    if matches is not None:
        wide_df = filter_known_matches(wide_df, matches)
    return (
        wide_df.select(*kind.key, posexplode_outer("cells").alias("index", "cell"))
        .select(*kind.key, _slug_at_index(slugs), "cell.*")
        .filter(col("value").isNotNull())
        .select(*kind.key, *kind.carried, "slug", "value")
    )


def _slug_at_index(slugs: Sequence[str]) -> Column:
    return literal_array(slugs, "string")[col("index")].alias("slug")


def filter_known_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep rows whose `event_id` exists in `matches`."""
    return df.join(matches.select("event_id"), "event_id", "left_semi")


def with_metric_id(values_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each slug's `statistic_id`, dropping rows whose slug is not in the catalog."""
    id_cols = [name for name in values_df.columns if name not in ("slug", "value")]
    matched_df = values_df.join(catalog.select("slug", "statistic_id"), "slug")
    return matched_df.select(*id_cols, "statistic_id", "slug", "value")
