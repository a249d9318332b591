"""Reports on data that a load silently drops: skipped rows and values lost to deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from touchline.feeds import PLAYER_FEED, TEAM_FEED, FeedKind, parse_feed_columns
from touchline.operators.frames import union_labelled
from touchline.operators.keyed import split_possible_duplicates
from touchline.plans.loading.facts import read_metrics, unpivot_metrics
from touchline.sources.scratch import materialize


def count_row_outcomes(
    team_feed: DataFrame, player_feed: DataFrame, matches: DataFrame
) -> DataFrame:
    """Count each feed's rows by load outcome, given the `matches` already in the warehouse.

    Each row falls into one category: missing key, unknown match (neither stored nor in the team
    feed), first row for its key, or duplicate, which can only fill in missing values.
    """
    feed_ids = parse_feed_columns(team_feed, "event_id").select("event_id")
    known_ids = (
        feed_ids.union(matches.select("event_id"))
        .distinct()
        .withColumn("known", lit(True))
    )

    def count_outcomes(raw: DataFrame, kind: FeedKind) -> DataFrame:
        event_id, subject_id = map(col, kind.key)
        has_key = event_id.isNotNull() & subject_id.isNotNull()
        row_count = col("count")
        is_loadable = has_key & col("known").isNotNull()
        counts = {
            "row_count": row_count,
            "keyless_rows": when(~has_key, row_count),
            "unknown_match_rows": when(has_key & ~is_loadable, row_count),
            "first_rows": when(is_loadable, 1),
            "repeated_rows": when(is_loadable, row_count - 1),
        }
        key_counts = parse_feed_columns(raw, *kind.key).groupBy(*kind.key).count()
        return key_counts.join(known_ids, "event_id", "left").agg(
            *[
                coalesce(F.sum(count), lit(0)).alias(name)
                for name, count in counts.items()
            ]
        )

    feeds = {TEAM_FEED: team_feed, PLAYER_FEED: player_feed}
    return union_labelled(
        "feed", {kind.name: count_outcomes(raw, kind) for kind, raw in feeds.items()}
    )


def value_conflicts(raw: DataFrame, kind: FeedKind) -> DataFrame:
    """Find facts with conflicting values and report the first (kept by a load) and the latest."""
    _, possible_duplicates = split_possible_duplicates(
        materialize(read_metrics(raw, kind)), kind.key
    )
    event_col, subject_col = kind.key
    return (
        unpivot_metrics(possible_duplicates, kind)
        .groupBy(event_col, col(subject_col).alias("subject_id"), "slug")
        .agg(
            F.count("*").alias("times_sent"),
            min_by("value", "line_id").alias("kept_value"),
            max_by("value", "line_id").alias("latest_value"),
            (F.min("value") < F.max("value")).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )
