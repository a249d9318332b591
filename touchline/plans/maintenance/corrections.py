"""Apply corrections from redelivered matches, overwriting the stored values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, min_by, size, when

from touchline.feeds import PLAYER_FEED, TEAM_FEED, FeedKind
from touchline.functions.numeric import finite_or_null
from touchline.plans.loading import bundles, facts
from touchline.plans.loading.backfill import read_backfill_rows
from touchline.schema import TEAM_STAT
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.store import Store


def upsert_team_facts(store: Store, team_feed: DataFrame) -> DataFrame:
    """Upsert the latest value of each team fact for existing matches and return the changes.

    Existing rows keep their record IDs, and all rows with a duplicate key get the new value.
    Missing or invalid cells never overwrite stored values.
    """
    warehouse = store.warehouse()
    natural_key = TEAM_STAT.natural_key
    feed_df, _ = read_backfill_rows(team_feed, TEAM_FEED, warehouse)
    latest_df = facts.with_metric_id(
        facts.deduplicate_metric_values(feed_df, TEAM_FEED, latest=True),
        warehouse.metric,
    )
    corrections_df = materialize(latest_df.withColumnRenamed("value", "new_value"))
    existing_df = bundles.MatchSet(corrections_df).keep(
        warehouse.team_stat.groupBy(*natural_key, "value").agg(
            F.min("stat_record_id").alias("first_id")
        )
    )
    outdated_id = when(col("value") != col("new_value"), col("first_id"))
    matched_df = (
        existing_df.join(corrections_df, natural_key)
        .groupBy(natural_key)
        .agg(
            min_by("value", outdated_id).alias("old_value"),
            lit("update").alias("action"),
        )
    )
    is_insert = col("action") == "insert"
    changes_df, counts = materialize_with_metrics(
        corrections_df.join(matched_df, natural_key, "left")
        .fillna({"action": "insert"})
        .filter(is_insert | col("old_value").isNotNull()),
        updates=count_if(~is_insert),
    )

    new_facts_df = changes_df.filter(is_insert).withColumnRenamed("new_value", "value")
    bundles_df = bundles.from_facts(new_facts_df, TEAM_STAT)
    inserts = bundles.numbered_facts(
        bundles_df, TEAM_STAT, after=warehouse.last_id(TEAM_STAT)
    )
    if counts["updates"]:
        updates_df = changes_df.filter(~is_insert).select(
            *natural_key, col("new_value").alias("value")
        )
        updated_facts_df = warehouse.team_stat.drop("value").join(
            updates_df, natural_key
        )
        store.commit(
            remove={TEAM_STAT.name: updates_df.select(natural_key)},
            append={TEAM_STAT.name: updated_facts_df.unionByName(inserts.rows)},
        )
    elif inserts.size:
        store.commit(append={TEAM_STAT.name: inserts.rows})
    return changes_df.select(
        "event_id", "team_id", "slug", "action", "old_value", "new_value"
    )


def replace_matches(
    store: Store, raw_df: DataFrame, feed_kind: FeedKind = PLAYER_FEED
) -> DataFrame:
    """Replace all facts of each existing match with facts in the feed, and report per match.

    The replacement is one atomic commit, so readers and restarted jobs never see a mix of old and
    new facts for a match. Unchanged matches keep their facts and record IDs, which makes the
    operation idempotent.
    """
    warehouse = store.warehouse()
    table = feed_kind.table
    feed_df, catalog = read_backfill_rows(raw_df, feed_kind, warehouse)
    bundles_df = bundles.from_feed(
        feed_df, feed_kind, bundles.numbers_in_columns(feed_df, catalog)
    )
    bundles_df = materialize(bundles_df.filter(size("numbers") > 0))
    redelivered_matches = bundles.MatchSet(bundles_df)

    incoming_df = bundles_df.select(
        *table.sort_by, explode("numbers").alias("statistic_id", "value")
    )
    existing_df = redelivered_matches.keep(warehouse[table].select(incoming_df.columns))
    signed_df = incoming_df.withColumn("side", lit(1)).unionByName(
        existing_df.withColumn("side", lit(-1))
    )
    diff_df = signed_df.groupBy(incoming_df.columns).agg(F.sum("side").alias("surplus"))
    changed_matches = bundles.MatchSet(diff_df.filter("surplus != 0"))
    if changed_matches.count:
        new_facts = bundles.numbered_facts(
            changed_matches.keep(bundles_df), table, after=warehouse.last_id(table)
        )
        store.commit(
            remove={table.name: changed_matches.events},
            append={table.name: new_facts.rows},
        )

    removed_df = (
        warehouse[table].groupBy("event_id").agg(count("*").alias("facts_removed"))
    )
    written_df = (
        store.read(table.name)
        .groupBy("event_id")
        .agg(
            count("*").alias("facts_written"),
            F.sum(finite_or_null("value")).alias("value_total"),
        )
    )
    joined_df = redelivered_matches.keep(written_df).join(
        redelivered_matches.keep(removed_df), "event_id", "left"
    )
    report_df = joined_df.fillna({"facts_removed": 0})
    return report_df.select("event_id", "facts_removed", "facts_written", "value_total")
