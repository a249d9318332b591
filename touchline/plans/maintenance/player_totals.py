"""A summary table of totals per player and metric, updated incrementally on deletes.

Floating-point addition is not reversible: once an erroneous value such as 1e18 enters a sum, the
small values are lost to rounding. Values are therefore summed as decimals, in separate bands of
nine orders of magnitude each. Nearly all values fall into the first band.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, log10

from touchline.functions.numeric import is_finite
from touchline.operators.frames import create_local_df
from touchline.operators.keyed import anti_join
from touchline.plans.loading.facts import filter_known_matches
from touchline.plans.maintenance.deletes import requested_rows
from touchline.sources.scratch import materialize_with_count, scratch_scope
from touchline.sources.store import Store
from touchline.warehouse import Warehouse

SUMMARY_TABLE = "player_totals"
SUBTRACTED_MATCHES_TABLE = "player_totals_subtracted"

_SUMMARY_KEY = ["player_id", "slug", "band"]
_BAND_DIGITS = 9


def _summarise(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    magnitude_band = (
        floor(log10(greatest(F.abs("value"), lit(1.0))) / _BAND_DIGITS) * _BAND_DIGITS
    )
    scaled_value = (col("value") / F.pow(10.0, "band")).cast("decimal(28,18)")
    return warehouse.with_slug(
        facts_df.filter(col("player_id").isNotNull() & is_finite("value"))
        .withColumn("band", magnitude_band)
        .groupBy("player_id", "statistic_id", "band")
        .agg(count("*").alias("facts"), F.sum(scaled_value).alias("units"))
    )


def build_totals(store: Store, warehouse: Warehouse) -> None:
    """Rebuild the summary table from all player facts."""
    store.commit(
        replace={
            SUMMARY_TABLE: _summarise(warehouse, warehouse.player_stat),
            SUBTRACTED_MATCHES_TABLE: create_local_df(
                store.spark, [], "event_id string"
            ),
        }
    )


def subtract_matches(
    store: Store, warehouse: Warehouse, delete_requests_df: DataFrame
) -> None:
    """Subtract the requested matches' facts from the summary, skipping matches already subtracted.

    `warehouse` must still contain those facts, so pass the snapshot from before the delete.
    """
    requested_df = requested_rows(warehouse, delete_requests_df, "match").select(
        "event_id"
    )
    with scratch_scope(store.spark):
        pending_df, pending_count = materialize_with_count(
            anti_join(requested_df, store.read(SUBTRACTED_MATCHES_TABLE), ["event_id"])
        )
        if not pending_count:
            return
        deleted_totals_df = _summarise(
            warehouse, filter_known_matches(warehouse.player_stat, pending_df)
        )
        refreshed_df = (
            store.read(SUMMARY_TABLE)
            .unionByName(
                deleted_totals_df.withColumns(
                    {"facts": -col("facts"), "units": -col("units")}
                )
            )
            .groupBy(_SUMMARY_KEY)
            .agg(F.sum("facts").alias("facts"), F.sum("units").alias("units"))
            .filter(col("facts") > 0)
        )
        store.commit(
            replace={SUMMARY_TABLE: refreshed_df},
            append={SUBTRACTED_MATCHES_TABLE: pending_df},
        )


def read_totals(store: Store) -> DataFrame:
    """Return the `facts` count and `total`, rounded to six decimals, per `player_id` and `slug`."""
    total = F.sum(col("units").cast("double") * F.pow(10.0, "band"))
    return (
        store.read(SUMMARY_TABLE)
        .groupBy("player_id", "slug")
        .agg(F.sum("facts").alias("facts"), F.round(total, 6).alias("total"))
    )
