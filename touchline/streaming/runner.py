"""Write a stream to a store with exactly-once semantics for each micro-batch."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.session import is_local_mode
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.store import Store

# A row may be resent at any time, so state never expires and must be kept off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start queries one at a time so that each saves and restores the original session config.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Changes:
    """The table changes to commit for one micro-batch."""

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    remove: Mapping[str, DataFrame] = field(default_factory=dict)

    def __or__(self, other: "Changes") -> "Changes":
        """Merge two change sets, which are assumed to affect different tables."""
        return Changes(
            **{op: {**tables, **vars(other)[op]} for op, tables in vars(self).items()}
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls `changes` on each micro-batch of `rows` and commits the result.

    Spark reprocesses a batch if the query stopped before checkpointing it. To keep writes
    idempotent, the batch ID is committed with the changes and committed IDs are skipped. The
    checkpoint is kept inside the store so that the two are retained or deleted together.
    """

    store: Store
    name: str
    rows: DataFrame
    changes: Callable[[DataFrame], Changes]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._apply)
        )
        with _QUERY_START_LOCK, _use_state_store_conf(self.store.spark):
            return writer.start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, and stop."""
        self.start().awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            # Materialize once, even for an already committed batch, to advance the state store.
            df = materialize(batch_df, session=self.store.spark)
            if batch_id > self.store.last_batch(self.name):
                self.store.commit(**vars(self.changes(df)), batch={self.name: batch_id})


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store config. A query keeps its own copy once started."""
    overrides = dict(_STATE_STORE_CONF)
    if is_local_mode(spark):
        # Each shuffle partition has its own RocksDB instance and is never coalesced at runtime.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = spark.sparkContext.defaultParallelism
        overrides["spark.sql.shuffle.partitions"] = str(min(num_partitions, num_cores))
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
