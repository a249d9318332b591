"""Replay stored rows through a streaming job in chunks, to rebuild its tables or test restarts."""

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from touchline.operators.frames import map_concurrently, spread
from touchline.sources.scratch import new_scratch_path
from touchline.sources.store import Store
from touchline.streaming.runner import StreamJob


class ReplaySource:
    """A file streaming source that replays a table in ordered chunks of roughly equal size."""

    def __init__(self, df: DataFrame, order: str, parts: int):
        self._rows = df
        self._order = order
        self._folder = new_scratch_path(df.sparkSession, "inbox")
        percentiles = [chunk_index / parts for chunk_index in range(parts)]
        self._starts = (
            df.agg(percentile_approx(order, percentiles)).first()[0] or [0] * parts
        )

    def deliver(self, chunk_index: int) -> None:
        """Append the chunk at the given zero-based index to the source directory."""
        df, order_col = self._rows, col(self._order)
        if chunk_index > 0:
            df = df.filter(order_col > self._starts[chunk_index])
        if chunk_index + 1 < len(self._starts):
            df = df.filter(order_col <= self._starts[chunk_index + 1])
        spread(df, self._order).write.mode("append").parquet(self._folder)

    def stream(self) -> DataFrame:
        """Read the source directory as a streaming DataFrame with the table's schema."""
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._folder
        )


def replay(
    store: Store,
    job_factory: Callable[..., StreamJob],
    *input_dfs: DataFrame,
    order: str = "line_id",
    parts: int = 3,
) -> Store:
    """Stream the inputs through `job_factory(store, *streams)` and return the updated store.

    The job is stopped and recreated between chunks, so it resumes from persisted state alone.
    """
    spark = store.spark
    sources = [ReplaySource(df, order, parts) for df in input_dfs]
    for chunk_index in range(parts):
        map_concurrently(spark, methodcaller("deliver", chunk_index), sources)
        job_factory(
            Store(spark, store.root), *[source.stream() for source in sources]
        ).catch_up()
    return Store(spark, store.root)
