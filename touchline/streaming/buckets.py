"""Hash-bucketed tables for streaming updates, where a batch rewrites only the affected buckets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from touchline.operators.frames import create_local_df
from touchline.sources.store import Store
from touchline.streaming.runner import Changes

DEFAULT_NUM_BUCKETS = 16

_BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """A store table with one file per hash bucket of `key`. Do not change `buckets` once set."""

    store: Store
    name: str
    key: str
    buckets: int = DEFAULT_NUM_BUCKETS

    def read(self) -> DataFrame:
        """Read all rows, without the bucket column."""
        return self.store.read(self.name).drop(_BUCKET_COLUMN)

    def open(
        self, keys_df: DataFrame
    ) -> tuple[list[DataFrame], Callable[[DataFrame], Changes]]:
        """Return any existing rows in the keys' buckets and a function to rewrite those buckets."""
        bucket_col = pmod(F.hash(self.key), lit(self.buckets)).alias(_BUCKET_COLUMN)
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(bucket_col).distinct().collect()
        ]
        existing_dfs = []
        if self.name in self.store:
            table_df = self.store.read(self.name)
            existing_dfs.append(
                table_df.filter(col(_BUCKET_COLUMN).isin(bucket_ids)).drop(
                    _BUCKET_COLUMN
                )
            )

        def rewrite_buckets(df: DataFrame) -> Changes:
            if existing_dfs and not bucket_ids:
                return Changes()
            return Changes(
                remove={
                    self.name: create_local_df(
                        self.store.spark, zip(bucket_ids), f"{_BUCKET_COLUMN} int"
                    )
                },
                append={
                    self.name: df.select("*", bucket_col).repartitionById(
                        self.buckets, _BUCKET_COLUMN
                    )
                },
            )

        return existing_dfs, rewrite_buckets
