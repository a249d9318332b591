"""Corpus storage in packs of a few megabytes, with a request/response shuffle for n-gram lookups.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be several times the
size of the text. Instead, a pack batches its requests for each key bucket into one row of packed
columns. The bucket responds in the same order, and the responses are cogrouped with the pack.

Packs and responses are persisted to shared storage, so losing an executor costs at most one step,
and each row has a stable address (pack id and row index) regardless of its id. Keys are
deduplicated within a pack, so even a key in every document is requested only once per pack. A text
that exceeds the pack size gets its own pack.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.arrays import changes, iter_batch_slices
from touchline.llm.messages import ExchangeSchema, Fields, RecordLayout
from touchline.sources import files
from touchline.sources.scratch import new_scratch_path

PACK_BYTES = 1 << 22
ROW_BITS = 16
# A task holds several off-heap copies of an Arrow batch and does not release that memory afterwards.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * PACK_BYTES)}

# Maps a pack's content to its requests' bucket ids (in ascending order) and fields.
RequestBuilder = Callable[[Any], tuple[np.ndarray, Fields]]

_SCHEMA = "pack bigint, content binary"
_SERIAL_BITS = 20
_WRITE_CONF = SMALL_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Packs are already compressed. One row group per pack lets Spark distribute them across tasks.
PACK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
}


def serialise_pack(content: Any) -> bytes:
    """Pickle and compress a pack's arrays and tables."""
    pickled = pickle.dumps(content, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialise_pack(payload: pa.Scalar) -> Any:
    data = payload.as_buffer()
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"))


def _identity(content: Any) -> Any:
    return content


def materialise(df: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write `df` to shared storage, clean up its shuffle files, and return a scan of the output."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    unset_keys = [key for key in _WRITE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _WRITE_CONF[key])
    try:
        files.write_parquet(df, path, **{"compression": "zstd"} | options)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)


def with_positional_names(docs: DataFrame, *preserved_cols: str) -> DataFrame:
    """Rename all columns except `preserved_cols` by position to avoid name collisions."""
    names = [
        name if name in preserved_cols else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


@dataclass(frozen=True)
class Packs:
    """A table of `pack` and `content`, with the source data size in bytes and a content reader."""

    table: DataFrame
    size: int
    reader: Callable[[Any], Any] = _identity
    _own_folder: str | None = None

    @classmethod
    def of(cls, docs: DataFrame, pack_bytes: int = PACK_BYTES) -> "Packs":
        """Split a DataFrame with a `text` column into packs, each holding an Arrow table."""
        min_row_bytes = (pack_bytes >> ROW_BITS) + 1

        def build_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pack_ids = count(TaskContext.get().partitionId() << _SERIAL_BITS)
            for batch in batches:
                for row_slice in iter_batch_slices(
                    batch["text"], pack_bytes, min_row_bytes
                ):
                    content = pa.Table.from_batches(
                        [batch.take(np.arange(row_slice.start, row_slice.stop))]
                    )
                    row = {
                        "pack": next(pack_ids),
                        "content": serialise_pack(content),
                        "size": content.nbytes,
                    }
                    yield pa.RecordBatch.from_pylist([row])

        path = new_scratch_path(docs.sparkSession, "packs")
        table = materialise(
            docs.mapInArrow(build_packs, f"{_SCHEMA}, size bigint"),
            path,
            **PACK_WRITE_OPTIONS,
        )
        return cls(table, table.agg(F.sum("size")).first()[0] or 0, _own_folder=path)

    def discard(self) -> None:
        """Delete the scratch directory created by `of`. Call only after the packs' last read."""
        fs, path = files.resolve_hadoop_path(self.table.sparkSession, self._own_folder)
        fs.delete(path, True)

    def map(self, func: Callable[[int, Any], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each pack's id and content, and return the resulting rows."""
        reader = self.reader

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pack_id, payload in zip(
                    batch["pack"].to_pylist(), batch["content"]
                ):
                    yield from func(
                        pack_id, reader(_deserialise_pack(payload))
                    ).to_batches()

        return self.table.select("pack", "content").mapInArrow(process_batches, schema)

    def join(
        self,
        other: DataFrame,
        func: Callable[[int, Any, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like `map`, but `func` also receives the rows of `other` with the same `pack` key."""
        reader = self.reader

        def process_cogroup(pack_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(
                pack_rows["pack"][0].as_py(),
                reader(_deserialise_pack(pack_rows["content"][0])),
                other_rows,
            )

        packs = self.table.select("pack", "content").groupBy("pack")
        return packs.cogroup(other.groupBy("pack")).applyInArrow(
            process_cogroup, schema
        )

    def rewrite(
        self,
        other: DataFrame,
        transform: Callable[[Any, pa.Table], Any],
        reader: Callable,
    ) -> "Packs":
        """Build new packs by applying `transform` to each pack's content and its rows in `other`."""

        def rewrite_pack(pack_id: int, content: Any, other_rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "pack": [pack_id],
                    "content": [serialise_pack(transform(content, other_rows))],
                }
            )

        return Packs(
            materialise(self.join(other, rewrite_pack, _SCHEMA), **PACK_WRITE_OPTIONS),
            self.size,
            reader,
        )

    def questions(
        self, layout: RecordLayout, build_requests: RequestBuilder
    ) -> DataFrame:
        """Return the packs' requests, batched into one row per pack and bucket."""

        def encode_requests(pack_id: int, content: Any) -> pa.Table:
            buckets, fields = build_requests(content)
            starts = np.flatnonzero(changes(buckets))
            pack_ids = np.full(len(starts), pack_id)
            bounds = np.append(starts, len(buckets))
            return layout.write(pack_ids, buckets[starts], bounds, fields)

        return self.map(encode_requests, layout.schema())

    def consult(
        self,
        exchange: ExchangeSchema,
        build_requests: RequestBuilder,
        handler: Callable[[int, Fields], Fields],
    ) -> DataFrame:
        """Shuffle each pack's requests to their buckets and return the responses for `join`.

        `handler` receives a bucket id and all its requests, with the requesting `pack` as an extra
        field.
        """

        def process_bucket(rows: pa.Table) -> pa.Table:
            return exchange.reply(
                rows, lambda requests: handler(rows["bucket"][0].as_py(), requests)
            )

        by_bucket = self.questions(exchange.question, build_requests).groupBy("bucket")
        return materialise(
            by_bucket.applyInArrow(process_bucket, exchange.answer.schema())
        )
