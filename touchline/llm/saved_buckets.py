"""Per-bucket state built from one corpus and persisted so that other corpora can query it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from touchline.llm.messages import ExchangeSchema, Fields, RecordLayout
from touchline.llm.packs import PACK_WRITE_OPTIONS, RequestBuilder, Packs, materialise
from touchline.sources.scratch import materialize, new_scratch_path, scratch_scope

_SCHEMA = "bucket bigint, arrays array<binary>"


@dataclass(frozen=True)
class SavedBuckets:
    """A Parquet dataset in `folder` with one row of NPY-serialised arrays per bucket.

    The querying corpus may be far larger than the training corpus and skewed differently. Each
    bucket is therefore replicated across enough tasks that each handles about `task_questions`
    requests.
    """

    folder: str
    task_questions: int

    def write(
        self,
        packs: Packs,
        layout: RecordLayout,
        build_requests: RequestBuilder,
        build_arrays: Callable[[int, Fields], Sequence[np.ndarray]],
    ) -> None:
        """Run `build_arrays` on each bucket's records and save the result. `folder` must be new."""

        def serialise_bucket(records: pa.Table) -> pa.Table:
            bucket = records["bucket"][0].as_py()
            arrays = [
                _to_npy(array) for array in build_arrays(bucket, layout.read(records))
            ]
            return pa.table({"bucket": [bucket], "arrays": [arrays]})

        buckets_df = (
            packs.questions(layout, build_requests)
            .groupBy("bucket")
            .applyInArrow(serialise_bucket, _SCHEMA)
        )
        materialise(buckets_df, self.folder, **PACK_WRITE_OPTIONS)

    def consult(
        self,
        packs: Packs,
        exchange: ExchangeSchema,
        build_requests: RequestBuilder,
        handle_requests: Callable[[Sequence[np.ndarray], Fields], Fields],
    ) -> DataFrame:
        """Like `Packs.consult`, but pass the bucket's saved arrays, if any, to the handler."""

        def query_bucket(request_table: pa.Table, bucket_table: pa.Table) -> pa.Table:
            if not len(request_table):
                return pa.table({})
            blobs = bucket_table["arrays"].combine_chunks().flatten().to_pylist()
            arrays = [np.load(BytesIO(blob)) for blob in blobs]
            return exchange.reply(
                request_table, lambda requests: handle_requests(arrays, requests)
            )

        spark = packs.table.sparkSession
        output_path = new_scratch_path(spark, "answers")
        with scratch_scope(spark):
            requests_df = materialise(
                packs.questions(exchange.question, build_requests)
            )
            num_salts = ceil(F.sum("size") / self.task_questions).alias("parts")
            salt_counts_df = materialize(requests_df.groupBy("bucket").agg(num_salts))

            def group_by_salted_bucket(df: DataFrame, salt_expr: str) -> GroupedData:
                salted_df = df.join(salt_counts_df, "bucket").withColumn(
                    "part", expr(salt_expr)
                )
                # Use a single array key to force a shuffle. Grouping by both columns would reuse
                # the join's partitioning and leave each bucket in one partition.
                salted_key = F.array("bucket", "part").alias("task")
                return salted_df.select(salted_key, *df.columns).groupBy("task")

            grouped_requests = group_by_salted_bucket(
                requests_df, "pmod(xxhash64(pack), parts)"
            )
            buckets_df = spark.read.schema(_SCHEMA).parquet(self.folder)
            cogrouped = grouped_requests.cogroup(
                group_by_salted_bucket(buckets_df, "explode(sequence(0L, parts - 1))")
            )
            return materialise(
                cogrouped.applyInArrow(query_bucket, exchange.answer.schema()),
                output_path,
            )


def _to_npy(array: np.ndarray) -> bytes:
    np.save(buffer := BytesIO(), array, allow_pickle=False)
    return buffer.getvalue()
