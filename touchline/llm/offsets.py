"""Distributed running totals over a global sort order."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from touchline.functions.lookups import literal_array
from touchline.llm.arrays import lengths_to_bounds
from touchline.operators.ordered import ROW_BITS
from touchline.sources.scratch import materialize


def with_offsets(
    df: DataFrame, order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `position`, the count of preceding rows, and `offset`, the sum of their `weight_col`.

    Rows are range-partitioned and sorted by `order_cols`. Each partition computes its own prefix
    sums, and only per-partition totals are collected to the driver.
    """

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            prefix_sums = running_total + lengths_to_bounds(
                batch[weight_col].to_numpy()
            )
            running_total = prefix_sums[-1]
            yield batch.append_column("offset", pa.array(prefix_sums[:-1]))

    sorted_df = (
        df.drop("position", "offset")
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )
    numbered_df = sorted_df.withColumn("position", monotonically_increasing_id())
    schema = numbered_df.withColumn("offset", lit(None).cast("bigint")).schema
    local_offsets_df = materialize(numbered_df.mapInArrow(add_local_offsets, schema))

    partition_id = shiftright("position", ROW_BITS).cast("int")
    totals = (
        local_offsets_df.groupBy(partition_id)
        .agg(count("*"), F.sum(weight_col))
        .collect()
    )
    counts, weights = ({row[0]: row[field] for row in totals} for field in (1, 2))

    def sum_preceding(partition_totals: dict[int, int]):
        ordered_totals = (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        )
        return literal_array(accumulate(ordered_totals, initial=0), "bigint")[
            partition_id
        ]

    return local_offsets_df.withColumns(
        {
            "position": sum_preceding(counts) + col("position") % (1 << ROW_BITS),
            "offset": sum_preceding(weights) + col("offset"),
        }
    )
