"""Window calculations for groups too large for one task.

A standard window shuffles each group to a single task, and an unpartitioned window does so with
the whole dataset. Here the rows are globally sorted and numbered once (`with_position`). Windows
then run over chunks of consecutive positions, and only partial aggregates or a few boundary rows
are passed between chunks. Group columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from touchline.functions.lookups import literal_array
from touchline.sources.scratch import (
    CountedDataFrame,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

POSITION = "_position"
CHUNK_ROWS = 100_000

# monotonically_increasing_id stores the row number in its low bits and the partition id above them.
ROW_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order as the `POSITION` column."""
    return allocate_positions(df, order_by).rows


def allocate_positions(
    df: DataFrame, order_by: Sequence[Column | str], span: str | None = None
) -> CountedDataFrame:
    """Return the rows with their `POSITION`, and the total number of positions allocated.

    If set, `span` names a column with the number of positions to allocate to each row. The row
    gets the first position in its range; rows with a span of zero are dropped.

    The sorted rows are materialized because range boundaries are sampled and would change if the
    plan were recomputed. One count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    if span is None:
        numbered = sorted_df.withColumn(POSITION, monotonically_increasing_id())
    else:
        # Exploding each row before assigning ids gives a running sum without another shuffle.
        repeated = posexplode(array_repeat(lit(0), span)).alias("_copy", "_filler")
        exploded = sorted_df.select("*", repeated).withColumn(
            POSITION, monotonically_increasing_id()
        )
        numbered = exploded.filter(col("_copy") == 0).drop("_copy", "_filler")

    partition_id = shiftright(POSITION, ROW_BITS).cast("int")
    position_count = count("*") if span is None else F.sum(span)
    positioned, metrics = materialize_with_metrics(
        numbered, last=F.max(partition_id), taken=position_count
    )
    if metrics["last"]:
        sizes = dict(positioned.groupBy(partition_id).agg(position_count).collect())
        offsets = accumulate(
            (sizes.get(index, 0) for index in range(metrics["last"])), initial=0
        )
        offset = literal_array(offsets, "bigint")[partition_id]
        positioned = positioned.withColumn(
            POSITION, offset + col(POSITION) % (1 << ROW_BITS)
        )
    return CountedDataFrame(positioned, metrics["taken"] or 0)


class RunningAggregate(NamedTuple):
    """An aggregate computed per chunk, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of `value`."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of `value`."""
    return RunningAggregate(value, F.max, greatest)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of `value`."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def _chunk(chunk_rows: int, ahead: int = 0) -> Column:
    return expr(f"({POSITION} + {ahead}) div {chunk_rows}")


def with_running_aggregates(
    positioned: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add cumulative aggregates over each row and all preceding rows in its group."""
    chunked = positioned.withColumn("_chunk", _chunk(chunk_rows))
    chunk_key = [*group_cols, "_chunk"]

    chunk_window = Window.partitionBy(*group_cols).orderBy("_chunk")
    preceding_chunks = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_totals = chunked.groupBy(*chunk_key).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    prefix_aggs = [
        spec.aggregate(name).over(preceding_chunks).alias(name)
        for name, spec in aggregates.items()
    ]
    has_preceding = row_number().over(chunk_window) > 1
    prefix_totals = chunk_totals.select(
        *chunk_key, when(has_preceding, struct(*prefix_aggs)).alias("_carried")
    )

    running_window = (
        Window.partitionBy(*chunk_key)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = {
        name: spec.aggregate(spec.value).over(running_window)
        for name, spec in aggregates.items()
    }
    merged_aggs = {
        name: spec.merge(col("_carried")[name], col(name))
        for name, spec in aggregates.items()
    }
    return (
        chunked.withColumns(local_aggs)
        .join(prefix_totals.filter(col("_carried").isNotNull()), chunk_key, "left")
        .withColumns(merged_aggs)
        .select(*positioned.columns, *aggregates)
    )


def with_lookback_window(
    positioned: DataFrame,
    group_cols: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add window columns, such as lags and moving averages, over up to `lookback` preceding rows.

    The last `lookback` rows of each chunk are copied to the next chunk, and the copies are dropped
    after the window is evaluated.
    """
    chunk_rows = max(chunk_rows, lookback)
    source_chunk = _chunk(chunk_rows)
    target_chunks = array_distinct(
        array(source_chunk, _chunk(chunk_rows, ahead=lookback))
    )
    return (
        positioned.withColumn("_chunk", explode(target_chunks))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*group_cols, "_chunk").orderBy(POSITION)
                )
            )
        )
        .filter(col("_chunk") == source_chunk)
        .drop("_chunk")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    totals: Mapping[str, Column] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add SQL's RANK per group, by `order_by` descending: ties share a rank and leave a gap.

    `totals` are per-group aggregates to add, and require `group_cols`. Group sizes are checked
    first, and a standard window is used if none exceeds `chunk_rows` rows. Otherwise a row's rank
    is derived from the offset between the first position of its group and that of its tied rows.
    """
    group_cols, totals = list(group_cols), totals or {}
    if group_cols:
        df, row_count = materialize_with_count(df)
        sizes = df.groupBy(group_cols).agg(count("*").alias("_size"))
        if row_count <= chunk_rows or sizes.filter(col("_size") > chunk_rows).isEmpty():
            group_window = Window.partitionBy(group_cols)
            rank = (
                F.rank().over(group_window.orderBy(*map(desc, order_by))).cast("bigint")
            )
            total_cols = {
                label: total.over(group_window) for label, total in totals.items()
            }
            return df.withColumns({rank_col: rank} | total_cols)

    # Salt with a hash to spread large ties, such as all players without a goal, across tasks.
    sort_keys = [*group_cols, *map(desc, order_by), xxhash64(*df.columns)]
    positioned = with_position(df, sort_keys).withColumn(
        "_tie", struct(*group_cols, *order_by)
    )
    # Spark can split a skewed join key only if the aggregate on the other side is materialized.
    ties = materialize(positioned.groupBy("_tie").agg(F.min(POSITION).alias(rank_col)))
    ranked = positioned.join(ties, "_tie")
    group_start = lit(0)
    if group_cols:
        total_cols = [total.alias(label) for label, total in totals.items()]
        group_stats = positioned.groupBy(group_cols).agg(
            F.min(POSITION).alias("_first"), *total_cols
        )
        ranked = ranked.join(materialize(group_stats), group_cols)
        group_start = col("_first")
    return ranked.select(
        *df.columns, (col(rank_col) - group_start + 1).alias(rank_col), *totals
    )
