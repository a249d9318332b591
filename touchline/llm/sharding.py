"""Partition documents into size-balanced shards, using a k-d tree to co-locate similar metadata.

Each tree node covers a range of shards and is split at the byte-weighted median of its widest
dimension. All nodes of a level are split with one distributed sort of the metadata, so texts are
read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from touchline.llm.offsets import with_offsets
from touchline.sources.scratch import materialize, materialize_with_metrics

# Break coordinate ties in this order, so a hot source or a group of duplicates can still be split.
_TIE_BREAK_COLUMNS = ["doc_id", "text_crc32", "serial"]


def assign_shards(
    docs_df: DataFrame,
    dimensions: Sequence[Column | str] = ("source", "lang", "n_chars"),
    target_bytes: int = 1 << 28,
    shards: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32` and a zero-based `shard` and `slot` per document.

    A document's size is its UTF-8 byte length plus one for a separator. The shard count is derived
    from `target_bytes` unless `shards` is given. No shard's size differs from the mean by more than
    the size of the largest document.

    A null text has size 1 and a null checksum. Null and infinite coordinates sort first and do not
    affect an axis's range. Duplicate rows each get a slot, other columns are ignored, and empty
    input yields empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive target or number of shards."
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    metadata_df = docs_df.select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
        _checksum(docs_df).alias("text_crc32"),
        monotonically_increasing_id().alias("serial"),
        lit(0).alias("shard"),
        *[
            _coordinate(docs_df, dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes)
        ],
    )
    df, metrics = materialize_with_metrics(
        metadata_df, bytes=F.sum("size"), **{axis: _axis_range(axis) for axis in axes}
    )
    total_bytes = metrics["bytes"] or 1
    shards = shards or -(-total_bytes // target_bytes)

    df = df.withColumn("leaves", lit(shards))
    for _ in range(max(1, (shards - 1).bit_length())):
        df = _split_nodes(
            df, {axis: metrics[axis] or 1.0 for axis in axes}, total_bytes / shards
        )

    shard_starts_df = materialize(
        df.groupBy("shard").agg(F.min("position").alias("start"))
    )
    slot = (col("position") - col("start")).alias("slot")
    return df.join(shard_starts_df, "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def write_shards(docs_df: DataFrame, assignment_df: DataFrame, output_dir: str) -> None:
    """Write `doc_id`, `text` and `slot` to a new directory, partitioned by shard, in slot order."""
    texts_df = docs_df.select(struct("doc_id", _checksum(docs_df)).alias("key"), "text")
    slots_df = assignment_df.withColumn("key", struct("doc_id", "text_crc32"))
    joined_df = slots_df.join(materialize(texts_df.dropDuplicates(["key"])), "key")
    partitioned_df = joined_df.select(
        "doc_id", "text", "shard", "slot"
    ).repartitionByRange("shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _checksum(docs_df: DataFrame) -> Column:
    return crc32(docs_df["text"].cast("binary")).alias("text_crc32")


def _coordinate(docs_df: DataFrame, dimension: Column | str) -> Column:
    """Convert a dimension to a coordinate: use numbers as is and hash other types as categories."""
    value = docs_df[dimension] if isinstance(dimension, str) else dimension
    if isinstance(docs_df.select(value).schema[0].dataType, NumericType):
        number = value.cast("double")
        return when(F.abs(number) < float("inf"), number)
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _axis_range(axis: str) -> Column:
    return coalesce(F.max(axis) - F.min(axis), lit(0.0))


def _split_nodes(
    df: DataFrame, global_ranges: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Split each node in two. A node is keyed by its first `shard` and covers `leaves` shards."""
    relative_ranges = array(
        *[
            _axis_range(axis) / global_range
            for axis, global_range in global_ranges.items()
        ]
    )
    widest_axis = (
        array_position(relative_ranges, array_max(relative_ranges))
        .cast("int")
        .alias("widest")
    )
    split_df = df.join(materialize(df.groupBy("shard").agg(widest_axis)), "shard")
    split_df = split_df.withColumn(
        "along", element_at(array(*global_ranges), col("widest"))
    )
    offsets_df = with_offsets(
        split_df.drop("widest"), ["shard", "along", *_TIE_BREAK_COLUMNS], "size"
    )

    # Split points are global byte offsets, so their errors do not accumulate across levels.
    left_leaves = expr("(leaves + 1) div 2").cast("int")
    midpoint = col("offset") + col("size") / 2
    goes_right = (col("leaves") > 1) & (
        midpoint >= (col("shard") + left_leaves) * shard_bytes
    )
    return offsets_df.withColumns(
        {
            "shard": col("shard") + when(goes_right, left_leaves).otherwise(0),
            "leaves": when(goes_right, col("leaves") - left_leaves).otherwise(
                left_leaves
            ),
        }
    )
