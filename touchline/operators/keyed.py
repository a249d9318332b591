"""Key-based row selection: deduplication, duplicate detection, anti joins and top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    min_by,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from touchline.session import small_tasks
from touchline.sources.scratch import materialize, materialize_with_count

# Bloom filter size in 64-bit words, small enough for Spark to broadcast.
BLOOM_FILTER_WORDS = 1 << 19


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest `order_by` per key. `order_by` must be unique within a key.

    Uses an aggregation instead of a window, so hot keys are deduplicated before the shuffle.
    """
    value_aggs = [
        min_by(name, order_by).alias(name)
        for name in df.columns
        if name not in key_columns
    ]
    return df.groupBy(*key_columns).agg(*value_aggs).select(df.columns)


def flag_possible_duplicates(
    df: DataFrame,
    key_columns: Sequence[str],
    coarse: bool = False,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add `may_repeat`, which is true for all rows with a duplicate key and a few false positives.

    When duplicates are rare, this limits expensive deduplication to a few rows. Keys are counted by
    hash, which keeps shuffled rows small and lets Spark split a hot key ahead of an aggregation.

    With `coarse` and an integral last key column, 64 consecutive values share one bitmap, and fewer
    set bits than rows indicates a duplicate. This shuffles less but flags the whole block. If more
    than `sieve_words` blocks have duplicates, their hashes go into a Bloom filter of that many
    words, which adds false positives but avoids shuffling the remaining rows.
    """
    *leading_columns, last_column = key_columns
    block_hash = xxhash64(*key_columns)
    bit_mask = lit(1)
    if coarse and isinstance(df.schema[last_column].dataType, IntegralType):
        block_hash = xxhash64(*leading_columns, shiftright(last_column, 6))
        bit_mask = expr(f"shiftleft(1L, int({last_column} & 63))")
    blocks_df = (
        df.dropna(subset=list(key_columns))
        .groupBy(block_hash.alias("_block"))
        .agg((count("*") > bit_count(bit_or(bit_mask))).alias("may_repeat"))
    )
    with small_tasks(df.sparkSession):
        duplicate_blocks_df, num_duplicate_blocks = materialize_with_count(
            blocks_df.filter("may_repeat")
        )
    if coarse and num_duplicate_blocks > sieve_words:
        return _flag_with_bloom_filter(
            df.withColumn("_block", block_hash), duplicate_blocks_df, sieve_words
        )
    flagged_df = df.withColumn("_block", block_hash).join(
        duplicate_blocks_df, "_block", "left"
    )
    return flagged_df.withColumn("may_repeat", isnotnull("may_repeat")).drop("_block")


def _flag_with_bloom_filter(
    df: DataFrame, duplicate_blocks_df: DataFrame, num_words: int
) -> DataFrame:
    word_index = pmod(shiftright("_block", 6), lit(num_words)).cast("int")
    bit_mask = expr("shiftleft(1L, int(_block & 63))")
    bloom_filter_df = materialize(
        duplicate_blocks_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined_df = df.withColumn("_word", word_index).join(
        bloom_filter_df, "_word", "left"
    )
    return joined_df.withColumn("may_repeat", might_contain).drop(
        "_block", "_word", "_bits"
    )


def split_possible_duplicates(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into guaranteed unique keys and possible duplicates, dropping null keys."""
    flagged_df = flag_possible_duplicates(
        df.dropna(subset=list(key_columns)), key_columns
    )
    unique_df = flagged_df.filter("NOT may_repeat")
    candidates_df = flagged_df.filter("may_repeat")
    return unique_df.drop("may_repeat"), candidates_df.drop("may_repeat")


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row `count`. Keys containing a null are ignored."""
    flagged_df = flag_possible_duplicates(
        df.dropna(subset=list(key_columns)), key_columns, coarse=True
    )
    return (
        flagged_df.filter("may_repeat")
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
    )


def find_duplicate_rows(
    df: DataFrame, key_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return rows whose `order_by` exceeds their key's minimum. Keys with a null are ignored."""
    key_stats_df = df.groupBy(*key_columns).agg(
        F.min(order_by).alias("_first"), count("*").alias("_rows")
    )
    duplicate_keys_df = materialize_with_count(key_stats_df.filter("_rows > 1")).rows
    return (
        df.join(duplicate_keys_df, list(key_columns))
        .filter(col(order_by) > col("_first"))
        .select(df.columns)
    )


def anti_join(
    df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`."""
    return df.join(existing_df.select(*key_columns), list(key_columns), "left_anti")


def top_k_rows(
    df: DataFrame, order_by: str, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows by descending `order_by`, then ascending `tie_breakers`.

    Nulls sort last.
    """
    return df.orderBy(desc(order_by), *map(asc_nulls_last, tie_breakers)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit on both sides of the shuffle for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, so a hot group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)
