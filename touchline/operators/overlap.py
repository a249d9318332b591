"""Exact overlap join with a prefix filter, for finding members that frequently co-occur."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchline.operators.keyed import top_k_per_group
from touchline.sources.scratch import materialize, materialize_with_metrics

SMALL_GROUP_SIZE = 32


def frequent_pairs(
    memberships: DataFrame,
    group_cols: Sequence[str],
    at_least: int,
    small_group_size: int = SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the pairs `a` < `b` that share `at_least` or more groups, with `shared` and `weight`.

    `memberships` has one row per `member` and group, with a `weight`. A pair's weight is the sum
    of both members' weights in the groups they share.

    To avoid expanding large groups into pairs, up to `at_least - 1` of them are deferred for each
    member, largest first. Two members that share `at_least` groups still co-occur in one that is
    deferred for neither, so deferred groups are looked up only for those candidate pairs (Chaudhuri,
    Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).
    """
    group_cols = list(group_cols)
    df = materialize(memberships.select("member", *group_cols, "weight"))
    frequent_members = materialize(
        df.groupBy("member").count().filter(col("count") >= at_least)
    )
    df, metrics = materialize_with_metrics(
        _with_group_size(df.join(frequent_members, "member", "left_semi"), group_cols),
        largest=F.max("size"),
    )

    if (metrics["largest"] or 0) <= small_group_size:
        pairs = _count_cooccurrences(df, group_cols, small_group_size)
    else:
        large_groups = df.filter(col("size") > small_group_size)
        deferred = top_k_per_group(
            large_groups, ["member"], [desc("size"), *group_cols], at_least - 1, "place"
        )
        deferred = materialize(deferred.select("member", *group_cols, "weight"))
        prefix_df = df.join(deferred, ["member", *group_cols], "left_anti").drop("size")
        candidates = materialize(
            _count_cooccurrences(
                materialize(_with_group_size(prefix_df, group_cols)),
                group_cols,
                small_group_size,
            )
        )
        pairs = _sum_by_pair(
            candidates.unionByName(
                _deferred_cooccurrences(candidates, deferred, df, group_cols)
            )
        )
    return pairs.filter(col("shared") >= at_least)


def _with_group_size(df: DataFrame, group_cols: list[str]) -> DataFrame:
    sizes = df.groupBy(group_cols).agg(count("*").alias("size"))
    return df.join(materialize(sizes.filter(col("size") > 1)), group_cols)


def _sum_by_pair(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), F.sum("weight").alias("weight")
    )


def _count_cooccurrences(
    memberships: DataFrame, group_cols: list[str], tile_size: int
) -> DataFrame:
    """Count co-occurrences per pair, tiling large groups to spread the self-join across tasks."""
    num_tiles = ceil(col("size") / tile_size)
    member_tile = pmod(xxhash64("member"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return memberships.select(
            *group_cols,
            member_tile.alias(f"tile_{side}"),
            all_tiles.alias(f"tile_{other_side}"),
            col("member").alias(side),
            col("weight").alias(f"weight_{side}"),
        )

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), [*group_cols, "tile_a", "tile_b"])
        .filter("a < b")
    )
    weight = col("weight_a") + col("weight_b")
    return _sum_by_pair(pairs.withColumns({"shared": lit(1), "weight": weight}))


def _deferred_cooccurrences(
    candidates: DataFrame,
    deferred: DataFrame,
    memberships: DataFrame,
    group_cols: list[str],
) -> DataFrame:
    """Return one row per candidate pair and shared group that was deferred for either member."""
    directed_pairs = candidates.select("a", "b").union(candidates.select("b", "a"))
    partners = memberships.select(
        col("member").alias("partner"), *group_cols, col("weight").alias("more")
    )
    return (
        directed_pairs.toDF("member", "partner")
        .join(deferred, "member")
        .join(partners, ["partner", *group_cols])
        .select(
            least("member", "partner").alias("a"),
            greatest("member", "partner").alias("b"),
            lit(1).alias("shared"),
            (col("weight") + col("more")).alias("weight"),
            *group_cols,
        )
        .distinct()
        .drop(*group_cols)
    )
