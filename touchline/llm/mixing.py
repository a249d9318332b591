"""Temperature sampling: flatten the token distribution over sources and resample the corpus.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional).
Its documents are hash-partitioned into blocks, which are read in a new order each epoch until the
source's token quota is reached. The sampling plan has one row per source, so applying it does not
require sorting the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from touchline.llm.offsets import with_offsets
from touchline.llm.words import WORD_PATTERN
from touchline.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    `entropy` is the minimum entropy of the weights, as a fraction of the uniform entropy.
    `max_epochs` caps the number of passes over any source and takes precedence over `entropy`.
    `budget` is the output size as a multiple of the corpus's token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "Entropy lies in [0, 1] and the budget in (0, max_epochs]."
            )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return one row per sampled document and epoch, adding `n_tokens`, `epoch` and `progress`.

    Sorting by `progress` (0 to 1) and `doc_id` gives the training order, which evenly interleaves
    the blocks of all sources. Each source meets its quota to within half a document.

    The token count is the word count plus one separator, so null or empty text counts as one token.
    A null source is treated as a separate source. Rows with the same source and id are kept or
    dropped together. Existing columns named like the added ones are replaced, and the rest pass
    through. Empty input gives empty output.
    """
    n_tokens = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint") + 1
    )
    base_df = docs.drop("n_tokens", "epoch", "progress")
    keyed_df = base_df.select(
        struct("source").alias("key"),
        "doc_id",
        n_tokens.alias("n_tokens"),
        struct("*").alias("row"),
    )
    sizes_df = materialize(keyed_df.drop("row"))
    plan_df = _plan_last_epoch(
        sizes_df, compute_source_quotas(sizes_df, settings), settings
    )

    epoch = explode(sequence(lit(0), "full_epochs")).alias("epoch")
    exploded_df = keyed_df.join(plan_df, "key").select("*", epoch)
    exploded_df = exploded_df.withColumn(
        "turn", _block_read_order(col("epoch"), settings.seed)
    )
    in_budget = struct("turn", "doc_id") <= col("last_read")
    blocks_read = expr("full_epochs * blocks + coalesce(last_read.turn + 1, 0)")
    progress = (col("epoch") * col("blocks") + col("turn") + 0.5) / blocks_read
    return exploded_df.filter((col("epoch") < col("full_epochs")) | in_budget).select(
        "row.*", "n_tokens", "epoch", progress.alias("progress")
    )


def compute_source_quotas(sizes_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's `tokens`, `weight` and token `quota` from `key` and `n_tokens`.

    Only the distinct source sizes are collected to the driver: at most sqrt(2 n) for n tokens.
    """
    sources_df = materialize(
        sizes_df.groupBy("key").agg(F.sum("n_tokens").alias("tokens"))
    )
    size_histogram = sorted(sources_df.groupBy("tokens").count().collect()) or [(1, 1)]
    tokens, source_counts = np.array(size_histogram, float).T
    exponent = choose_exponent(tokens, source_counts, settings)
    weight = F.pow("tokens", exponent) / float(source_counts @ tokens**exponent)
    quota = F.round(weight * settings.budget * float(source_counts @ tokens)).cast(
        "bigint"
    )
    return sources_df.withColumns({"weight": weight, "quota": quota})


def choose_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, settings: MixSettings
) -> float:
    """Return the largest exponent meeting the entropy target, increased if `max_epochs` requires.

    `source_counts[i]` is the number of sources with `tokens[i]` tokens.
    """
    shares = tokens / (source_counts @ tokens)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (source_counts @ shares**exponent)

    def below_min_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -source_counts @ (weights * np.log(weights)) < settings.entropy * np.log(
            source_counts.sum()
        )

    def within_max_epochs(exponent: float) -> bool:
        return (
            settings.budget * (compute_weights(exponent) / shares).max()
            <= settings.max_epochs
        )

    return max(
        _bisect_threshold(below_min_entropy), _bisect_threshold(within_max_epochs)
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point where `predicate` becomes true. Return 1 if it never does."""
    low, high = 0.0, 1.0
    while high - low > 1e-15:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _block_read_order(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block in the epoch's read order.

    The block count is a power of two, so multiplying by an odd factor gives a permutation.
    """

    def hash_mod_blocks(salt: str, *cols: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), *cols), col("blocks"))

    factor = hash_mod_blocks("factor", "key", epoch).bitwiseOR(1)
    return (
        factor * hash_mod_blocks("block", "doc_id")
        + hash_mod_blocks("shift", "key", epoch)
    ) % col("blocks")


def _plan_last_epoch(
    sizes_df: DataFrame, quotas_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `blocks`, `full_epochs` and final partial epoch cutoff `last_read`."""
    log2_blocks = ceil(log2(greatest(col("tokens") / settings.block_tokens, lit(1.0))))
    sources_df = quotas_df.select(
        "key",
        # Cap the block count so the product of two block indices cannot overflow a long.
        F.pow(2, least(log2_blocks, lit(31))).cast("bigint").alias("blocks"),
        expr("quota div tokens").cast("int").alias("full_epochs"),
        (col("quota") % col("tokens")).alias("left_over"),
    )
    doc_tokens_df = sizes_df.groupBy("key", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    read_order_df = doc_tokens_df.join(sources_df, "key").withColumn(
        "turn", _block_read_order(col("full_epochs"), settings.seed)
    )
    offsets_df = with_offsets(read_order_df, ["key", "turn", "doc_id"], "n_tokens")

    starts_df = materialize(
        offsets_df.groupBy("key").agg(F.min("offset").alias("start"))
    )
    doc_midpoint = col("offset") - col("start") + col("n_tokens") / 2
    selected_df = offsets_df.join(starts_df, "key").filter(
        doc_midpoint < col("left_over")
    )
    cutoffs_df = selected_df.groupBy("key").agg(
        F.max(struct("turn", "doc_id")).alias("last_read")
    )
    return materialize(sources_df.drop("left_over").join(cutoffs_df, "key", "left"))
