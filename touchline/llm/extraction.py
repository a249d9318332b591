"""Extract the main text of web pages by labelling their blocks with a minimum cut.

Logistic regression gives each block its log odds of being content, adjusted by its markup region.
These log odds are the unary costs, and a pairwise penalty applies when nearby blocks get different
labels. The minimum cut is the lowest-cost labelling, so a one-word paragraph inside an article is
kept while a long teaser inside a menu is dropped as boilerplate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8, posexplode, xxhash64

from touchline.llm.arrays import batched_udf
from touchline.llm.block_features import BlockFeatures, extract_block_features
from touchline.llm.html_blocks import Block, parse_page
from touchline.llm.min_cut import solve_min_cut

# Default classifier weights, also used as the prior during training.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-3,
    log_length=0.5,
    sentence_end=0.5,
    prose_tag=0.5,
    link_share=-5,
    in_fullest_box=2,
)

# The log-odds offset per region, and the cap on the absolute log odds from a block's features.
_REGION_LOG_ODDS = {"article": 3.5, "plain": 0.0, "beside": -5.0, "furniture": -12.0}
_MAX_FEATURE_LOG_ODDS = 4.0
# Scale factor from log odds to the integer capacities that the solver needs.
_RESOLUTION = 100


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 2000,
    sample_blocks: int = 50_000,
    l2_reg: float = 0.02,
) -> BlockFeatures:
    """Fit the block classifier on pages whose markup separates the article from the boilerplate.

    Parses about `sample_pages` pages and collects at most `sample_blocks` blocks to the driver.
    Pages from the same site are similar, so `l2_reg` regularizes the weights towards the prior.
    Returns the prior if there are no training examples.
    """

    def label_blocks(html: str) -> list[list[float]]:
        features, regions = extract_block_features(*parse_page(html))
        if "plain" in regions or not {"article"} < set(regions):
            return []
        return [
            [*map(float, x), float(region == "article")]
            for x, region in zip(features, regions)
        ]

    def label_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(label_blocks, batch.to_pylist()), pa.list_(pa.list_(pa.float64()))
        )

    sample_modulus = pages.count() // sample_pages + 1
    html_df = pages.select(make_valid_utf8("html").alias("html")).dropna()
    html_df = html_df.filter(xxhash64("html") % sample_modulus == 0).distinct()
    examples = batched_udf(lambda: label_batch, "array<array<double>>")("html").alias(
        "found"
    )
    blocks = html_df.select(xxhash64("html").alias("page"), examples)
    blocks = blocks.select("page", posexplode("found").alias("place", "example"))
    sample = (
        blocks.orderBy(xxhash64("page", "place")).select("example").take(sample_blocks)
    )
    matrix = np.array(sample).reshape(-1, len(PRIOR_WEIGHTS) + 1)
    return BlockFeatures(
        *_fit_logistic_regression(
            matrix[:, :-1], matrix[:, -1], l2_reg * (len(matrix) + 1)
        ).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS, smoothness: float = 4.0
) -> DataFrame:
    """Add `text` (the content blocks of `html`, one per line) and its length `n_chars`.

    Decodes character references and collapses whitespace and `<br>` within a block to one space.
    Null pages and pages without content get an empty string. Preserves all rows and other columns.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(html or "", weights, smoothness)
            for html in batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    text = batched_udf(lambda: extract_batch, "string")(make_valid_utf8("html"))
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def extract_page_text(
    html: str, weights: BlockFeatures = PRIOR_WEIGHTS, smoothness: float = 4.0
) -> str:
    """Return the main text of a single page, one content block per line."""
    elements, blocks = parse_page(html)
    features, regions = extract_block_features(elements, blocks)
    logits = (np.reshape(features, (-1, len(weights))) @ weights).clip(
        -_MAX_FEATURE_LOG_ODDS, _MAX_FEATURE_LOG_ODDS
    )
    terminals = [
        round(_RESOLUTION * (x + _REGION_LOG_ODDS[region]))
        for x, region in zip(logits.tolist(), regions)
    ]
    is_content = solve_min_cut(
        terminals, _build_edges(blocks, regions, _RESOLUTION * smoothness)
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _build_edges(
    blocks: list[Block], regions: list[str], base_capacity: float
) -> Iterator[tuple]:
    """Yield edges from each block to its predecessor and last sibling with the same tag and names.

    The capacity between consecutive blocks decreases with tree distance and at region boundaries.
    """
    last_index_by_key: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        if index:
            is_boundary = regions[index] != regions[index - 1]
            distance = (1 + max(block.distance, 2)) * (4 if is_boundary else 1)
            yield index - 1, index, round(base_capacity / distance)
        sibling_key = (
            block.element.box.parent,
            block.element.box.tag,
            block.element.box.names,
        )
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, round(base_capacity / 4)
        last_index_by_key[sibling_key] = index


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit with Newton's method, using a fixed upper bound on the Hessian to ensure convergence."""
    weights = prior = np.array(PRIOR_WEIGHTS, float)
    hessian_bound = features.T @ features / 4 + penalty * np.eye(len(prior))
    while True:
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        step = np.linalg.solve(
            hessian_bound, errors @ features + penalty * (weights - prior)
        )
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights
