"""Pairwise Pearson correlations between the columns of a DataFrame with missing values."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from touchline.sources.scratch import materialize

_SIDE_MOMENTS = [
    f"{name}_{side}" for side in "ab" for name in ("mean", "square", "min", "max")
]
_MOMENTS_SCHEMA = ", ".join(
    [
        "a int, b int, n bigint",
        *[f"{name} double" for name in ["product", *_SIDE_MOMENTS]],
    ]
)


def pairwise_correlations(df: DataFrame) -> DataFrame:
    """Return pairwise-complete `observations` and `correlation` for column positions `a` < `b`.

    Columns must contain finite doubles or nulls. The correlation is null if either column is
    constant over the rows where both are non-null. Each task reduces its batches to centred moments
    per column pair, so rows are never exploded into pairs and large offsets do not lose precision.
    """

    def compute_batch_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.to_numpy(dtype=float, na_value=np.nan)
            not_null = ~np.isnan(values)
            for a in np.flatnonzero(not_null.any(axis=0)):
                b = (
                    np.flatnonzero(not_null[not_null[:, a], a + 1 :].any(axis=0))
                    + a
                    + 1
                )
                pair_mask = not_null[:, [a]] & not_null[:, b]
                moments = {"a": a, "b": b, "n": pair_mask.sum(axis=0)}
                centred = []
                for side, columns in {"a": values[:, [a]], "b": values[:, b]}.items():
                    paired = np.where(pair_mask, columns, np.nan)
                    moments[f"mean_{side}"] = np.nanmean(paired, axis=0)
                    moments[f"min_{side}"] = np.nanmin(paired, axis=0)
                    moments[f"max_{side}"] = np.nanmax(paired, axis=0)
                    centred.append(
                        np.where(pair_mask, paired - moments[f"mean_{side}"], 0)
                    )
                    moments[f"square_{side}"] = (centred[-1] ** 2).sum(axis=0)
                yield pd.DataFrame(
                    moments | {"product": (centred[0] * centred[1]).sum(axis=0)}
                )

    renamed_df = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
    moments_df = materialize(
        renamed_df.mapInPandas(compute_batch_moments, _MOMENTS_SCHEMA)
    )

    n = col("n")
    global_means_df = moments_df.groupBy("a", "b").agg(
        *[
            (F.sum(n * col(f"mean_{side}")) / F.sum(n)).alias(f"overall_{side}")
            for side in "ab"
        ]
    )
    mean_delta = {side: col(f"mean_{side}") - col(f"overall_{side}") for side in "ab"}

    def centred_norm(side: str) -> Column:
        has_variance = F.min(f"min_{side}") < F.max(f"max_{side}")
        return when(
            has_variance, sqrt(F.sum(col(f"square_{side}") + n * mean_delta[side] ** 2))
        )

    co_moment = F.sum(col("product") + n * mean_delta["a"] * mean_delta["b"])
    correlation = try_divide(co_moment, centred_norm("a") * centred_norm("b"))
    return (
        moments_df.join(global_means_df, ["a", "b"])
        .groupBy("a", "b")
        .agg(F.sum(n).alias("observations"), correlation.alias("correlation"))
    )
