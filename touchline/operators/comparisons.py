"""Fit ratings to pairwise comparisons using ridge regression with one parameter per competitor."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from touchline.sources.scratch import materialize, materialize_with_metrics

_MAX_ITERATIONS = 1000


def fit_ridge_ratings(
    comparisons_df: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Return `node`, `comparisons` and `rating` from rows of `a`, `b` and a's `margin` over b.

    The ratings minimise the sum of (margin - (rating of a - rating of b))^2 plus `penalty` times
    the sum of squared ratings. Each is within `tolerance` of the exact solution.

    The normal equations are a sparse graph Laplacian plus `penalty` on the diagonal. They are
    solved by Jacobi-preconditioned conjugate gradients in the form of Chronopoulos and Gear (1989),
    which needs one join and one aggregation per iteration. All vectors stay distributed.
    """
    margin = col("margin")
    directed_edges = array(
        struct(col("a").alias("row"), col("b").alias("node"), margin),
        struct(
            col("b").alias("row"), col("a").alias("node"), (-margin).alias("margin")
        ),
    )
    edges_df = materialize(
        comparisons_df.select(inline(directed_edges))
        .groupBy("row", "node")
        .agg(count("*").alias("comparisons"), F.sum(margin).alias("margin"))
    )
    nodes_df = materialize(
        edges_df.groupBy(col("row").alias("node")).agg(
            F.sum("comparisons").alias("comparisons"), F.sum(margin).alias("residual")
        )
    )
    diagonal = col("comparisons") + float(penalty)
    matrix_df = edges_df.select(
        "row", "node", (-col("comparisons")).alias("entry")
    ).union(nodes_df.select("node", "node", diagonal))

    residual = col("residual")
    preconditioned_residual = col("residual") / diagonal
    state_df = nodes_df.withColumns(
        dict.fromkeys(["rating", "direction", "direction_image"], lit(0.0))
    )
    # Use the diagonal entry to carry each node's state through the matrix-vector product.
    state_aggs = [
        F.max(when(col("row") == col("node"), col(name))).alias(name)
        for name in state_df.columns[1:]
    ]
    prev_norm_sq = step_size = None
    for _ in range(_MAX_ITERATIONS):
        state_df, metrics = materialize_with_metrics(
            matrix_df.join(state_df, "node")
            .groupBy("row")
            .agg(
                *state_aggs,
                F.sum(col("entry") * preconditioned_residual).alias("image"),
            )
            .withColumnRenamed("row", "node"),
            size=F.sum(residual * preconditioned_residual),
            curvature=F.sum(col("image") * preconditioned_residual),
            worst=F.max(F.abs(residual)),
        )
        # The matrix is diagonally dominant by `penalty`, so errors are <= max |residual| / penalty.
        if (metrics["worst"] or 0.0) <= penalty * tolerance:
            return state_df.select("node", "comparisons", "rating")

        norm_sq = metrics["size"]
        if not math.isfinite(norm_sq):
            raise ArithmeticError("The margins are too large to be squared as doubles.")
        beta = norm_sq / prev_norm_sq if step_size else 0.0
        step_size = norm_sq / (
            metrics["curvature"] - (beta * norm_sq / step_size if step_size else 0.0)
        )
        prev_norm_sq = norm_sq
        direction = preconditioned_residual + beta * col("direction")
        direction_image = col("image") + beta * col("direction_image")
        state_df = state_df.select(
            "node",
            "comparisons",
            (residual - step_size * direction_image).alias("residual"),
            (col("rating") + step_size * direction).alias("rating"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise ArithmeticError(
        f"The ratings did not converge in {_MAX_ITERATIONS} iterations."
    )
