"""Shared supervised learning helpers: train/test split, model fitting and scoring expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
)

from touchline.functions.vectors import dot
from touchline.operators.frames import create_local_df


def held_out(id_column: str) -> Column:
    """Flag the 20% of ids that end in 0 or 5. These rows are scored but excluded from training."""
    return col(id_column).endswith("0") | col(id_column).endswith("5")


def _build_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return df.select(
        array(*features).alias("features"), label.cast("double").alias("label")
    )


def _vectorise_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def fit_count_model(
    train_df: DataFrame,
    input_cols: Sequence[str],
    target: str,
    clip_quantiles: tuple[float, float] = (0.001, 0.999),
) -> Column:
    """Fit a linear regression for a non-negative target and return the prediction expression.

    Null inputs are imputed with the median and flagged with a missing-value indicator feature.
    Values outside `clip_quantiles` are treated as data entry errors and clipped. The prediction
    is 0 if there are no training rows.
    """
    low, high = clip_quantiles
    quantiles = train_df.agg(
        *[
            percentile_approx(name, [low, 0.5, high]).alias(name)
            for name in [*input_cols, target]
        ]
    ).first()
    if quantiles[target] is None:
        return lit(0.0)

    def impute_and_clip(name: str) -> Column:
        lower, median, upper = map(lit, quantiles[name])
        return least(greatest(coalesce(name, median), lower), upper)

    populated_cols = [name for name in input_cols if quantiles[name] is not None]
    features = [impute_and_clip(c) for c in populated_cols] + [
        isnull(c).cast("double") for c in populated_cols
    ]
    if not features or quantiles[target][0] == quantiles[target][-1]:
        return lit(max(quantiles[target][1], 0.0))
    # The normal equation solver needs only one pass; light regularisation handles constant inputs.
    regression = LinearRegression(solver="normal", regParam=1e-4)
    model = regression.fit(
        _vectorise_features(
            _build_training_examples(train_df, features, impute_and_clip(target))
        )
    )
    return greatest(dot(features, model.coefficients) + model.intercept, lit(0.0))


def fit_class_model(
    train_df: DataFrame,
    features: Sequence[Column],
    label: str,
    classes: Sequence[str],
    max_iter: int = 200,
) -> dict[str, Column]:
    """Fit a multinomial logistic regression on `label` and return each class's log-odds score.

    One all-zero example per class is added, as in Laplace smoothing, so that classes absent from
    the training data keep a non-zero probability. Raises `ArithmeticError` if the model does not
    converge within `max_iter` iterations.
    """
    label_index = array_position(lit(list(classes)), col(label)) - 1
    smoothing_df = create_local_df(
        train_df.sparkSession,
        [([0.0] * len(features), float(index)) for index in range(len(classes))],
        "features array<double>, label double",
    ).coalesce(1)
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=max_iter, tol=1e-4
    )
    model = regression.fit(
        _vectorise_features(
            _build_training_examples(train_df, features, label_index).union(
                smoothing_df
            )
        )
    )
    if model.summary.totalIterations >= max_iter:
        raise ArithmeticError(f"The class model did not settle in {max_iter} steps.")
    class_params = zip(
        classes, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )
    return {
        name: dot(features, weights) + float(bias)
        for name, weights, bias in class_params
    }
