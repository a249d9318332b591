"""Arithmetic between a list of columns and a vector of constants."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, since a long chain would overflow the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])


def dot(columns: Sequence[Column], weights: Iterable[float]) -> Column:
    """Return the dot product of the columns and the weights."""
    return _balanced_sum(
        [value * float(weight) for value, weight in zip(columns, weights)]
    )


def squared_distance(columns: Sequence[Column], point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance from each row to a point."""
    return _balanced_sum(
        [(value - float(coord)) ** 2 for value, coord in zip(columns, point)]
    )
