"""Arithmetic on fact values, which may be infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, when

# SQL equivalent of `round_numeric` on the `value` column with a scale of 2.
ROUND_NUMERIC_SQL = "coalesce(double(round(try_cast(format_string('%.14e', value) AS DECIMAL(38, 22)), 2)), value)"


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: str) -> Column:
    """Replace non-finite values in the named column with null so that aggregates skip them."""
    return when(is_finite(value), col(value))


def round_numeric(value: Column | str, scale: int = 2) -> Column:
    """Round a double the way a database does when casting through NUMERIC.

    The value is first reduced to 15 significant digits to remove floating-point error caused by
    summation order, then rounded half away from zero: 1.0049999999999997 becomes 1.01. Values that
    are non-finite or too large to have a fractional part are returned unchanged.
    """
    decimal_value = format_string("%.14e", value).try_cast("decimal(38,22)")
    return coalesce(F.round(decimal_value, scale).cast("double"), value)
