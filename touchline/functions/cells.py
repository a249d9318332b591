"""Parse CSV cells into IDs, strings and numbers, mapping missing or invalid values to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    expr,
    isnull,
    lit,
    nullif,
    octet_length,
    substring,
    when,
)

from touchline.functions.lookups import literal_array

# Null markers written by spreadsheets and data tools. Matches the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (the highest code point is U+3000) and the separators U+001C to U+001F.
ID_PADDING = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Spark's cast alone also accepts "3d", "0x1p2" and "NaN". The quantifiers are possessive so that a
# long run of digits that ends in a letter is rejected in linear time.
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
_BOOLEAN_PATTERN = r"(?i)\A\s*+(?:true|false)\s*+\z"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return expr("`" + name.replace("`", "``") + "`")


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or a missing-value token."""
    return isnull(cell) | array_contains(literal_array(MISSING_TOKENS, "string"), cell)


def as_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is missing."""
    return when(~is_missing(cell), cell)


def as_id(cell: Column) -> Column:
    """Return the trimmed cell, or null if it is missing or blank. Leading zeros are preserved."""
    # Trimming by a character list is slow, so skip it for IDs that start and end in visible ASCII.
    is_trimmed = cell.between("!", "~") & substring(cell, -1, 1).between("!", "~")
    trimmed = nullif(btrim(cell, lit(ID_PADDING)), lit(""))
    return when(is_missing(cell), None).when(is_trimmed, cell).otherwise(trimmed)


def as_number(cell: Column) -> Column:
    """Parse a decimal, infinity, `true` or `false` as a double; return null for anything else."""
    # Fast path: most statistics are single-digit counts, which need no regex or float parsing.
    is_single_digit = (octet_length(cell) == 1) & cell.between("0", "9")
    return (
        when(is_single_digit, cell.cast("int").cast("double"))
        .when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))
        .when(cell.rlike(_BOOLEAN_PATTERN), cell.rlike("[tT]").cast("double"))
    )
