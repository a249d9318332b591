"""Array and map literals for lookups that are too small to justify a join."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays


def literal_array(items: Iterable, item_type: str) -> Column:
    """Build an array literal of strings or integers that keeps its type even when empty.

    The array is sent to the JVM as one JSON string, whereas `lit` would send each item separately.
    """
    return from_json(lit(json.dumps(list(items))), f"array<{item_type}>")


def literal_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a typed map literal, using `literal_array` for its keys and values."""
    keys = literal_array(entries, key_type)
    values = literal_array(entries.values(), value_type)
    return map_from_arrays(keys, values)
