"""Count each hashed text fragment across the corpus and find the first row that contains it."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import changes
from touchline.llm.messages import (
    VARINT,
    ExchangeSchema,
    Fields,
    RecordLayout,
    assign_buckets,
)
from touchline.llm.packs import ROW_BITS, Packs

_EXCHANGE = ExchangeSchema(
    question=RecordLayout({"check": "<u4", "row": "<u2", "count": VARINT}),
    answer=RecordLayout({"others": VARINT, "owner": VARINT}),
)


class KeyOccurrences(NamedTuple):
    """A pack's distinct `keys`, ascending, with the key `index` and `row` of each occurrence."""

    keys: np.ndarray
    index: np.ndarray
    row: np.ndarray


def count_occurrences(
    packs: Packs, extract_keys: Callable[[pa.Table], KeyOccurrences], num_buckets: int
) -> DataFrame:
    """Count the extracted keys across all packs and return responses for `read_occurrence_counts`.

    Keys are compared by 32 bits within a bucket, so a few in ten thousand collide and are counted
    together. Counts are never underestimated, and all rows with a key get the same result.
    """

    def build_requests(rows: pa.Table) -> tuple[np.ndarray, Fields]:
        keys, key_indices, row_indices = extract_keys(rows)
        first_row = np.full(len(keys), len(rows))
        np.minimum.at(first_row, key_indices, row_indices)
        return assign_buckets(keys, num_buckets), {
            "check": keys,
            "row": first_row,
            "count": np.bincount(key_indices),
        }

    def handle_requests(_: int, requests: Fields) -> Fields:
        positions = np.arange(len(requests["check"]), dtype=np.uint64)
        sorted_entries = np.sort(requests["check"].astype(np.uint64) << 32 | positions)
        order = (sorted_entries & 0xFFFFFFFF).view(np.int64)
        is_new_key = changes(sorted_entries >> 32)
        starts = np.flatnonzero(is_new_key)
        key_indices = np.empty(len(order), np.int64)
        key_indices[order] = np.cumsum(is_new_key) - 1
        duplicate_counts = np.add.reduceat(requests["count"][order], starts) - 1
        first_addresses = np.minimum.reduceat(
            (requests["pack"] << ROW_BITS | requests["row"])[order], starts
        )
        return {
            "others": duplicate_counts[key_indices],
            "owner": (first_addresses * (duplicate_counts > 0))[key_indices],
        }

    return packs.consult(_EXCHANGE, build_requests, handle_requests)


def read_occurrence_counts(
    occurrences: KeyOccurrences, response_table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's duplicate count and, if nonzero, its key's first row address."""
    responses = _EXCHANGE.answers(response_table)
    return responses["others"][occurrences.index], responses["owner"][occurrences.index]
