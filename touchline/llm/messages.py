"""Serialize batches of small records into single Spark rows of packed binary columns."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes

# Variable-length integer field type, storing seven bits per byte. Other types are NumPy dtypes.
VARINT = "varint"

Fields = dict[str, np.ndarray]


class RecordLayout(NamedTuple):
    """The field types of a record. Each row holds the records for one (pack, bucket) pair."""

    types: Mapping[str, str]

    def schema(self) -> str:
        """Return the DDL schema of the serialized rows."""
        binary_columns = ", ".join(f"`{name}` binary" for name in self.types)
        return f"pack bigint, bucket bigint, size bigint, {binary_columns}"

    def write(self, packs, buckets, bounds: np.ndarray, fields: Fields) -> pa.Table:
        """Serialize the records between each pair of consecutive bounds into one row."""
        columns = {"pack": packs, "bucket": buckets, "size": np.diff(bounds)}
        for name, dtype in self.types.items():
            if dtype == VARINT:
                data, offsets = encode_varints(fields[name])
                columns[name] = to_binary_array(data, offsets[bounds])
            else:
                columns[name] = to_binary_array(
                    fields[name].astype(dtype, copy=False), bounds
                )
        return pa.table(columns)

    def read(self, rows: pa.Table) -> Fields:
        """Deserialize all rows into one concatenated array per field."""
        data = {name: flatten_bytes(rows[name])[0] for name in self.types}
        return {
            name: (
                decode_varints(data[name])
                if dtype == VARINT
                else data[name].view(dtype)
            )
            for name, dtype in self.types.items()
        }


class ExchangeSchema(NamedTuple):
    """The record layouts of a request (`question`) and its response (`answer`)."""

    question: RecordLayout
    answer: RecordLayout

    def reply(
        self, requests: pa.Table, handler: Callable[[Fields], Fields]
    ) -> pa.Table:
        """Return one response row per request row. `handler` also receives the sender's `pack`."""
        senders, buckets, sizes = (
            requests[name].to_numpy() for name in ("pack", "bucket", "size")
        )
        responses = handler(
            self.question.read(requests) | {"pack": np.repeat(senders, sizes)}
        )
        return self.answer.write(senders, buckets, lengths_to_bounds(sizes), responses)

    def answers(self, responses: pa.Table) -> Fields:
        """Deserialize the responses for one pack in request order."""
        return self.answer.read(responses.sort_by("bucket"))


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes by their upper 32 bits, so sorted keys give sorted buckets."""
    return ((keys >> 32) * n_buckets >> 32).astype(np.int64)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode n non-negative integers as LEB128, returning the bytes and their n + 1 offsets."""
    remaining = values.astype(np.int64, copy=False)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    bounds = lengths_to_bounds(sizes)
    data = np.empty(bounds[-1], np.uint8)
    positions = bounds[:-1]
    while len(positions):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(0x80)
        has_more = np.flatnonzero(has_more)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return data, bounds


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the LEB128 bytes produced by `encode_varints`."""
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    active = np.arange(len(positions))
    while len(positions):
        has_more = np.flatnonzero(data[positions - 1] > 0x7F)
        positions = positions[has_more] - 1
        active = active[has_more]
        values[active] = values[active] << 7 | data[positions] & 0x7F
    return values
