"""Vectorized NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their n + 1 offsets. Nulls count as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the element offsets in `bounds`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert n run lengths to n + 1 cumulative offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_bounds(lengths)[run_indices],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sliding_uint64(data: np.ndarray, spare: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, plus `spare` zero-padded ones at the end."""
    padded = np.concatenate([data, np.zeros(spare + 8, np.uint8)])
    return np.ndarray(len(data) + spare, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int, min_row_bytes: int = 1
) -> Iterator[slice]:
    """Slice rows into batches of about `batch_bytes`, counting at least `min_row_bytes` per row."""
    lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), min_row_bytes)
    starts = np.flatnonzero(
        changes(lengths_to_bounds(lengths)[:-1] // batch_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def batched_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    batch_bytes: int = 1 << 21,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that processes strings or bytes in batches of about `batch_bytes`.

    `make_transform` runs once per task and returns the function to apply to each batch.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for row_slice in iter_batch_slices(batch, batch_bytes):
                yield transform(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()
