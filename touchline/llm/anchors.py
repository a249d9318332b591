"""Find candidate duplicate text windows and assign identical windows the same routing key.

Anchors are selected by winnowing: each is the position with the minimum hash in a sliding range
(Schleimer, Wilkerson and Aiken, 2003). Selection depends only on nearby bytes, so identical windows
contain identical anchors. A window with a unique anchor cannot be a duplicate. All other windows
are routed by the owners of their anchors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import changes, sliding_uint64, flatten_bytes, mix64
from touchline.llm.tally import KeyOccurrences, read_occurrence_counts

MIN_WINDOW_BYTES = 16

# Anchors are selected in cache-sized blocks, with the in-block offset in the low bits of the hash.
_BLOCK, _PLACE_BITS = 1 << 15, 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows with one `owner`: byte offset `start` and count `windows`."""

    start: np.ndarray
    windows: np.ndarray
    owner: np.ndarray


class AnchoredTexts:
    """The texts of a pack and their anchors, spaced for windows of `window_bytes` bytes."""

    def __init__(self, table: pa.Table, window_bytes: int):
        self.data, self.bounds = flatten_bytes(table["text"])
        self._window = window_bytes
        # Each anchor is selected from `step` consecutive positions and fingerprints `step` bytes.
        self._step = step = min(max(window_bytes // 48, 1), 8) * 8
        chunks = sliding_uint64(self.data, spare=2 * step)
        positions, self._chosen_from = _find_minimizers(chunks, len(self.data), step)

        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, step, 8):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + chunks[
                positions + offset
            ]
        row_indices = np.searchsorted(self.bounds[:-1], positions, side="right") - 1
        self.anchors = KeyOccurrences(
            *np.unique(mix64(hashes), return_inverse=True), row_indices
        )

    def stretches(self, anchor_counts: pa.Table) -> WindowRuns:
        """Return the runs of windows whose anchors are all duplicated according to `anchor_counts`.

        Each window is assigned the highest owner among its anchors. Common phrases have low owners,
        so those owners receive only the windows that contain nothing else.
        """
        other_counts, owners = read_occurrence_counts(self.anchors, anchor_counts)
        unique_owners, ranks = np.unique(owners, return_inverse=True)
        no_route = len(unique_owners)
        ranks = np.where(other_counts > 0, ranks, no_route).astype(
            np.min_scalar_type(no_route)
        )
        position_ranks = np.repeat(
            ranks, np.diff(self._chosen_from, append=len(self.data))
        )

        width = self._window - 2 * self._step + 2
        routes = _sliding_extreme(
            np.maximum, np.pad(position_ranks, (0, width - 1)), width
        )
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            routes[max(start, end - self._window + 1) : end] = no_route

        starts = np.flatnonzero(changes(routes))
        lengths = np.diff(starts, append=len(routes))
        is_routed = routes[starts] != no_route
        return WindowRuns(
            starts[is_routed],
            lengths[is_routed],
            unique_owners[routes[starts[is_routed]]],
        )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum or maximum over `width` consecutive values."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = reducer(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _find_minimizers(
    chunks: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each minimizer's position and the start of the first `width` window to select it."""
    offsets = np.arange(_BLOCK + width, dtype=np.uint64)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    positions = [np.zeros(0, np.int64)]
    window_starts = [np.zeros(0, np.int64)]
    for start in range(0, length, _BLOCK):
        hashes = (
            chunks[start : min(start + _BLOCK, length) + width - 1] * _HASH_MULTIPLIER
        )
        hashes &= ~mask
        hashes |= offsets[: len(hashes)]
        min_hashes = _sliding_extreme(np.minimum, hashes, width)
        run_starts = np.flatnonzero(changes(min_hashes))
        positions.append(start + (min_hashes[run_starts] & mask).view(np.int64))
        window_starts.append(start + run_starts)
    is_new = changes(all_positions := np.concatenate(positions))
    return all_positions[is_new], np.concatenate(window_starts)[is_new]
