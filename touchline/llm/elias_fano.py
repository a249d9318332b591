"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini, 2017) with vectorized lookups."""

import mmap
from collections.abc import Sequence
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import lengths_to_bounds, changes

# Lookup table from each byte value to the positions of its set bits.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


class EliasFano(NamedTuple):
    """A non-decreasing integer sequence compressed to about 3 + log2(mean gap) bits per value.

    The low bits are bit-packed. The high bits are unary coded: value i sets the bit at position
    high + i + 1. `ones_before` holds the cumulative popcount before each word of `highs`, which
    speeds up select queries.
    """

    low_bits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted, non-empty array of non-negative integers."""
        width = min(max(int(values[-1]) // len(values), 1).bit_length() - 1, 56)
        indices = np.arange(len(values))

        low = (values & (1 << width) - 1).view(np.uint64)
        word, shift = np.divmod(indices * width, 64)
        shift = shift.view(np.uint64)
        starts = np.flatnonzero(changes(word))
        lows = np.zeros(len(values) * width // 64 + 2, np.uint64)
        lows[word[starts]] = np.bitwise_or.reduceat(low << shift, starts)
        lows[word[starts] + 1] |= np.bitwise_or.reduceat(low >> 1 >> 63 - shift, starts)

        one_positions = (values >> width) + indices + 1
        unary = np.zeros((one_positions[-1] // 64 + 2) * 64, bool)
        unary[one_positions] = True
        highs = np.packbits(unary, bitorder="little").view(np.uint64)
        ones_before = lengths_to_bounds(np.bitwise_count(highs))[:-1].astype(np.uint32)
        return cls(np.array([width]), lows, highs, ones_before)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        high = (
            _select(self.highs, self.ones_before.astype(np.int64), indices)
            - indices
            - 1
        )
        return high << self.low_bits[0] | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and an exact-match mask."""
        width = int(self.low_bits[0])
        inverted = ~self.highs
        zeros_before = 64 * np.arange(len(self.highs)) - self.ones_before
        high = np.minimum(values >> width, zeros_before[-1] + 1)
        low = values & (1 << width) - 1
        left = _select(inverted, zeros_before, high) - high
        end = _select(inverted, zeros_before, high + 1) - high - 1

        right = end.copy()
        active = np.flatnonzero(left < end)
        while len(active):
            start, stop = left[active], right[active]
            middle = (start + stop) >> 1
            below = self._low(middle) < low[active]
            left[active] = start = np.where(below, middle + 1, start)
            right[active] = stop = np.where(below, stop, middle)
            active = active[start < stop]
        return left, (left < end) & (self._low(left) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.low_bits[0])
        unaligned_words = np.ndarray(
            self.lows.nbytes - 7, "<i8", self.lows, strides=(1,)
        )
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1


def _select(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the position of the set bit with each zero-based rank."""
    word = np.searchsorted(ones_before, ranks, side="right") - 1
    bits = words[word]
    rank = (ranks - ones_before[word]).astype(np.uint8)
    bit_offsets = np.zeros(len(ranks), np.uint8)
    for dtype in (np.uint32, np.uint16, np.uint8):
        lower_popcount = np.bitwise_count(bits.astype(dtype))
        in_upper_half = (rank >= lower_popcount).view(np.uint8)
        rank -= lower_popcount * in_upper_half
        bit_offsets += (shift := in_upper_half * np.uint8(8 * dtype().itemsize))
        bits >>= shift
    return (
        64 * word
        + bit_offsets
        + _SET_BITS.take((bits & 0xFF).view(np.int64) * 8 + rank)
    )


class Level(NamedTuple):
    """A trie level: the n-grams of one order, grouped by context (a node in the parent level).

    `pointers` holds the start offset of each context's group. In `words`, each word id is offset by
    the last value of the previous group, so the whole level is monotonic. `codes` has one column
    per n-gram.
    """

    pointers: EliasFano
    words: EliasFano
    codes: np.ndarray

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        words: np.ndarray,
        codes: Sequence[np.ndarray],
        above: int,
    ) -> "Level":
        """Build a level from n-grams sorted by context and word.

        Word ids start at 1. `above` is the number of nodes in the parent level.
        """
        pointers = lengths_to_bounds(np.bincount(contexts, minlength=above))
        deltas = np.where(changes(contexts), words, np.diff(words, prepend=0))
        stacked = np.array(codes, np.uint8).reshape(len(codes), len(words))
        return cls(
            EliasFano.of(pointers), EliasFano.of(lengths_to_bounds(deltas)), stacked
        )

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> "Level":
        """Rebuild a level from the output of `arrays()`."""
        n_fields = len(EliasFano._fields)
        return cls(
            EliasFano(*arrays[:n_fields]), EliasFano(*arrays[n_fields:-1]), arrays[-1]
        )

    def arrays(self) -> list[np.ndarray]:
        """Return the level's backing arrays as a flat list."""
        return [*self.pointers, *self.words, self.codes]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node for each (context, word) pair, or -1 if absent or the context is -1."""
        nodes = np.full(len(words), -1)
        valid = np.flatnonzero(contexts >= 0)
        is_group_start = changes(contexts[valid])
        parents = contexts[valid[is_group_start]]
        group = np.cumsum(is_group_start) - 1
        begin = self.pointers.at(parents)
        end = self.pointers.at(parents + 1)
        indices, is_match = self.words.successor(
            self.words.at(begin)[group] + words[valid]
        )
        in_group = (begin[group] < indices) & (indices <= end[group])
        nodes[valid] = np.where(is_match & in_group, indices - 1, -1)
        return nodes

    def mapped(self, directory: str | None) -> "Level":
        """Copy the level into a single memory map that the OS pages in and out on demand.

        The map is backed by an unnamed temporary file in `directory` that lives as long as the map.
        If `directory` is None, the map is anonymous.
        """
        arrays = self.arrays()
        offsets = lengths_to_bounds(
            [-(-array.nbytes // 8) * 8 for array in arrays]
        ).tolist()
        if directory is None:
            buffer = mmap.mmap(-1, offsets[-1])
        else:
            with TemporaryFile(dir=directory) as file:
                file.truncate(offsets[-1])
                buffer = mmap.mmap(file.fileno(), offsets[-1])
        views = [
            np.ndarray(a.shape, a.dtype, buffer, offset)
            for a, offset in zip(arrays, offsets)
        ]
        for view, array in zip(views, arrays):
            view[:] = array
        return Level.from_arrays(views)
