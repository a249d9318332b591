"""Run-length Burrows-Wheeler index over a text collection (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) lists the byte preceding each suffix in sorted suffix order.
Repetitive text produces long runs of the same byte, so the index stores only the runs and the
suffix array samples at both ends of each run.
"""

import numpy as np

from touchline.llm.arrays import changes, sliding_uint64


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Each pass sorts the suffixes that are still tied, packing as many ranks from the previous pass
    as fit into one sort key.
    """
    rank, stride = symbols.astype(np.int64), 1
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    while len(tied):
        bits = max(int(rank.max()).bit_length(), 1)
        suffixes = suffix_array[tied]
        keys = np.zeros(len(tied), np.int64)
        for i in range(63 // bits):
            keys <<= bits
            keys |= rank.take(suffixes + i * stride, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_first = changes(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        stride = stride * (63 // bits)
    return suffix_array


class RunLengthIndex:
    """BWT runs (`symbols`, `lengths`) and their boundary suffix positions (`firsts`, `lasts`).

    Each text is terminated by a unique separator, which occupies one position.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        separators = np.arange(len(bounds) - 1)
        text = np.insert(
            data.astype(np.int64) + len(separators), bounds[1:], separators
        )
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts = np.flatnonzero(changes(bwt))

        self.symbols = bwt[starts] - len(separators)
        self.lengths = np.diff(starts, append=len(text))
        self.firsts, self.lasts = (
            suffix_array[starts],
            suffix_array[starts + self.lengths - 1],
        )
        self._ends = bounds[1:] + separators
        self._chunks = sliding_uint64(np.insert(data, bounds[1:], 0))

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per byte, the LCP lengths of its suffix with the previous and next sorted suffix.

        The larger LCP (longest common prefix) is the longest match starting at any other position.
        Within a run, advancing one byte preserves the neighbour and shortens the match by one, so
        texts are compared only at run boundaries. All other lengths follow in one linear scan.
        """
        boundary_lcp = self._common_lengths(self.lasts[:-1], self.firsts[1:])
        positions = np.arange(self.lengths.sum())

        def propagate_lcp(samples: np.ndarray) -> np.ndarray:
            match_ends = positions.copy()
            match_ends[samples] += boundary_lcp
            return np.delete(np.maximum.accumulate(match_ends) - positions, self._ends)

        return propagate_lcp(self.firsts[1:]), propagate_lcp(self.lasts[:-1])

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ends = np.repeat(self._ends, np.diff(self._ends, prepend=-1))
        max_lengths = np.minimum(ends[left] - left, ends[right] - right)
        lengths = max_lengths.copy()
        pending = np.flatnonzero(max_lengths)
        offset = 0
        while len(pending):
            diff_bits = (
                self._chunks[left[pending] + offset]
                ^ self._chunks[right[pending] + offset]
            )
            equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(int)
            lengths[pending] = offset + equal_bits // 8
            offset += 8
            pending = pending[(diff_bits == 0) & (max_lengths[pending] > offset)]
        return np.minimum(lengths, max_lengths)
