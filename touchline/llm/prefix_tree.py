"""Jaccard similarity join over a bounded number of sets, using a single trie traversal.

Tokens follow one global order, so sets with a common prefix share a path. All probe sets descend
together, tracking their overlap with the current path. A probe is pruned from a subtree as soon as
its remaining tokens, or those of the subtree's longest set, are too few to reach the threshold.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from touchline.llm.arrays import changes


class SetFamily:
    """A collection of sets, each stored as a sorted slice of `tokens` delimited by `bounds`.

    `sizes` may exceed the slice lengths, because tokens unique to one set can be omitted.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._bounds = bounds
        self.sizes = sizes
        self.lengths = np.diff(bounds)
        words_per_row = len(vocabulary) // 64 + 1
        self._row_bits = 64 * words_per_row
        self._places = (
            np.repeat(np.arange(len(sizes)) * self._row_bits, self.lengths)
            + self._ranks
        )
        self._bits = np.zeros((len(sizes), words_per_row), np.uint64)
        self._bits.put(*_build_bit_masks(self._places))

    def path(self, set_id: int) -> np.ndarray:
        """Return a set's tokens as ranks in the family's vocabulary."""
        return self._ranks[self._bounds[set_id] : self._bounds[set_id + 1]]

    def overlaps(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count how many of the given token ranks each set contains."""
        words, masks = _build_bit_masks(ranks)
        return np.bitwise_count(self._bits[set_ids[:, None], words] & masks).sum(
            axis=1, dtype=int
        )

    def left_after(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Count the tokens in each set that sort after `rank`."""
        suffix_starts = np.searchsorted(
            self._places, set_ids * self._row_bits + rank, side="right"
        )
        return self._bounds[set_ids + 1] - suffix_starts


def _build_bit_masks(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(changes(bits >> 6))
    return bits[starts] >> 6, np.bitwise_or.reduceat(
        (1 << (bits & 63)).view(np.uint64), starts
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def merge_similar(
    family: SetFamily,
    indexed: np.ndarray,
    probes: np.ndarray,
    labels: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return the labels after merging all indexed/probe pairs at least `percent` similar."""
    labels = labels.copy()
    for set_id, matches, _ in find_similar(family, indexed, probes, labels, percent):
        labels[np.isin(labels, labels[matches])] = labels[set_id]
    return labels


def find_similar(
    family: SetFamily,
    indexed: np.ndarray,
    probes: np.ndarray,
    labels: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set id, matching probes, overlaps) for each indexed set that has a match.

    A probe matches if its Jaccard similarity is at least `percent`. Sets with the same label are
    not compared. The caller may merge labels during the traversal.
    """
    # Once sorted, each trie node is a range of sets and branches where adjacent sets diverge.
    indexed = np.array(
        sorted(indexed, key=lambda set_id: family.path(set_id).astype(">u4").tobytes())
    )
    lcp = np.array(
        [_common_prefix_length(*map(family.path, pair)) for pair in pairwise(indexed)],
        int,
    )

    stack = (
        [(0, len(indexed), 0, probes, np.zeros(len(probes), int))]
        if len(indexed)
        else []
    )
    while stack:
        low, high, depth, active, overlap = stack.pop()
        subtree = indexed[low:high]
        is_leaf = high - low == 1
        label = labels[subtree[0]]
        if is_leaf or (labels[subtree] == label).all():
            label_differs = labels[active] != label
            active, overlap = active[label_differs], overlap[label_differs]
        if not len(active):
            continue

        path = family.path(subtree[0])
        next_depth = len(path) if is_leaf else lcp[low : high - 1].min()
        remaining = family.lengths[subtree].max() - next_depth
        if next_depth > depth:
            overlap = overlap + family.overlaps(active, path[depth:next_depth])
            remaining = np.minimum(
                remaining, family.left_after(active, path[next_depth - 1])
            )
        combined_sizes = family.sizes[active] + family.sizes[subtree].min()
        is_candidate = (100 + percent) * (
            overlap + remaining
        ) >= percent * combined_sizes
        active, overlap = active[is_candidate], overlap[is_candidate]

        if len(active) and is_leaf:
            yield subtree[0], active, overlap
        elif len(active):
            splits = [
                low,
                *(low + 1 + np.flatnonzero(lcp[low : high - 1] == next_depth)),
                high,
            ]
            stack += [
                (start, end, next_depth, active, overlap)
                for start, end in pairwise(splits)
            ]
