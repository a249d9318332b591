"""Build and query the shards of a smoothed trigram model.

    P(w | h) = (c(h w) + m P(w | h without its first word)) / (c(h) + m),   m = 4 c(h)^0.75

This is Witten-Bell smoothing, with the number of distinct words after a context estimated by
Heaps' law. It needs only the context's own count, so a context's n-grams can span shards. The trie
stores each n-gram's discounted probability c(h w) / (c(h) + m) and each context's back-off weight
m / (c(h) + m).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import mix64
from touchline.llm.elias_fano import Level
from touchline.llm.messages import Fields

# Probabilities are quantised to one byte, with the finest resolution near 1. The last code means 0.
_DECADES, _CERTAIN, _NEVER = 14, 0, 255
PROBABILITY_CODEBOOK = np.append(
    10 ** (-_DECADES * np.linspace(0, 1, _NEVER) ** 2), 0.0
)

_LEVELS = 3
# Response field -> (trie level, row in that level's codes, default code for a missing n-gram).
_RESPONSE_FIELDS = {
    "bigram": (1, 0, _NEVER),
    "back_off": (1, 1, _CERTAIN),
    "trigram": (2, 0, _NEVER),
}


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map positive probabilities to their nearest codebook indices."""
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return np.rint(scaled * (_NEVER - 1)).astype(np.uint8)


class Smoothing(NamedTuple):
    """Smoothing parameters. A context seen c times backs off with mass `strength` * c^`growth`."""

    strength: float = 4.0
    growth: float = 0.75

    def total(self, counts: np.ndarray) -> np.ndarray:
        """Return the denominator c(h) + m. An unseen context backs off entirely."""
        return counts + self.strength * np.maximum(counts, 1) ** self.growth

    def back_off(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability mass assigned to the lower-order model."""
        return 1 - counts / self.total(counts)


class HotPairs(NamedTuple):
    """The sorted `hash_pairs` keys and counts of contexts too frequent for a single shard."""

    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or -1 if the pair is not hot."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], -1)

    def shard_of(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray, num_shards: int
    ) -> np.ndarray:
        """Assign trigrams to shards by context hash, salting hot contexts with the third word."""
        keys = hash_pairs(first, second)
        hashes = mix64(keys + third * (self.look_up(keys) >= 0))
        return ((hashes >> 32) * num_shards >> 32).view(np.int64)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each pair of word IDs."""
    return mix64(mix64(first) + second.view(np.uint64)).view(np.int64)


class Paths(NamedTuple):
    """Sorted distinct (`context`, `word`) pairs, with the inverse `index` of each input pair."""

    context: np.ndarray
    word: np.ndarray
    index: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray | int, words: np.ndarray) -> "Paths":
        """Deduplicate pairs. Contexts must be small integers, e.g. the previous level's `index`."""
        word_bits = int(words.max(initial=0)).bit_length()
        keys, inverse = np.unique(contexts << word_bits | words, return_inverse=True)
        return cls(keys >> word_bits, keys & (1 << word_bits) - 1, inverse)


def build_and_query_shard(
    requests: Fields, hot_pairs: HotPairs, smoothing: Smoothing, mmap_dir: str | None
) -> Fields:
    """Build a shard's trie from trigrams with a nonzero training `count`, then look up all."""
    paths = _build_trie_paths(requests)
    return _look_up(_build_trie(paths, requests, hot_pairs, smoothing), paths, mmap_dir)


def build_shard(
    trigram_counts: Fields, hot_pairs: HotPairs, smoothing: Smoothing
) -> list[np.ndarray]:
    """Build a shard's trie and return its arrays in level order."""
    trie = _build_trie(
        _build_trie_paths(trigram_counts), trigram_counts, hot_pairs, smoothing
    )
    return [array for level in trie for array in level.arrays()]


def query_saved_shard(
    arrays: Sequence[np.ndarray],
    requests: Fields,
    hot_pairs: HotPairs,
    smoothing: Smoothing,
    mmap_dir: str | None,
) -> Fields:
    """Look up trigrams in the output of `build_shard`. A shard with no arrays is empty."""
    if arrays_per_level := len(arrays) // _LEVELS:
        trie = [
            Level.from_arrays(arrays[start : start + arrays_per_level])
            for start in range(0, len(arrays), arrays_per_level)
        ]
        responses = _look_up(trie, _build_trie_paths(requests), mmap_dir)
    else:
        num_requests = len(requests["first"])
        responses = {
            name: np.full(num_requests, code, np.uint8)
            for name, (*_, code) in _RESPONSE_FIELDS.items()
        }

    # An unseen third word can route a hot pair to a shard that has none of its training trigrams.
    counts = hot_pairs.look_up(hash_pairs(requests["first"], requests["second"]))
    hot_indices = np.flatnonzero(counts > 0)
    responses["bigram"][hot_indices] = quantise(
        counts[hot_indices] / smoothing.total(requests["first_count"][hot_indices])
    )
    responses["back_off"][hot_indices] = quantise(
        smoothing.back_off(counts[hot_indices])
    )
    return responses


def _build_trie_paths(trigrams: Fields) -> list[Paths]:
    paths = [Paths.of(0, trigrams["first"])]
    for field in ("second", "third"):
        paths.append(Paths.of(paths[-1].index, trigrams[field]))
    return paths


def _look_up(trie: list[Level], paths: list[Paths], mmap_dir: str | None) -> Fields:
    trie, nodes = [level.mapped(mmap_dir) for level in trie], [np.zeros(1, np.int64)]
    for level, path in zip(trie, paths):
        nodes.append(level.find(nodes[-1][path.context], path.word))

    def read_codes(depth: int, code_row: int, default_code: int) -> np.ndarray:
        node_ids = nodes[depth + 1]
        codes = np.full(len(nodes[depth + 1]), default_code, np.uint8)
        codes[node_ids >= 0] = trie[depth].codes[code_row][node_ids[node_ids >= 0]]
        return codes[paths[depth].index]

    return {
        name: read_codes(*field_spec) for name, field_spec in _RESPONSE_FIELDS.items()
    }


def _build_trie(
    paths: list[Paths], requests: Fields, hot_pairs: HotPairs, smoothing: Smoothing
) -> list[Level]:
    unigrams, bigrams, trigrams = paths
    unigram_counts = np.zeros(len(unigrams.word))
    unigram_counts[unigrams.index] = requests["first_count"]
    global_hot_counts = hot_pairs.look_up(
        hash_pairs(unigrams.word[bigrams.context], bigrams.word)
    )
    bigram_counts = np.maximum(
        np.bincount(bigrams.index, requests["count"]), global_hot_counts
    )
    trigram_counts = np.bincount(trigrams.index, requests["count"])

    levels = []
    node_ids = np.zeros(1, np.int64)
    totals = None
    for path, counts in zip(paths, (unigram_counts, bigram_counts, trigram_counts)):
        seen = np.flatnonzero(counts)
        context, codes = path.context[seen], []
        if path is not unigrams:
            codes.append(quantise(counts[seen] / totals[context]))
        if path is not trigrams:
            totals = smoothing.total(counts)
        if path is bigrams:
            codes.append(quantise(1 - counts[seen] / totals[seen]))
        levels.append(
            Level.of(node_ids[context], path.word[seen], codes, above=node_ids[-1] + 1)
        )
        node_ids = np.cumsum(counts > 0) - 1
    return levels
