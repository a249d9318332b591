"""Word tokenisation and vectorised 64-bit word fingerprinting."""

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    lengths_to_bounds,
    sliding_uint64,
    expand_runs,
    flatten_bytes,
    mix64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def fingerprint_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all ASCII-lowercased words in order and the n + 1 text offsets."""
    data, bounds = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64(
        data | (data - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
    )
    hashes = mix64(chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices, chunk_indices = expand_runs(tail_chunk_counts)
    word_indices = long_words[word_indices]
    byte_offsets = 8 * (chunk_indices + 1)
    tail_chunks = (
        chunks[starts[word_indices] + byte_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(tail_chunks ^ mix64(byte_offsets)),
        lengths_to_bounds(tail_chunk_counts)[:-1],
    )
    return mix64(hashes), np.searchsorted(starts, bounds)
