"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself in isolation. Each prefix of a text therefore has exactly one valid last token, which can be
derived from the last tokens of shorter prefixes (Berglund and van der Merwe, 2023). Storing these
in a table makes appends exact and allows edits to be re-encoded from their start offset.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from itertools import chain
from math import inf
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8

from touchline.llm.arrays import to_binary_array, flatten_bytes, batched_udf

# Pre-tokenization pattern of the 50k byte-level vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
# The piece and token-pair caches are cleared above this size to bound memory use per task.
_CACHE_CAPACITY = 400_000
# A cached piece counts as one extra entry for every `_PIECE_BYTES` bytes of its length.
_PIECE_BYTES = 32


class Vocabulary:
    """A BPE vocabulary: ranked tokens and the merge rule that produces each one."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.longest = max(map(len, ranks))
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        known_ranks = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(known_ranks) < 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            if len(token) > 1:
                splits = (
                    (known_ranks.get(token[:i]), known_ranks.get(token[i:]))
                    for i in range(1, len(token))
                )
                pair = next(
                    (p for p in splits if None not in p and self.stay_apart(*p)), None
                )
                if pair is None:
                    raise ValueError(f"No merge of earlier tokens makes {token!r}.")
                self._halves[rank], self._merged[pair] = pair, rank
            self.tokens[rank], known_ranks[token] = token, rank

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with a base64 token and its rank on each line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether the concatenated bytes of two tokens encode back to the same pair.

        Undoes their merges in reverse order, looking for a cross-boundary merge that applies first.
        """
        merge_pairs, rank_limit = self._halves, inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # Equal-rank merges apply left to right, so the cross-boundary merge has priority.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


class PrefixEncoder:
    """Incremental BPE encoder for one piece of text, supporting append, truncate and replace."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self._apart: dict[int, bool] = {}
        self._last: list[int] = []
        self.data = b""

    def append(self, suffix: bytes) -> None:
        """Append bytes and compute the last token of each new prefix."""
        self.data = data = self.data + suffix
        last_tokens = self._last
        get_rank = self._ranks.get
        pair_cache = self._apart
        if len(pair_cache) > _CACHE_CAPACITY:
            pair_cache.clear()
        for end in range(len(last_tokens) + 1, len(data) + 1):
            for start in range(end - 1, 0, -1):
                token = get_rank(data[start:end])
                if token is not None:
                    prev_token = last_tokens[start - 1]
                    is_valid = pair_cache.get(pair := prev_token << 32 | token)
                    if is_valid is None:
                        is_valid = pair_cache[pair] = self._vocabulary.stay_apart(
                            prev_token, token
                        )
                    if is_valid:
                        break
            else:
                token = get_rank(data[:end])
            last_tokens.append(token)

    def truncate(self, length: int) -> None:
        """Keep the first `length` bytes. No re-encoding is needed."""
        self.data = self.data[:length]
        del self._last[length:]

    def replace(self, start: int, end: int, replacement: bytes) -> None:
        """Replace a byte range, re-encoding only until the prefix table matches the old one."""
        tail = self.data[end:]
        old_last_tokens = self._last[end:]
        max_token_len = self._vocabulary.longest
        self.truncate(start)
        self.append(replacement)
        for offset in range(max_token_len, len(tail) + max_token_len, max_token_len):
            self.append(tail[offset - max_token_len : offset])
            if (
                self._last[-max_token_len:]
                == old_last_tokens[offset - max_token_len : offset]
            ):
                self.data += tail[offset:]
                self._last += old_last_tokens[offset:]
                return

    def ids(self) -> list[int]:
        """Return the token IDs for the current bytes by backtracking through the prefix table."""
        token_ids = []
        end = len(self._last)
        tokens = self._vocabulary.tokens
        while end:
            token_ids.append(token := self._last[end - 1])
            end -= len(tokens[token])
        return token_ids[::-1]


class PieceEncoder:
    """Encodes texts piece by piece, caching encoded pieces up to `capacity` between calls."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = _CACHE_CAPACITY):
        self._split = regex.compile(vocabulary.pattern).findall
        self._table = PrefixEncoder(vocabulary)
        self._capacity = capacity
        self._load = 0
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Return the packed token IDs for each text."""
        pieces_by_text = [self._split(text or "") for text in texts]
        encoder = self._table
        cache = self.known
        # Sorting lets each uncached piece reuse most of the previous piece's prefix table.
        for piece in sorted(set(chain.from_iterable(pieces_by_text)).difference(cache)):
            data = piece.encode()
            prefix_len = len(commonprefix((encoder.data, data)))
            encoder.truncate(prefix_len)
            encoder.append(data[prefix_len:])
            cache[piece] = array("I", encoder.ids()).tobytes()
            self._load += 1 + len(data) // _PIECE_BYTES
        packed_ids = [
            b"".join(map(cache.__getitem__, pieces)) for pieces in pieces_by_text
        ]
        if self._load > self._capacity:
            self.known, self._load = {}, 0
        return packed_ids


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `token_ids` (packed little-endian uint32) and `n_tokens`.

    No special tokens are added, and null text is treated as empty. All rows and other columns are
    preserved. With `verify`, each task decodes its IDs and fails if the text does not round-trip.
    """
    encode_udf = batched_udf(partial(_make_text_encoder, vocabulary, verify), "binary")
    encoded_df = docs_df.withColumn("token_ids", encode_udf(make_valid_utf8("text")))
    return encoded_df.withColumn(
        "n_tokens", expr(f"octet_length(token_ids) div {_ID_BYTES}")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Nulls become empty; unknown IDs raise."""
    decode_udf = batched_udf(partial(_make_id_decoder, vocabulary.tokens), "binary")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def _make_id_decoder(tokens: list[bytes | None]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_id = pa.array(tokens, pa.large_binary())

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        ids, bounds = flatten_bytes(packed_ids)
        decoded_tokens = tokens_by_id.take(ids.view("<u4"))
        if decoded_tokens.null_count:
            raise IndexError("The vocabulary lacks a token id.")
        data, token_bounds = flatten_bytes(decoded_tokens)
        return to_binary_array(data, token_bounds[bounds // _ID_BYTES])

    return decode_ids


def _make_text_encoder(
    vocabulary: Vocabulary, verify: bool
) -> Callable[[pa.Array], pa.Array]:
    decode_ids = _make_id_decoder(vocabulary.tokens)
    encoder = PieceEncoder(vocabulary)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = pa.array(encoder.encode(texts.to_pylist()), pa.binary())
        if verify and not decode_ids(ids).equals(
            texts.cast(pa.binary()).fill_null(b"")
        ):
            raise ValueError(
                "Some ids do not decode to their text; the split pattern skips bytes."
            )
        return ids

    return encode_texts
