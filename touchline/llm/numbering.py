"""Encode a corpus as word ids for n-gram counting and lookup."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.llm.messages import (
    VARINT,
    ExchangeSchema,
    Fields,
    RecordLayout,
    assign_buckets,
)
from touchline.llm.packs import Packs
from touchline.llm.saved_buckets import SavedBuckets
from touchline.llm.trigram_model import HotPairs, Paths, hash_pairs
from touchline.llm.words import fingerprint_words

# End-of-text token, also used as the context of the next text's first word. It sorts first.
BOUNDARY_ID = 0

_COUNT_EXCHANGE = ExchangeSchema(
    question=RecordLayout({"word": "<u8", "count": VARINT, "seen": VARINT}),
    answer=RecordLayout(
        {"id": VARINT, "count": VARINT, "common": "?", "speaks_for": "?"}
    ),
)
_LOOKUP_EXCHANGE = ExchangeSchema(
    RecordLayout({"word": "<u8"}), answer=RecordLayout({"id": VARINT, "count": VARINT})
)


class TokenisedPack(NamedTuple):
    """A pack's `rows` without the text column. `tokens` index its local vocabulary, `words`."""

    rows: pa.Table
    tokens: np.ndarray
    bounds: np.ndarray
    words: Fields

    def in_training(self) -> np.ndarray:
        """Return a mask of the tokens in training rows, as flagged by the `trains` column."""
        return np.repeat(self.rows["trains"].to_numpy(), np.diff(self.bounds))

    def trigrams(
        self, hot_pairs: HotPairs, num_shards: int
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the distinct trigrams' sorted shards and tokens, and the one centred on each token."""
        tokens = self.tokens.astype(np.int64)
        bigrams = Paths.of(np.roll(tokens, 1), tokens)
        trigrams = Paths.of(
            bigrams.index,
            np.where(tokens == BOUNDARY_ID, BOUNDARY_ID, np.roll(tokens, -1)),
        )
        columns = [
            bigrams.context[trigrams.context],
            bigrams.word[trigrams.context],
            trigrams.word,
        ]
        shards = hot_pairs.shard_of(
            *[self.words["id"][column] for column in columns], num_shards
        )
        indices = np.arange(len(shards))
        order = np.sort(shards << 32 | indices) & 0xFFFFFFFF
        inverse_order = np.empty_like(indices)
        inverse_order[order] = indices
        return (
            shards[order],
            [column[order] for column in columns],
            inverse_order[trigrams.index],
        )


def assign_word_ids(texts: Packs, buckets: int, hot_threshold: int) -> Packs:
    """Encode each pack as a `TokenisedPack`. Frequent words get low ids, unseen words id 0.

    A word is unseen if it never occurs in a training row.
    """

    def build_response(bucket: int, requests: Fields) -> Fields:
        _, ids, counts, word_indices = _vocabulary(requests, bucket, buckets)
        owners = np.empty_like(counts)
        owners[word_indices] = request_indices = np.arange(len(word_indices))
        return {
            "id": ids[word_indices],
            "count": counts[word_indices],
            "common": (
                (np.bincount(word_indices, requests["seen"]) > hot_threshold)
                | (counts == 0)
            )[word_indices],
            "speaks_for": (owners[word_indices] == request_indices)
            & (counts[word_indices] > 0),
        }

    responses = texts.consult(
        _COUNT_EXCHANGE, partial(_count_words, buckets), build_response
    )
    return _apply_word_ids(texts, responses, _COUNT_EXCHANGE)


def save_vocabulary(texts: Packs, buckets: int, store: SavedBuckets) -> None:
    """Persist each word's id and count, as computed by `assign_word_ids`."""

    def build_bucket(bucket: int, word_counts: Fields) -> Sequence[np.ndarray]:
        return _vocabulary(word_counts, bucket, buckets)[:3]

    store.write(
        texts, _COUNT_EXCHANGE.question, partial(_count_words, buckets), build_bucket
    )


def assign_ids_from_vocabulary(
    texts: Packs, buckets: int, store: SavedBuckets
) -> Packs:
    """Like `assign_word_ids`, but look up ids and counts in a saved vocabulary."""

    def look_up_words(vocabulary: Sequence[np.ndarray], requests: Fields) -> Fields:
        if not vocabulary:
            return dict.fromkeys(
                ["id", "count"], np.zeros(len(requests["word"]), np.int64)
            )
        words, ids, counts = vocabulary
        positions = np.minimum(np.searchsorted(words, requests["word"]), len(words) - 1)
        is_known = words[positions] == requests["word"]
        return {"id": ids[positions] * is_known, "count": counts[positions] * is_known}

    responses = store.consult(
        texts, _LOOKUP_EXCHANGE, partial(_count_words, buckets), look_up_words
    )
    return _apply_word_ids(texts, responses, _LOOKUP_EXCHANGE)


def count_training_tokens(packs: Packs) -> tuple[int, int]:
    """Return the total and distinct training token counts. Only one pack reports each word."""

    def count_tokens(_: int, pack: TokenisedPack) -> pa.Table:
        owned_counts = pack.words["count"][pack.words["speaks_for"]]
        return pa.table(
            {"tokens": [int(owned_counts.sum())], "words": [len(owned_counts)]}
        )

    pack_counts = packs.map(count_tokens, "tokens bigint, words bigint")
    totals = pack_counts.agg(F.sum("tokens"), F.sum("words")).first()
    return totals[0] or 0, totals[1] or 0


def find_hot_pairs(packs: Packs, hot_threshold: int) -> HotPairs:
    """Find bigrams occurring more than `hot_threshold` times. Both tokens must also exceed it."""

    def count_bigrams(_: int, pack: TokenisedPack) -> pa.Table:
        ids = pack.words["id"]
        is_common = pack.words["common"][pack.tokens]
        positions = np.flatnonzero(is_common & np.roll(is_common, 1))
        keys, key_indices = np.unique(
            hash_pairs(ids[pack.tokens[positions - 1]], ids[pack.tokens[positions]]),
            return_inverse=True,
        )
        counts = np.bincount(
            key_indices[pack.in_training()[positions]], minlength=len(keys)
        )
        return pa.table(
            {"key": keys, "seen": np.bincount(key_indices), "count": counts}
        )

    by_key = packs.map(count_bigrams, "key bigint, seen bigint, count bigint").groupBy(
        "key"
    )
    totals = by_key.agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    hot_pairs = totals.filter(col("seen") > hot_threshold).toArrow().sort_by("key")
    return HotPairs(hot_pairs["key"].to_numpy(), hot_pairs["count"].to_numpy())


def _tokenise(rows: pa.Table) -> TokenisedPack:
    """Tokenise rows into a pack whose `words` are fingerprints, with no ids assigned yet."""
    words, bounds = fingerprint_words(rows["text"])
    unique_words, tokens = np.unique(
        np.insert(words, bounds[1:], BOUNDARY_ID), return_inverse=True
    )
    bounds = bounds + np.arange(len(bounds))
    return TokenisedPack(
        rows.drop_columns("text"), tokens, bounds, {"word": unique_words}
    )


def _count_words(buckets: int, rows: pa.Table) -> tuple[np.ndarray, Fields]:
    pack = _tokenise(rows)
    total_counts = np.bincount(pack.tokens)
    training_counts = np.bincount(
        pack.tokens[pack.in_training()], minlength=len(total_counts)
    )
    return assign_buckets(pack.words["word"], buckets), pack.words | {
        "count": training_counts,
        "seen": total_counts,
    }


def _vocabulary(requests: Fields, bucket: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Return a bucket's sorted words, their ids and counts, and each request's word index."""
    words, word_indices = np.unique(requests["word"], return_inverse=True)
    counts = np.bincount(word_indices, requests["count"]).astype(np.int64)
    ranks = np.empty_like(counts)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return (
        words,
        np.where(counts > 0, ranks * buckets + bucket + 1, 0),
        counts,
        word_indices,
    )


def _apply_word_ids(
    texts: Packs, responses: DataFrame, exchange: ExchangeSchema
) -> Packs:
    def encode_pack(rows: pa.Table, pack_responses: pa.Table) -> tuple:
        pack = _tokenise(rows)
        return (
            pack.rows,
            pack.tokens.astype(np.uint32),
            pack.bounds,
            exchange.answers(pack_responses),
        )

    return texts.rewrite(responses, encode_pack, reader=TokenisedPack._make)
