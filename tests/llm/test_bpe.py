import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    stored,
    with_conflicting_columns,
)
from touchline.llm import bpe
from touchline.llm.queries import load_default_vocabulary, token_digests


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def by_merging(vocabulary):
    return build_reference_encoder(vocabulary).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.PrefixEncoder(vocabulary)


def test_sample_corpus_token_ids_match_tiktoken(spark, sample_tables, by_merging):
    expected = []
    for row in stored(sample_tables, "documents"):
        ids = by_merging(row["text"])
        digests = [
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(token_digests(spark, sample_tables), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    vocabulary = bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken")
    rng = random.Random(1)
    alphabet = [
        *map(chr, range(0x250)),
        *"東京\u2028\u3000\u200b\ufeff",
        "'s",
        "'LL",
        *"  \n" * 40,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 5001,
        "=" * 777,
        " " * 99,
        "long text " * 250_000,
    ]
    texts += ["".join(rng.choices(alphabet, k=300)) for _ in range(100)]
    docs = with_conflicting_columns(documents(spark, texts))
    result = (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    )
    encode = build_reference_encoder(vocabulary).encode_ordinary
    assert [row.token_ids for row in result] == [
        pack_token_ids(encode(text or "")) for text in texts
    ]
    assert [row.decoded for row in result] == [(text or "").encode() for text in texts]


@settings(deadline=None)
@given(st.text("aeinst", max_size=40))
def test_incremental_encoding_matches_tiktoken_for_every_prefix(
    encoder, by_merging, word
):
    encoder.truncate(0)
    for end in range(1, len(word) + 1):
        encoder.append(word[end - 1].encode())
        assert encoder.ids() == by_merging(word[:end])


def test_replace_reencodes_only_nearby_bytes(encoder, by_merging, monkeypatch):
    rng = random.Random(2)
    word = "".join(rng.choices("aeinst", k=5000))
    encoder.truncate(0)
    encoder.append(word.encode())
    append_sizes, original_append = [], encoder.append
    monkeypatch.setattr(
        encoder,
        "append",
        lambda data: (append_sizes.append(len(data)), original_append(data)),
    )
    for start in [0, 17, 2500, 4990]:
        word = word[:start] + "nation" + word[start + 3 :]
        encoder.replace(start, start + 3, b"nation")
        assert (encoder.data, encoder.ids()) == (word.encode(), by_merging(word))
    assert sum(append_sizes) < 1000


def test_long_pieces_trigger_cache_eviction_sooner(vocabulary, by_merging):
    piece_encoder = bpe.PieceEncoder(vocabulary, capacity=20)
    for text, expected_cache_size in [("a b a b", 3), ("東京" * 200, 0), ("a b", 2)]:
        assert piece_encoder.encode([text]) == [pack_token_ids(by_merging(text))]
        assert len(piece_encoder.known) == expected_cache_size


def test_verify_detects_lossy_pattern(spark):
    lossy_vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)}, pattern=r"\w+"
    )
    with pytest.raises(Exception, match="do not decode"):
        bpe.encode(
            documents(spark, ["two words"]), lossy_vocabulary, verify=True
        ).collect()


def test_handles_empty_input_and_rejects_invalid_vocabularies(spark, vocabulary):
    assert rows(bpe.encode(documents(spark, []), vocabulary)) == []
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="No merge"):
        bpe.Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
