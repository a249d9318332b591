import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, rows, settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from touchline.llm.elias_fano import EliasFano, Level
from touchline.llm.messages import (
    VARINT,
    ExchangeSchema,
    RecordLayout,
    decode_varints,
    encode_varints,
)
from touchline.llm.packs import Packs
from touchline.llm.queries import document_scores
from touchline.llm.saved_buckets import SavedBuckets
from touchline.llm.scoring import (
    ScoringSettings,
    save_model,
    score_with_saved_model,
    score_documents,
)
from touchline.llm.trigram_model import PROBABILITY_CODEBOOK, quantise

NUMBERS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**62), min_size=1, max_size=200
)


def as_stored(probability: float) -> float:
    return float(PROBABILITY_CODEBOOK[quantise(np.array(probability))])


@trials(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_successor_lookup(numbers, extra_targets):
    values = np.sort(numbers)
    targets = np.array(numbers + extra_targets)
    sequence = EliasFano.of(values)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    indices, is_exact_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


@trials(deadline=None)
@given(NUMBERS)
def test_varint_round_trip(numbers):
    assert decode_varints(encode_varints(np.array(numbers))[0]).tolist() == numbers


@pytest.mark.parametrize("in_file", [True, False])
def test_memory_mapped_level_is_compact_and_finds_words_by_context(tmp_path, in_file):
    is_present = np.random.default_rng(1).random((300, 200)) < 0.1
    is_present[::7] = is_present[:, 0] = False
    contexts, words = is_present.nonzero()
    level = Level.of(contexts, words, [words], above=300).mapped(
        str(tmp_path) if in_file else None
    )
    nodes = level.find(*np.indices(is_present.shape).reshape(2, -1))
    assert np.array_equal(nodes >= 0, is_present.ravel())
    assert np.array_equal(level.codes[0][nodes[nodes >= 0]], words)
    assert sum(part.nbytes for part in level.words) < len(words)
    assert not list(tmp_path.iterdir())


def test_sample_corpus_scores_match_brute_force_and_beat_baseline(spark, data_root):
    texts = [row["text"] for row in stored(f"{data_root}/sf0.01", "documents")]
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))]
    )
    expected = np.array(brute_force.trigram_scores(texts, ~is_held_out))
    actual = np.array(sorted(rows(document_scores(spark, f"{data_root}/sf0.01"))))
    assert np.array_equal(actual[:, 1], is_held_out)
    assert np.allclose(actual[:, 2:6], expected[:, :4], rtol=1e-12)
    assert np.all(np.abs(actual[:, 6] - expected[:, 4]) < 0.025 * actual[:, 2])
    baseline_score, model_score = actual[is_held_out, 5:].sum(axis=0)
    assert model_score > 0.9 * baseline_score


def test_scores_are_unaffected_by_sharding_and_skewed_bigrams(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"Of the {generate_random_text(rng, 2, 'abc')}" for _ in range(12))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x" * 20_000,
        "x" * 19_999 + "y",
        generate_random_text(rng, 4000),
        texts[1],
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    with settings(spark, LARGE_DATA_CONF):
        scores_df = score_documents(
            docs_df, col("doc_id") % 3 > 0, ScoringSettings(pack_bytes=4000)
        )
    train_mask = [doc_id % 3 > 0 for doc_id in range(len(texts))]
    expected = enumerate(
        zip(train_mask, brute_force.trigram_scores(texts, train_mask, as_stored))
    )
    assert_rows_equal(
        scores_df,
        [(doc_id, is_train, *scores) for doc_id, (is_train, scores) in expected],
    )


def test_scoring_handles_empty_training_set_and_empty_corpus(spark):
    docs_df = documents(spark, ["a b", "a b", None], ids=[1, 1, None])
    expected = [(1, False, 3, 0, 0, 0.0, 0.0)] * 2 + [(None, False, 1, 0, 0, 0.0, 0.0)]
    assert_rows_equal(score_documents(docs_df, col("doc_id") > 1), expected)
    assert rows(score_documents(documents(spark, []), lit(True))) == []


def assert_scored_as_held_out(scores_df, train_texts: list, texts: list) -> None:
    train_mask = [True] * len(train_texts) + [False] * len(texts)
    expected = brute_force.trigram_scores(train_texts + texts, train_mask, as_stored)[
        len(train_texts) :
    ]
    assert_rows_equal(
        scores_df, [(doc_id, *scores) for doc_id, scores in enumerate(expected)]
    )


def test_saved_model_scores_new_corpus(spark, tmp_path):
    rng = random.Random(2)
    model_dir = str(tmp_path / "model")
    # "of the" is a hot key with a single successor, so most shards never see it during training.
    train_texts = [
        " ".join(f"of the day {generate_random_text(rng, 2, 'ab')}" for _ in range(12))
        for _ in range(60)
    ]
    save_model(
        documents(spark, train_texts), model_dir, ScoringSettings(pack_bytes=4000)
    )

    texts = [
        " ".join(f"Of the {generate_random_text(rng, 2, 'abc')}" for _ in range(12))
        for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 4000, "ab"),
        train_texts[0],
        train_texts[0],
    ]
    with settings(spark, LARGE_DATA_CONF):
        scores_df = score_with_saved_model(
            with_conflicting_columns(documents(spark, texts)), model_dir, 1000
        )
    assert_scored_as_held_out(scores_df, train_texts, texts)
    assert rows(score_with_saved_model(documents(spark, []), model_dir)) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(documents(spark, ["other"]), model_dir)


@pytest.mark.parametrize("learnt", [[], ["a " * 3000]], ids=["no text", "one word"])
def test_saved_model_handles_empty_shards(spark, tmp_path, learnt):
    texts = ["a a a b", generate_random_text(random.Random(3), 30), None]
    model_dir = str(tmp_path / "model")
    save_model(documents(spark, learnt), model_dir, ScoringSettings(pack_bytes=500))
    assert_scored_as_held_out(
        score_with_saved_model(documents(spark, texts), model_dir), learnt, texts
    )


def test_hot_bucket_lookups_are_split_across_tasks(spark, tmp_path):
    exchange = ExchangeSchema(
        RecordLayout({"n": VARINT}), RecordLayout({"n": VARINT, "task": VARINT})
    )
    packs = Packs.of(documents(spark, ["text"] * 400), pack_bytes=20)
    saved_buckets = SavedBuckets(str(tmp_path / "buckets"), task_questions=40)

    def build_requests(pack):
        return np.zeros(len(pack), np.int64), {"n": np.ones(len(pack), np.int64)}

    def handle_requests(arrays, requests):
        return {
            "n": requests["n"] * arrays[0],
            "task": requests["n"] * TaskContext.get().partitionId(),
        }

    saved_buckets.write(
        packs,
        exchange.question,
        build_requests,
        lambda _, requests: [requests["n"].sum(keepdims=True)],
    )
    with settings(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        responses = exchange.answers(
            saved_buckets.consult(
                packs, exchange, build_requests, handle_requests
            ).toArrow()
        )
    assert responses["n"].tolist() == [400] * 400
    assert np.bincount(responses["task"]).max() < 200
