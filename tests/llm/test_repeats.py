import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, rows, settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from touchline.llm.arrays import lengths_to_bounds
from touchline.llm.queries import repeat_digests, texts_without_repeats
from touchline.llm.repeats import RepeatSettings, cut_repeats, drop_repeated_passages
from touchline.llm.run_index import RunLengthIndex


def build_index(texts: list[bytes]) -> RunLengthIndex:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return RunLengthIndex(data, lengths_to_bounds(list(map(len, texts))))


def test_index_runs_match_burrows_wheeler_transform():
    index = build_index([b"banana"])
    assert np.repeat(index.symbols, index.lengths).tolist() == [*b"annb", -1, *b"aa"]
    assert (index.firsts.tolist(), index.lasts.tolist()) == (
        [6, 5, 1, 0, 4],
        [6, 3, 1, 0, 2],
    )
    passage = generate_random_text(random.Random(1), 200).encode()
    assert len(build_index([passage * 50]).lengths) < len(passage) + 5


@trials(deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=5
    )
)
def test_matching_statistics_match_pairwise_suffix_comparison(texts):
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for other in [b"", *suffixes[:i], *suffixes[i + 1 :]]
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert np.maximum(*build_index(texts).matching_statistics()).tolist() == expected


def test_sample_corpus_digests_match_brute_force(spark, sample_tables):
    texts = [row["text"] for row in stored(sample_tables, "documents")]
    reference = brute_force.remove_repeats(texts, 400)
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (text, (spans, remaining)) in enumerate(zip(texts, reference))
    ]
    assert_rows_equal(repeat_digests(spark, sample_tables), expected)


def test_returns_deduplicated_text_with_digest(spark, tmp_path):
    # The two accented letters share their first UTF-8 byte, so the removed span ends mid-character.
    passage = generate_random_text(random.Random(1), 200)
    texts = [f"1{passage}é", f"2{passage}è", "left alone", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    remaining_bytes = [b"1\xa9", b"2\xa8", b"left alone", b""]
    expected = [
        (sha256(data).hexdigest(), data.decode(errors="replace"))
        for data in remaining_bytes
    ]
    actual_df = texts_without_repeats(spark, str(tmp_path)).orderBy("doc_id")
    assert_rows_equal(actual_df.select("kept_sha256", "text"), expected, ordered=True)


def test_counts_passages_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{size}-{i}" for i in range(size)) for size in (51, 50)
    )
    rewrapped = at_threshold.replace(" ", "\r\n")
    texts = [
        f"one {at_threshold} two",
        f"three {rewrapped}",
        f"four {below_threshold}",
        f"{below_threshold} five",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = texts_without_repeats(spark, str(tmp_path)).orderBy("doc_id")
    expected = [
        (word_count, 0, text or "")
        for word_count, text in zip([51, 51, 0, 0, 0], texts)
    ]
    assert_rows_equal(
        actual_df.select("n_passage_words", "n_removed", "text"), expected, ordered=True
    )


@pytest.mark.parametrize("min_words", [2, 51])
def test_word_spans_match_brute_force_without_affecting_removal(spark, min_words):
    rng = random.Random(min_words)
    texts = [*EDGE_CASE_TEXTS, "z " * min_words, "y " * (min_words + 1), "a b " * 3000]
    # With this many distinct neighbouring words, some fingerprints share a prefix or suffix.
    for length in (min_words - 1, min_words):
        passage = generate_random_text(rng, length)
        texts += [
            f"{generate_random_text(rng, 1)} {passage} {generate_random_text(rng, 1)}"
            for _ in range(100)
        ]
    long_text = generate_random_text(rng, 3000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 30),
        apply_random_edits(rng, long_text, 30).upper(),
    ]
    rng.shuffle(texts)

    small_shard_settings = RepeatSettings(shard_bytes=4000, pack_bytes=50_000)
    docs_df = with_conflicting_columns(documents(spark, texts))
    with settings(spark, LARGE_DATA_CONF):
        result_rows = sorted(
            cut_repeats(docs_df, small_shard_settings, min_words=min_words).collect()
        )
    word_spans = [list(map(tuple, row.word_spans)) for row in result_rows]
    assert word_spans == brute_force.find_repeated_word_ranges(texts, min_words)
    removal_results = [(list(map(tuple, row.spans)), row.kept) for row in result_rows]
    assert removal_results == brute_force.remove_repeats(texts, 400)


@pytest.mark.parametrize("window", [16, 100, 400])
def test_finds_all_repeats_across_small_shards(spark, window):
    rng = random.Random(window)

    def generate_filler(length: int, alphabet: str = "abcdefghijklmnop") -> str:
        return "".join(rng.choices(alphabet, k=length))

    texts = [
        *EDGE_CASE_TEXTS,
        "z" * window,
        "y" * (window + 1),
        "ab" * 10_000,
        "é" * window,
    ]
    for length in (window - 1, window):
        passage = generate_filler(length)
        texts += [
            f"1{passage}2",
            f"3{passage}4",
            passage[: length // 2],
            passage[length // 2 :],
        ]
    # Boilerplate shorter than the window, surrounded by context shared with a few other texts.
    boilerplate = generate_filler(window - 9)
    texts += [
        generate_filler(12, "01") + boilerplate + generate_filler(12, "01")
        for _ in range(150)
    ]
    long_text = generate_random_text(rng, 8000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 60),
        *[generate_filler(2 * window)] * 30,
    ]
    rng.shuffle(texts)

    small_shard_settings = RepeatSettings(window, shard_bytes=4000, pack_bytes=50_000)
    with settings(spark, LARGE_DATA_CONF):
        result_rows = cut_repeats(
            with_conflicting_columns(documents(spark, texts)), small_shard_settings
        ).collect()
    removal_results = [
        (list(map(tuple, row.spans)), row.kept) for row in sorted(result_rows)
    ]
    assert removal_results == brute_force.remove_repeats(texts, window)


def test_preserves_valid_utf8_and_drops_emptied_documents(spark):
    # The characters after the passage share their first UTF-8 byte; those before it share their last.
    passage = generate_random_text(random.Random(1), 10)
    texts = [
        f"one é{passage}é two",
        f"three ©{passage}è four",
        passage,
        passage,
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 2, 2, None, 4])
    )
    cleaned_df = drop_repeated_passages(docs_df, RepeatSettings(min_bytes=30))
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (0, "one  two", 8),
        (1, "three  four", 11),
        (None, None, None),
        (4, "", 0),
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_has_no_spans(spark, texts):
    actual_df = cut_repeats(documents(spark, texts)).select("n_bytes", "spans", "kept")
    assert rows(actual_df) == [(0, [], b"")] * len(texts)


@pytest.mark.parametrize("texts", [[], [None, "", " " * 500]])
def test_blank_input_has_no_word_spans(spark, texts):
    actual_df = cut_repeats(documents(spark, texts), min_words=51).select("word_spans")
    assert rows(actual_df) == [([],)] * len(texts)
