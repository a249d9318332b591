import random
from collections import Counter

import pytest

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from touchline.llm.quality import assess_quality, fit_label_model, compute_text_signals
from touchline.llm.queries import quality_verdicts

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_sample_corpus_counts_are_exact_and_verdicts_match_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    actual = sorted(quality_verdicts(spark, data_dir).collect())
    texts = [row["text"] for row in stored(data_dir, "documents")]
    assert [row[1:6] for row in actual] == list(map(brute_force.quality_counts, texts))
    labelled_rows = [
        (actual[label["doc_id"]], label["quality"])
        for label in stored(data_dir, "labels")
    ]
    label_matches = [
        row.kept == quality for row, quality in labelled_rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)


def test_edge_case_texts_and_base_rule_thresholds(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(99)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "A b c a b c",
        "x\n \n \nx\nx\r\n<#>",
        "ab c d a bc d",
    ]
    texts += [" ".join(rng.choices("abc", k=12)) for _ in range(30)] + [
        generate_random_text(rng, 50_000, "ab")
    ]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:25] + unique_words[:75],
        unique_words[:25] + unique_words[:74],
    ]
    texts += map(" ".join, boundary_cases)
    quality_df = assess_quality(
        with_conflicting_columns(documents(spark, texts))
    ).orderBy("doc_id")
    assert rows(quality_df.select(COUNT_COLUMNS)) == list(
        map(brute_force.quality_counts, texts)
    )
    assert [row.base_failed for row in quality_df.tail(4)] == [True, False, False, True]
    assert quality_df.filter("base_failed AND kept OR p_good IS NULL").isEmpty()


def test_single_negative_vote_does_not_reject_document(spark):
    rng = random.Random(2)
    texts = [generate_random_text(rng, 120) + "." for _ in range(60)] + [
        generate_random_text(rng, 120)
    ] * 3
    # Synthetic text, deliberately corrupted.
    texts += [
        generate_random_text(rng, 120).upper().replace(" ", "$$!! ") for _ in range(10)
    ]
    quality_rows = assess_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert quality_rows[60].votes.count(-1) == 1
    assert [row.kept for row in quality_rows] == [True] * 63 + [False] * 10


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(3)
    true_accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.8), (0.55, 0.55), (0.85, 0.85)]

    def sample_votes():
        is_good = rng.random() < 0.7
        correct_flags = [
            rng.random() < accuracy[not is_good] for accuracy in true_accuracies
        ]
        return tuple(
            (rng.random() < 0.8) * (1 if is_good == is_correct else -1)
            for is_correct in correct_flags
        )

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(true_accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == [
        pytest.approx(accuracy, abs=0.02) for accuracy in true_accuracies
    ]


def test_signals_use_no_python_udfs_and_empty_input_returns_no_rows(
    spark, sample_tables, capsys
):
    compute_text_signals(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    ).explain()
    assert "Python" not in capsys.readouterr().out
    assert rows(assess_quality(documents(spark, []))) == []
