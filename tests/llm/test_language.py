import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import (
    documents,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from touchline.llm import gru
from touchline.llm.language import (
    TrainingSettings,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from touchline.llm.queries import document_languages

# Three synthetic languages. The first two differ only in letter order.
UP = "abc" * 40
DOWN = "cba" * 40
OTHER = generate_random_text(random.Random(1), 20, "xyzé")


@pytest.fixture(scope="module")
def model(spark):
    texts = [UP, DOWN, OTHER, UP, "123", None]
    langs = ["up", "down", "xy", None, "digits", "none"]
    return fit_language_model(
        documents(spark, texts, langs=langs), TrainingSettings(steps=80)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 4, 2, rng))
    )
    windows = rng.integers(97, 101, (6, 5))
    labels = rng.integers(3, size=5)
    valid_mask = rng.random((6, 5)) < 0.8

    def compute_loss() -> float:
        return -np.log(gru.predict_positions(network, windows)[:, labels, range(5)])[
            valid_mask
        ].mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, windows, labels, valid_mask)
    ):
        assert gradients.any()
        for index in zip(*gradients.nonzero()):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    input_rows = stored(f"{data_root}/sf0.01", "documents")
    held_out_ids = [
        row["doc_id"]
        for row in input_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    masked_lang = when(col("doc_id").isin(held_out_ids), "secret").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = sorted(document_languages(spark, str(tmp_path)).collect())
    assert [row.doc_id for row in predictions if row.held_out] == held_out_ids
    assert all(0 <= row.score <= 1 and row.lang_pred != "secret" for row in predictions)
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == input_rows[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.97
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [UP, DOWN, UP * 1000 + DOWN * 3000, None, "", "12 + 3\n"]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, texts)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "up",
        "down",
        "down",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [1, 1, 0.75, 0, 0, 0], abs=0.03
    )


def test_drops_low_confidence_documents_and_fills_null_labels(spark, model):
    texts = [UP, UP, DOWN, UP + DOWN + OTHER, "42"]
    langs = ["mine", "mine", None, "up", "up"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 3, 4], langs=langs)
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    expected = [(1, "mine", "score"), (1, "mine", "score"), (None, "down", "score")]
    assert_rows_equal(filtered_df.select("doc_id", "lang", "score"), expected)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_language(documents(spark, [UP]), empty_model).first()[-2:] == (
        "und",
        0.0,
    )
    assert rows(identify_language(documents(spark, []), model)) == []
