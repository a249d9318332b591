import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, rows, settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from touchline.llm.mixing import MixSettings, choose_exponent, mix_sources
from touchline.llm.queries import mixed_documents

TOKEN_COUNTS = np.array([9000.0, 900.0, 100.0])


def compute_source_weights(mix_settings: MixSettings) -> np.ndarray:
    raw_weights = TOKEN_COUNTS ** choose_exponent(
        TOKEN_COUNTS, np.ones(3), mix_settings
    )
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = compute_source_weights(MixSettings(entropy=0.8, max_epochs=100))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(3))
    assert compute_source_weights(MixSettings(entropy=0.8, max_epochs=3))[
        -1
    ] == pytest.approx(0.03)
    assert compute_source_weights(MixSettings(entropy=0.1)) == pytest.approx(
        [0.9, 0.09, 0.01]
    )
    assert compute_source_weights(
        MixSettings(entropy=1, max_epochs=100)
    ) == pytest.approx([1 / 3] * 3)


def test_sources_meet_quotas_and_are_evenly_interleaved(spark):
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 10
    random.Random(1).shuffle(sources)
    docs = documents(spark, ["w " * 9] * 1000, sources=sources)
    mix_settings = MixSettings(entropy=0.8, max_epochs=4.5, block_tokens=20)
    mixed_rows = mix_sources(docs, mix_settings).orderBy("progress", "doc_id").collect()

    source_counts = Counter(row.source for row in mixed_rows)
    quotas = 1000 * compute_source_weights(mix_settings)
    assert [source_counts[name] for name in ("web", "books", None)] == pytest.approx(
        quotas, abs=0.55
    )
    repeat_counts = Counter(row.doc_id for row in mixed_rows if row.source is None)
    assert len(repeat_counts) == 10 and set(repeat_counts.values()) == {4, 5}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)

    first_half_counts = Counter(
        row.source for row in mixed_rows if 0 < row.progress < 0.5
    )
    assert all(
        0.4 < first_half_counts[name] / source_counts[name] < 0.6
        for name in source_counts
    )
    first_epoch, second_epoch = (
        [r.doc_id for r in mixed_rows if (r.source, r.epoch) == ("books", n)]
        for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    with settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(mix_sources(docs.repartition(7), mix_settings), mixed_rows)


def test_single_source_emits_each_edge_case_row_once(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 1, *range(2, 9)])
    )
    mixed_df = mix_sources(docs)
    assert_rows_equal(
        mixed_df.drop("n_tokens", "epoch", "progress"), rows(docs.drop("epoch"))
    )
    assert_rows_equal(
        mixed_df.select("n_tokens"), zip([1, 1, 1, 2, 2, 5, 3, 4, 1, 100_001])
    )


def test_mixed_token_count_approximates_sample_corpus_size(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()
    total_tokens = sum(row.n_tokens for row in mixed_documents(spark, sf_dir).collect())
    assert total_tokens == pytest.approx(
        sum(len(row.text.split()) + 1 for row in texts), rel=0.02
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert rows(mix_sources(documents(spark, []))) == []
    with pytest.raises(ValueError):
        MixSettings(budget=5, max_epochs=4)
