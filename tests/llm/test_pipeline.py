import random
from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
)
from touchline.llm import bpe
from touchline.llm.queries import load_default_vocabulary
from touchline.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = [generate_random_text(rng, 100) for _ in range(40)]
    passage = generate_random_text(rng, 51)
    dirty_texts = [
        clean_texts[0],
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        None,
        "",
        "404",
    ]
    texts_with_passage = [
        f"{generate_random_text(rng, 60)}{n}{passage}{n}{generate_random_text(rng, 39)}"
        for n in range(2)
    ]
    texts = clean_texts + dirty_texts + texts_with_passage
    ids = [*range(40), 0, *range(41, 48)]
    sources = [None] * 6 + ["web"] * 34 + [None] + ["web"] * 7
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids, [None] + ["en"] * 47, sources)
    )

    stage_outputs, input_df = {}, docs_df
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, "unused"))

    def count_texts(stage_name: str) -> Counter:
        return Counter(row.text for row in stage_outputs[stage_name].collect())

    assert count_texts("language_id") == Counter(
        clean_texts + dirty_texts[:3] + texts_with_passage
    )
    assert count_texts("near_duplicates") == Counter(clean_texts + texts_with_passage)
    assert count_texts("repeated_passages") == Counter(
        clean_texts + [t.replace(passage, "") for t in texts_with_passage]
    )
    mixed_counts = count_texts("source_mix")
    assert (
        all(mixed_counts[text] >= 2 for text in clean_texts[:6])
        and len(mixed_counts) < 36
    )
    decoded_rows = bpe.decode(
        stage_outputs["byte_bpe"], load_default_vocabulary()
    ).collect()
    assert Counter(row.decoded.decode() for row in decoded_rows) == mixed_counts


def test_pipeline_removes_long_repeats_from_sample_corpus(spark, sample_tables):
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, sample_tables), load_default_vocabulary()
    )
    texts = list(
        {row.doc_id: row.decoded.decode() for row in decoded_df.collect()}.values()
    )
    assert len(texts) > 150
    assert not any(spans for spans, _ in brute_force.remove_repeats(texts, 400))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["token_ids", "n_tokens"] and result_df.isEmpty()
