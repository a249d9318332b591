import random
import zlib
from collections import defaultdict

import pytest

from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    stored,
    with_conflicting_columns,
)
from touchline.llm.queries import document_shards
from touchline.llm.sharding import assign_shards, write_shards


def assert_shard_invariants(assignments, num_shards):
    """Assert slots are contiguous and shard sizes deviate from the mean by at most the largest document size."""
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    assert rows_by_shard.keys() <= set(range(num_shards))
    mean_shard_size = sum(row.size for row in assignments) / num_shards
    max_doc_size = max(row.size for row in assignments)
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert (
            abs(sum(row.size for row in rows_by_shard[shard]) - mean_shard_size)
            <= max_doc_size
        )


def test_sample_corpus_is_split_into_sixteen_balanced_shards(spark, sample_tables):
    assignments = sorted(document_shards(spark, sample_tables).collect())
    assert_shard_invariants(assignments, 16)
    encoded_docs = [
        (row["doc_id"], row["text"].encode())
        for row in stored(sample_tables, "documents")
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded_docs
    ]
    assert [row[:4] for row in assignments] == expected


def test_splits_hot_key_and_derives_shard_count_from_target_bytes(spark):
    texts = ["same" * 5] * 200 + EDGE_CASE_TEXTS + ["x" * n for n in range(40)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[7] * 200 + [None, *range(48)])
    )
    with settings(spark, LARGE_DATA_CONF):
        assignments = assign_shards(docs_df, target_bytes=1100).collect()
    assert len(assignments) == len(texts)
    assert sum(row.text_crc32 is None and row.size == 1 for row in assignments) == 2
    assert_shard_invariants(assignments, 5)


def test_splits_along_widest_dimension(spark):
    source_lang_pairs = [
        (source, lang) for source in ("web", "books") for lang in ("de", "en")
    ] * 25
    random.Random(1).shuffle(source_lang_pairs)
    sources, langs = zip(*source_lang_pairs)
    docs_df = documents(spark, ["text"] * 100, langs=langs, sources=sources)
    assignments_df = assign_shards(
        docs_df, ["n_chars", "source", "lang"], shards=4
    ).join(docs_df, "doc_id")
    assert assignments_df.select("shard", "source", "lang").distinct().count() == 4


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, ["b", "b", None, "long" * 50_000], ids=[1, 1, 2, 3])
    write_shards(docs_df, assign_shards(docs_df, shards=1), str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(written_df.select("shard", "slot")) == [(0, slot) for slot in range(4)]
    assert_rows_equal(
        written_df.select("doc_id", "text"), rows(docs_df.select("doc_id", "text"))
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert rows(assign_shards(documents(spark, []), shards=2)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), shards=0)
