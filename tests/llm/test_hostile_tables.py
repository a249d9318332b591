"""Run every corpus query on a synthetic table of edge-case rows and conflicting column names."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_random_text
from touchline.llm import queries

PER_DOCUMENT_QUERIES = [
    queries.document_shards,
    queries.token_digests,
    queries.duplicate_groups,
    queries.repeat_digests,
    queries.texts_without_repeats,
    queries.document_scores,
    queries.quality_verdicts,
    queries.document_languages,
]

# Output and intermediate column names. Some differ in case, since Spark is case-insensitive.
EXTRA_COLUMNS = (
    CONFLICTING_COLUMNS
    + """Held_Out N_Tokens Token_Ids Lang_Pred component_id decoded document
    n_bytes position progress serial slot trains turn was_null column_0""".split()
)


@pytest.fixture(scope="module")
def table() -> pa.Table:
    rng = random.Random(1)
    long_texts = [
        "x" * 300_000,
        " " * 100_000,
        "\n".join(["same line"] * 20_000),
        "東京" * 20_000,
    ]
    texts = [
        *(generate_random_text(rng, 80) for _ in range(30)),
        *EDGE_CASE_TEXTS,
        *long_texts,
    ]
    n_docs = len(texts)
    columns = {
        "doc_id": [None, None, -(1 << 63), (1 << 63) - 1, 7, 7, *range(10, n_docs + 4)],
        "text": texts,
        "lang": rng.choices(["en", None], k=n_docs),
        "source": rng.choices(["web", "web", "", None], k=n_docs),
        "n_chars": rng.choices([None, -1, 0, (1 << 63) - 1], k=n_docs),
    }
    base_table = pa.table(columns | {name: [name] * n_docs for name in EXTRA_COLUMNS})
    return pa.concat_tables([base_table, base_table[:8]])


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("hostile")
    pq.write_table(table, output_dir / "documents.parquet", row_group_size=8)
    return str(output_dir)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_input_row(spark, table, folder, query):
    id_counts = Counter(row.doc_id for row in query(spark, folder).collect())
    assert id_counts == Counter(table["doc_id"].to_pylist())


@pytest.mark.parametrize("query", [queries.mixed_documents, corpus_pipeline.run])
def test_output_ids_are_subset_of_input_ids(spark, table, folder, query):
    output_ids = {row.doc_id for row in query(spark, folder).collect()}
    assert len(output_ids) > 10 and output_ids <= set(table["doc_id"].to_pylist())
