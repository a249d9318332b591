"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from touchline.operators.frames import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "a b c d",
    "a\x00 b",
    "é 東京 \U0001f600\u00a0x",
    None,
]

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key size shard pack score label kept spans votes words epoch offset a.b".split()


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Build a documents DataFrame coalesced to three partitions. Ids start at 0 by default."""
    n_docs = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = (
        ids or range(n_docs),
        texts,
        langs or ["en"] * n_docs,
        sources or ["web"] * n_docs,
    )
    return create_local_df(spark, zip(*columns, lengths), SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts, sorted by its first column (the id)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
