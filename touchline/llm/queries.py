"""Queries that apply the corpus operators to whole tables, given a session and a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    asinh,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from touchline.llm import bpe
from touchline.llm.extraction import extract_main_text, fit_block_classifier
from touchline.llm.language import fit_language_model, identify_language
from touchline.llm.mixing import mix_sources
from touchline.llm.near_duplicates import near_duplicate_groups
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.quality import assess_quality
from touchline.llm.repeats import cut_repeats
from touchline.llm.scoring import score_documents
from touchline.llm.sharding import assign_shards
from touchline.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(folder, "documents"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.read(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, by source, language and length."""
    dimensions = ["source", "lang", asinh("n_chars")]
    sharded = assign_shards(documents(spark, folder), dimensions, shards=16)
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(documents(spark, folder), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized mix with more even source shares, one row per document occurrence."""
    mixed = mix_sources(documents(spark, folder))
    return mixed.select("doc_id", "source", "n_tokens", "epoch", "progress")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main text signals and whether it passes the quality filter."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = assess_quality(documents(spark, folder))
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "p_good")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each raw web page, removing boilerplate."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_neighbours(embeddings, is_query=col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth are `held_out` from training for evaluation."""
    docs = documents(spark, folder).withColumn("held_out", _assign_fold(5) == 0)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents transitively at 75% similarity of five-word shingles."""
    return near_duplicate_groups(documents(spark, folder))


def _total_span_length(spans_col: str) -> Column:
    lengths = transform(spans_col, lambda span: span["end"] - span["start"])
    return aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _removal_summary_columns() -> list[Column]:
    return [
        col("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return removal counts and the remaining `text`.

    The digest covers the exact remaining bytes. In `text`, U+FFFD replaces any character split by
    a removal. `n_passage_words` counts the input words in repeated passages of over 50 words,
    whether or not they were removed.
    """
    return cut_repeats(
        documents(spark, folder).select("doc_id", "text"), min_words=51
    ).select(
        "doc_id",
        *_removal_summary_columns(),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        _total_span_length("word_spans").alias("n_passage_words"),
    )


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the byte counts and digests of `texts_without_repeats`, for comparing runs."""
    deduplicated = cut_repeats(documents(spark, folder).select("doc_id", "text"))
    return deduplicated.select("doc_id", *_removal_summary_columns())


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by trigram log probability. A seventh are `held_out` from training."""
    scored = score_documents(documents(spark, folder), trains=_assign_fold(7) != 2)
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~col("trains")).alias("held_out"), *metric_cols)
