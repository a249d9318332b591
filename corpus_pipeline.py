"""Corpus pipeline: language ID, deduplication, repeated passage removal, mixing and tokenization.

Every stage takes (spark, docs, sf_dir). All stages except the last preserve the input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from touchline import build_session
from touchline.llm import bpe
from touchline.llm.language import fit_language_model, filter_by_language_score
from touchline.llm.mixing import mix_sources
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.packs import SMALL_BATCH_CONF
from touchline.llm.queries import load_default_vocabulary, documents
from touchline.llm.repeats import RepeatSettings, drop_repeated_passages
from touchline.sources.scratch import materialize

# About 50 words at 5 bytes each, including the space. Repeats this long are unlikely by chance.
PASSAGE_BYTES = 250


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are mostly in one language known to the model, and fill null `lang`.

    Null texts and texts without letters are dropped. If no document has a `lang` label to train
    on, all documents are dropped.
    """
    _configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and drop the documents this leaves blank."""
    return drop_repeated_passages(docs, RepeatSettings(min_bytes=PASSAGE_BYTES))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their ids."""
    nested_df = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    return mix_sources(nested_df).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with lossless `token_ids` and `n_tokens`. A null text yields no tokens."""
    _configure_arrow_batch_size(spark)
    return bpe.encode(docs, load_default_vocabulary(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", balance_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.target)
