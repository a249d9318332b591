"""Score document likelihood under a trigram model trained on the same or another corpus.

The model is about as large as its corpus, so it is never collected or broadcast.

1. Words are counted per bucket and assigned IDs, frequent words first. Packs then store the IDs.
2. Each pack sends its distinct trigrams and their training counts to the model's shards.
3. Each shard builds an Elias-Fano trie from those counts and returns three bytes per trigram.
4. Each pack combines the responses into per-token probabilities.

`score_documents` runs all steps in one job. `save_model` builds and persists the tries, and
`score_with_saved_model` queries them with the trigrams of any later corpus.
"""

import json
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from touchline.llm import numbering
from touchline.llm.messages import VARINT, ExchangeSchema, Fields, RecordLayout
from touchline.llm.numbering import BOUNDARY_ID, TokenisedPack
from touchline.llm.packs import PACK_BYTES, Packs
from touchline.llm.saved_buckets import SavedBuckets
from touchline.llm.trigram_model import (
    PROBABILITY_CODEBOOK,
    HotPairs,
    Smoothing,
    query_saved_shard,
    build_and_query_shard,
    build_shard,
)
from touchline.sources import files
from touchline.sources.scratch import scratch_scope, get_checkpoint_dir

_TRIGRAMS = ExchangeSchema(
    question=RecordLayout(
        dict.fromkeys(["first", "second", "third", "count", "first_count"], VARINT)
    ),
    answer=RecordLayout(dict.fromkeys(["bigram", "back_off", "trigram"], "u1")),
)
_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"

# Upper bound on the number of hot word pairs, which are sent to every task.
_MAX_HOT_PAIRS = 1 << 20


@dataclass(frozen=True)
class ScoringSettings:
    """Smoothing and pack size. `pack_bytes` also sizes the shards but does not affect scores."""

    smoothing: Smoothing = Smoothing()
    pack_bytes: int = PACK_BYTES


class _Summary(NamedTuple):
    """Model metadata sent to every task, including its partitioning and corpus totals."""

    buckets: int
    shards: int
    train_tokens: int
    vocabulary: int
    hot: HotPairs
    smoothing: Smoothing

    def to_json(self) -> str:
        return json.dumps(self._asdict(), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, payload: bytes) -> "_Summary":
        raw_summary = cls(**json.loads(payload))
        hot_pairs = HotPairs(*np.array(raw_summary.hot, np.int64))
        return raw_summary._replace(
            hot=hot_pairs, smoothing=Smoothing(*raw_summary.smoothing)
        )


def score_documents(
    docs_df: DataFrame, trains: Column, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Train on the rows where `trains` is true, then score all rows.

    Returns `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and
    two log10 probabilities: `base_score` (add-one smoothed unigrams) and `score` (trigram model).

    Tokens are ASCII-lowercased words plus one end-of-document token, the only token of a null or
    empty text. Without training data, both scores are 0. Duplicate rows are each counted and
    returned, other columns are ignored, and empty input yields empty output.
    """
    flagged_df = _with_training_flag(docs_df, trains)
    text_packs = Packs.of(flagged_df, settings.pack_bytes)
    packs, model = _count(text_packs, settings)
    text_packs.discard()
    mmap_dir = _get_mounted_shared_folder(docs_df)

    def handle_requests(_: int, requests: Fields) -> Fields:
        return build_and_query_shard(requests, model.hot, model.smoothing, mmap_dir)

    return _score_packs(
        flagged_df,
        packs,
        packs.consult(
            _TRIGRAMS, partial(_build_trigram_requests, model), handle_requests
        ),
        model,
    )


def save_model(
    docs_df: DataFrame, model_dir: str, settings: ScoringSettings = ScoringSettings()
) -> None:
    """Train on all rows as `score_documents` does and save the model to a new directory.

    The summary is written last, so a partially written model cannot be loaded.
    """
    vocabulary, tries = _open_model_buckets(model_dir, settings.pack_bytes)
    with scratch_scope(docs_df.sparkSession):
        text_packs = Packs.of(
            _with_training_flag(docs_df, lit(True)), settings.pack_bytes
        )
        packs, model = _count(text_packs, settings)

        def build_arrays(_: int, trigram_counts: Fields) -> list[np.ndarray]:
            return build_shard(trigram_counts, model.hot, model.smoothing)

        numbering.save_vocabulary(text_packs, model.buckets, vocabulary)
        tries.write(
            packs,
            _TRIGRAMS.question,
            partial(_build_trigram_requests, model),
            build_arrays,
        )
    files.write_text_atomically(
        docs_df.sparkSession, f"{model_dir}/summary.json", model.to_json()
    )


def score_with_saved_model(
    docs_df: DataFrame, model_dir: str, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Score all rows with a model written by `save_model`, without modifying the model.

    Results match those of `score_documents` for held-out rows, minus the `trains` column.
    """
    model = _Summary.from_json(
        files.read_bytes(docs_df.sparkSession, f"{model_dir}/summary.json")
    )
    vocabulary, tries = _open_model_buckets(model_dir, pack_bytes)
    flagged_df = _with_training_flag(docs_df, lit(False))
    text_packs = Packs.of(flagged_df, pack_bytes)
    packs = numbering.assign_ids_from_vocabulary(text_packs, model.buckets, vocabulary)
    text_packs.discard()
    mmap_dir = _get_mounted_shared_folder(docs_df)

    def handle_requests(arrays: list[np.ndarray], requests: Fields) -> Fields:
        return query_saved_shard(arrays, requests, model.hot, model.smoothing, mmap_dir)

    responses_df = tries.consult(
        packs, _TRIGRAMS, partial(_build_trigram_requests, model), handle_requests
    )
    return _score_packs(flagged_df, packs, responses_df, model).drop("trains")


def _with_training_flag(docs_df: DataFrame, trains: Column) -> DataFrame:
    return docs_df.select(
        "doc_id", coalesce(trains, lit(False)).alias("trains"), "text"
    )


def _open_model_buckets(model_dir: str, pack_bytes: int) -> list[SavedBuckets]:
    """Return the vocabulary and trie stores, sized for about one pack's requests per task."""
    return [
        SavedBuckets(f"{model_dir}/{name}", pack_bytes // 4 + 1)
        for name in ("words", "tries")
    ]


def _get_mounted_shared_folder(docs_df: DataFrame) -> str | None:
    """Return the checkpoint directory's OS path, if any. Object stores cannot be memory-mapped."""
    spark = docs_df.sparkSession
    uri = urlsplit(files.qualify_path(spark, get_checkpoint_dir(spark)))
    return uri.path if uri.scheme == "file" else None


def _count(text_packs: Packs, settings: ScoringSettings) -> tuple[Packs, _Summary]:
    """Encode the texts as word IDs and compute the model summary from the training rows."""
    num_shards = text_packs.size // settings.pack_bytes + 1
    num_buckets = num_shards // 2 + 1
    # A token takes at least one byte, so at most `_MAX_HOT_PAIRS` pairs can reach this threshold.
    hot_threshold = max(settings.pack_bytes // 32, text_packs.size // _MAX_HOT_PAIRS)
    packs = numbering.assign_word_ids(text_packs, num_buckets, hot_threshold)
    totals = numbering.count_training_tokens(packs)
    hot_pairs = numbering.find_hot_pairs(packs, hot_threshold)
    return packs, _Summary(
        num_buckets, num_shards, *totals, hot_pairs, settings.smoothing
    )


def _build_trigram_requests(
    model: _Summary, pack: TokenisedPack
) -> tuple[np.ndarray, Fields]:
    shard_ids, word_indices, trigram_indices = pack.trigrams(model.hot, model.shards)
    first, second, third = (pack.words["id"][indices] for indices in word_indices)
    counts = np.bincount(trigram_indices[pack.in_training()], minlength=len(shard_ids))
    fields = {"first": first, "second": second, "third": third, "count": counts}
    return shard_ids, fields | {"first_count": pack.words["count"][word_indices[0]]}


def _score_packs(
    flagged_df: DataFrame, packs: Packs, responses_df: DataFrame, model: _Summary
) -> DataFrame:
    def score_pack(_: int, pack: TokenisedPack, response_table: pa.Table) -> pa.Table:
        trigram_indices = pack.trigrams(model.hot, model.shards)[2]
        codes = _TRIGRAMS.answers(response_table)
        return _compute_pack_scores(
            pack,
            {
                name: PROBABILITY_CODEBOOK[codes[name][trigram_indices]]
                for name in codes
            },
            model,
        )

    schema = StructType([*flagged_df.drop("text").schema, *StructType.fromDDL(_SCORES)])
    scored_df = packs.join(responses_df, score_pack, schema)
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return scored_df.select(
        "doc_id", "trains", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _compute_pack_scores(
    pack: TokenisedPack, ngram_terms: Fields, model: _Summary
) -> pa.Table:
    """Compute the scores of each document in a pack.

    The trigram centred on a token provides its bigram term and the next token's trigram term.
    """
    counts = pack.words["count"][pack.tokens]
    prev_tokens = np.roll(pack.tokens, 1)
    denominator = model.train_tokens + model.vocabulary + 1
    unigram_probs = (counts + 1) / denominator
    bigram_probs = (
        ngram_terms["bigram"]
        + model.smoothing.back_off(pack.words["count"])[prev_tokens] * unigram_probs
    )
    trigram_probs = (
        np.roll(ngram_terms["trigram"], 1)
        + np.roll(ngram_terms["back_off"], 1) * bigram_probs
    )
    token_probs = np.minimum(
        np.where(prev_tokens == BOUNDARY_ID, bigram_probs, trigram_probs), 1.0
    )

    starts = pack.bounds[:-1]
    lengths = np.diff(pack.bounds)
    columns = {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(counts + 1), starts)
        - lengths * log10(denominator),
        "score": np.add.reduceat(np.log10(token_probs), starts),
    }
    return pa.table(
        {name: pack.rows[name] for name in pack.rows.column_names} | columns
    )
