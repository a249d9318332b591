"""Language identification by averaging a GRU's per-byte predictions over each document."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from touchline.llm import gru
from touchline.llm.arrays import (
    lengths_to_bounds,
    expand_runs,
    flatten_bytes,
    batched_udf,
)
from touchline.sources.scratch import materialize

UNDETERMINED = "und"

# Window length in bytes and batch size in windows, for inference and for training.
_WINDOW, _LANES = 128, 1024
_TRAINING_WINDOW, _TRAINING_LANES = 48, 128
_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class TrainingSettings:
    """Network hyperparameters and limits on the training sample.

    At most `sample_documents` excerpts of `excerpt_chars` characters are collected to the driver,
    with at most `per_language` for any one language.
    """

    sample_documents: int = 20_000
    per_language: int = 1000
    excerpt_chars: int = 1024
    hidden: int = 12
    byte_width: int = 7
    steps: int = 200
    rate: float = 0.03
    seed: int = 0


class LanguageModel(NamedTuple):
    """The language labels and trained network. `network` is None if there was no training data."""

    languages: list[str]
    network: gru.Network | None


def fit_language_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on `text` and `lang`, skipping rows with a null language or no letters."""
    sample = _sample_excerpts(labelled_df, settings).toArrow().sort_by("lang")
    if not len(sample):
        return LanguageModel([], None)

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    data, bounds = flatten_bytes(sample["excerpt"])
    language_bounds = bounds[lengths_to_bounds(np.bincount(labels))]
    rng = np.random.default_rng(settings.seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batch_labels = rng.integers(len(languages), size=_TRAINING_LANES)
        starts = rng.integers(
            language_bounds[batch_labels], language_bounds[batch_labels + 1]
        )
        ends = bounds[np.searchsorted(bounds, starts, side="right")]
        windows, mask = _build_windows(data, starts, ends, _TRAINING_WINDOW)
        return windows, batch_labels, mask

    network = gru.Network.random(
        len(languages), settings.hidden, settings.byte_width, rng
    )
    gru.train(network, sample_batch, settings.steps, settings.rate)
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, the mean per-byte probability.

    The result is `und` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties go to the language that sorts first. Preserves all rows and other columns.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    predict = batched_udf(
        lambda: partial(_predict_languages, model), "lang_pred string, score double"
    )
    scored_df = docs.withColumn(
        "score", predict(when(col("text").rlike(r"\p{L}"), col("text")))
    )
    return scored_df.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`; fill null `lang` with it."""
    scored_df = identify_language(docs.select("text", struct("*").alias("row")), model)
    accepted_df = scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    filled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return accepted_df.select(filled_row.alias("row")).select("row.*")


def _sample_excerpts(labelled_df: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Sample `lang` and an `excerpt` from distinct texts by hash, round-robin across languages."""
    text_hash = pmod(xxhash64(lit(settings.seed), "text"), lit(_SAMPLING_HASH_RANGE))
    n_starts = greatest(F.length("text") - settings.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", (text_hash % n_starts + 1).cast("int"), settings.excerpt_chars
    )
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.select(
        "lang", text_hash.alias("lot"), excerpt.alias("excerpt")
    )

    # Downsample each language to just above its quota before the window shuffles it to one task.
    max_hash = (
        _SAMPLING_HASH_RANGE
        * 1.5
        * settings.per_language
        / approx_count_distinct("lot")
    )
    joined_df = hashed_df.join(
        materialize(hashed_df.groupBy("lang").agg(max_hash.alias("highest"))), "lang"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked_df = joined_df.filter("lot <= highest").distinct().withColumn("turn", rank)
    sample_df = ranked_df.filter(col("turn") <= settings.per_language).orderBy(
        "turn", "lang"
    )
    return sample_df.limit(settings.sample_documents)


def _build_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """Return byte windows (step, window) from `starts`, padded from `ends`, and a validity mask."""
    positions = starts + np.arange(length)[:, None]
    mask = positions < ends
    return np.where(mask, data.take(positions, mode="clip"), gru.PADDING), mask


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    lengths = np.diff(bounds)
    doc_indices, window_indices = expand_runs(-(-lengths // _WINDOW))
    totals = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(doc_indices), _LANES):
        doc_idx = doc_indices[start : start + _LANES]
        window_idx = window_indices[start : start + _LANES]
        windows, mask = _build_windows(
            data, bounds[doc_idx] + window_idx * _WINDOW, bounds[doc_idx + 1], _WINDOW
        )
        probabilities = gru.predict_positions(model.network, windows)
        probabilities *= mask.astype(np.float32)[:, None]
        np.add.at(totals, doc_idx, probabilities.sum(axis=0).T)

    labels = pa.array([*model.languages, UNDETERMINED])
    best = np.where(lengths > 0, totals.argmax(axis=1), len(model.languages))
    scores = np.minimum(totals.max(axis=1) / np.maximum(lengths, 1), 1.0)
    return pa.StructArray.from_arrays(
        [labels.take(best), pa.array(scores)], ["lang_pred", "score"]
    )
