"""Distributed exact substring deduplication using run-length indexes.

1. Extract text that may be repeated as candidate segments. Identical windows get the same owner
   key (see `anchors`), and identical segments are deduplicated.
2. Partition the segments into shards by owner. Each shard builds a run-length index and marks the
   windows whose matching statistic is at least the window length.
3. Salt skewed owners, such as that of a notice on every page, across several shards. These shards
   then compare the fingerprints of their distinct windows, so no match is lost.
4. Join the marked ranges back to every occurrence of their segment and remove them.

Word-level repeats are found by the same steps, with each word replaced by its fingerprint.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from touchline.llm.anchors import MIN_WINDOW_BYTES, AnchoredTexts
from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    changes,
    expand_runs,
    flatten_bytes,
)
from touchline.llm.messages import ExchangeSchema, Fields, RecordLayout, assign_buckets
from touchline.llm.packs import (
    PACK_BYTES,
    Packs,
    serialise_pack,
    materialise,
    with_positional_names,
)
from touchline.llm.run_index import RunLengthIndex
from touchline.llm.tally import count_occurrences
from touchline.llm.words import fingerprint_words
from touchline.sources.scratch import materialize, new_scratch_path, scratch_scope

_SEGMENTS_SCHEMA = (
    "pack bigint, row bigint, offset bigint, owner bigint, digest binary, bytes binary"
)
_REPEAT_RANGES_SCHEMA = "digest binary, start bigint, end bigint"
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_RESULT_SCHEMA = f"n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
_FINGERPRINT_EXCHANGE = ExchangeSchema(
    RecordLayout({"high": "<u8", "low": "<u8"}), answer=RecordLayout({"recurs": "?"})
)

# Maximum windows per segment, which bounds the number of suffix sort passes.
_SEGMENT_WINDOWS = 8192
# Size of a word fingerprint in bytes.
_WORD_BYTES = 8


@dataclass(frozen=True)
class RepeatSettings:
    """`min_bytes` is the minimum repeat length. The other settings do not affect the result."""

    min_bytes: int = 400
    shard_bytes: int = 1 << 18
    pack_bytes: int = PACK_BYTES

    def __post_init__(self):
        if self.min_bytes < MIN_WINDOW_BYTES:
            raise ValueError(
                f"A repeated passage has at least {MIN_WINDOW_BYTES} bytes."
            )


def cut_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    whole_characters: bool = False,
    min_words: int | None = None,
) -> DataFrame:
    """Replace `text` with its UTF-8 size `n_bytes`, the removed byte `spans` and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed. `whole_characters` expands spans to
    character boundaries. Null text is treated as empty, and duplicate rows count as repeats of each
    other. All rows and other columns are preserved, except columns named like an output column.

    Setting `min_words` (at least 2) adds `word_spans`: the zero-based word ranges covered by
    sequences of `min_words` words that also occur elsewhere. Word matching ignores byte length,
    whitespace and ASCII case. These ranges do not affect what is removed.
    """
    new_fields = StructType.fromDDL(
        f"{_RESULT_SCHEMA}, word_spans {_SPANS_TYPE}" if min_words else _RESULT_SCHEMA
    )
    docs = docs.drop(*new_fields.names)
    renamed = with_positional_names(docs, "text")
    packs = Packs.of(renamed, settings.pack_bytes)
    repeats = _find_repeated_byte_ranges(packs, settings).withColumn(
        "in_words", lit(False)
    )
    if min_words:
        word_repeats = _find_repeated_word_ranges(packs, settings, min_words)
        repeats = repeats.union(word_repeats.withColumn("in_words", lit(True)))

    def dedup_pack(_: int, rows: pa.Table, ranges: pa.Table) -> pa.Table:
        is_word_range = ranges["in_words"].to_numpy()
        columns = _remove_spans(
            rows["text"], ranges.filter(~is_word_range), whole_characters
        )
        if min_words:
            columns.append(
                _build_span_lists(
                    *_merged(*_sort_ranges(ranges.filter(is_word_range))), len(rows)
                )
            )
        result = rows.drop_columns("text")
        for name, values in zip(new_fields.names, columns):
            result = result.append_column(name, values)
        return result

    result = packs.join(
        repeats, dedup_pack, StructType([*renamed.drop("text").schema, *new_fields])
    )
    return result.toDF(*docs.drop("text").columns, *new_fields.names)


def drop_repeated_passages(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeated passages from `text` and update `n_chars` if the column exists.

    Documents reduced to whitespace are dropped. Documents without repeats are unchanged.
    """
    renamed = with_positional_names(docs, "text", "n_chars")
    flagged = renamed.withColumn("was_null", isnull("text"))
    text = when(~col("was_null"), col("kept").cast("string"))
    modified = size("spans") > 0
    result = cut_repeats(flagged, settings, whole_characters=True).withColumn(
        "text", text
    )
    if "n_chars" in renamed.columns:
        length = F.length("text").cast(renamed.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(modified, length).otherwise(col("n_chars"))
        )
    filtered = result.filter(~modified | col("text").rlike(r"\S"))
    return filtered.select(renamed.columns).toDF(*docs.columns)


def _find_repeated_byte_ranges(packs: Packs, settings: RepeatSettings) -> DataFrame:
    """Return the byte ranges of repeated windows by `pack` and `row`. Ranges may overlap."""
    spark = packs.table.sparkSession
    output_path = new_scratch_path(spark, "cuts")
    with scratch_scope(spark):
        segments = _build_candidate_segments(packs, settings)
        repeats = segments.join(_find_segment_repeats(segments, settings), "digest")
        range_exprs = "offset + start AS start", "offset + end AS end"
        return materialise(repeats.selectExpr("pack", "row", *range_exprs), output_path)


def _find_repeated_word_ranges(
    packs: Packs, settings: RepeatSettings, min_words: int
) -> DataFrame:
    """Like `_find_repeated_byte_ranges`, with windows and ranges measured in words."""

    def to_fingerprints(rows: pa.Table) -> pa.Table:
        return pa.table({"text": to_binary_array(*fingerprint_words(rows["text"]))})

    byte_settings = replace(settings, min_bytes=min_words * _WORD_BYTES)
    byte_ranges = _find_repeated_byte_ranges(
        replace(packs, reader=to_fingerprints), byte_settings
    )
    # A match may extend partway into adjacent fingerprints by chance, so round inwards.
    start = f"(start + {_WORD_BYTES - 1}) DIV {_WORD_BYTES}"
    end = f"end DIV {_WORD_BYTES}"
    return byte_ranges.selectExpr("pack", "row", f"{start} AS start", f"{end} AS end")


def _build_candidate_segments(packs: Packs, settings: RepeatSettings) -> DataFrame:
    """Build segments so that each potentially repeated window is in exactly one of them."""
    window_size = settings.min_bytes

    def extract_segments(
        pack_id: int, rows: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        texts = AnchoredTexts(rows, window_size)
        candidates = texts.stretches(anchor_counts)
        candidate_index, chunk_index = expand_runs(
            -(-candidates.windows // _SEGMENT_WINDOWS)
        )
        starts = candidates.start[candidate_index] + chunk_index * _SEGMENT_WINDOWS
        remaining = candidates.windows[candidate_index] - chunk_index * _SEGMENT_WINDOWS
        ends = starts + np.minimum(remaining, _SEGMENT_WINDOWS) + window_size - 1
        row_ids = np.searchsorted(texts.bounds, starts, side="right") - 1
        segments = [texts.data[start:end].tobytes() for start, end in zip(starts, ends)]
        return pa.table(
            {
                "pack": np.full(len(row_ids), pack_id),
                "row": row_ids,
                "offset": starts - texts.bounds[row_ids],
                "owner": candidates.owner[candidate_index],
                "digest": pa.array(map(xxh3_128_digest, segments), pa.binary()),
                "bytes": pa.array(segments, pa.binary()),
            }
        )

    n_buckets = packs.size // (2 * settings.pack_bytes) + 1
    counts = count_occurrences(
        packs, lambda rows: AnchoredTexts(rows, window_size).anchors, n_buckets
    )
    return materialise(packs.join(counts, extract_segments, _SEGMENTS_SCHEMA))


def _find_segment_repeats(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the ranges covered by repeated windows in each segment. Ranges may overlap."""
    distinct_segments = materialise(
        segments.groupBy("digest", "owner", F.length("bytes").alias("size")).agg(
            first("bytes").alias("bytes"), (count("*") > 1).alias("copied")
        )
    )
    shards_needed = ceil(F.sum("size") / settings.shard_bytes)
    n_shards = distinct_segments.agg(shards_needed).first()[0] or 1
    skewed = (
        distinct_segments.groupBy("owner")
        .agg(shards_needed.alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("digest"), col("parts"))
    sharded = distinct_segments.join(materialize(skewed), "owner", "left").select(
        pmod(xxhash64("owner", salt), lit(n_shards)).alias("shard"),
        isnotnull("parts").alias("spread"),
        "digest",
        "bytes",
        "copied",
    )
    shard_results = sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, settings.min_bytes),
        f"pack bigint, marks array<struct<{_REPEAT_RANGES_SCHEMA}>>, windows bigint, content binary",
    )
    shard_results = materialise(shard_results)
    ranges = shard_results.select(inline("marks"))
    if n_windows := shard_results.agg(F.sum("windows")).first()[0]:
        window_packs = Packs(shard_results.filter("windows > 0"), n_windows)
        ranges = ranges.union(_find_cross_shard_repeats(window_packs, settings))
    return ranges


def _search_shard(shard: pa.Table, width: int) -> pa.Table:
    """Return a shard's repeated ranges and a pack of the distinct windows of its salted owners."""
    data, bounds = flatten_bytes(shard["bytes"])
    lcp_prev, lcp_next = RunLengthIndex(data, bounds).matching_statistics()
    segment_ids, starts = expand_runs(np.diff(bounds))
    in_bounds = starts + width <= np.diff(bounds)[segment_ids]
    is_repeated = (np.maximum(lcp_prev, lcp_next) >= width) | (
        in_bounds & shard["copied"].to_numpy()[segment_ids]
    )
    digests = pa.array(shard["digest"].to_pylist(), pa.binary())
    ranges = _build_ranges(
        digests, segment_ids[is_repeated], starts[is_repeated], width
    )

    distinct_offsets = np.flatnonzero(
        in_bounds & (lcp_prev < width) & shard["spread"].to_numpy()[segment_ids]
    )
    text = data.tobytes()
    fingerprints = b"".join(
        xxh3_128_digest(text[i : i + width]) for i in distinct_offsets.tolist()
    )
    high, low = np.frombuffer(fingerprints, np.uint64).reshape(-1, 2).T
    order = np.argsort(high)
    window_pack = {"high": high[order], "low": low[order], "digests": digests}
    for name, values in (
        ("segment", segment_ids),
        ("start", starts),
        ("marked", is_repeated),
    ):
        window_pack[name] = values[distinct_offsets[order]]
    return pa.table(
        {
            "pack": shard["shard"][:1],
            "marks": pa.ListArray.from_arrays([0, len(ranges)], ranges),
            "windows": [len(distinct_offsets)],
            "content": [serialise_pack(window_pack)],
        }
    )


def _find_cross_shard_repeats(
    window_packs: Packs, settings: RepeatSettings
) -> DataFrame:
    """Return the ranges of windows whose only duplicates are in other shards."""
    n_buckets = window_packs.size // settings.shard_bytes + 1

    def flag_duplicates(_: int, fingerprints: Fields) -> Fields:
        order = np.lexsort((fingerprints["low"], fingerprints["high"]))
        is_first = changes(fingerprints["high"][order]) | changes(
            fingerprints["low"][order]
        )
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = ~(is_first & np.append(is_first[1:], True))
        return {"recurs": is_repeated}

    def build_new_ranges(_: int, windows: dict, pack_responses: pa.Table) -> pa.Table:
        is_new_repeat = (
            _FINGERPRINT_EXCHANGE.answers(pack_responses)["recurs"] & ~windows["marked"]
        )
        segment_ids = windows["segment"][is_new_repeat]
        starts = windows["start"][is_new_repeat]
        order = np.lexsort((starts, segment_ids))
        ranges = _build_ranges(
            windows["digests"], segment_ids[order], starts[order], settings.min_bytes
        )
        return pa.Table.from_struct_array(ranges)

    responses = window_packs.consult(
        _FINGERPRINT_EXCHANGE,
        lambda pack: (assign_buckets(pack["high"], n_buckets), pack),
        flag_duplicates,
    )
    return materialise(
        window_packs.join(responses, build_new_ranges, _REPEAT_RANGES_SCHEMA)
    )


def _merged(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges per group. Input must be sorted by group and start."""
    offsets = group_ids * (ends.max(initial=0) + 1)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts + offsets)[1:] > np.maximum.accumulate(ends + offsets)[:-1]
    return (
        group_ids[is_first],
        starts[is_first],
        np.maximum.reduceat(ends, np.flatnonzero(is_first)),
    )


def _build_ranges(
    digests: pa.Array, segment_ids: np.ndarray, window_starts: np.ndarray, width: int
) -> pa.StructArray:
    segment_ids, starts, ends = _merged(
        segment_ids, window_starts, window_starts + width
    )
    return pa.StructArray.from_arrays(
        [digests.take(segment_ids), starts, ends], ["digest", "start", "end"]
    )


def _sort_ranges(ranges: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the rows, starts and ends of a pack's ranges, sorted by row and start."""
    ranges = ranges.sort_by([("row", "ascending"), ("start", "ascending")])
    return tuple(ranges[name].to_numpy() for name in ("row", "start", "end"))


def _build_span_lists(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group sorted ranges into one list of spans for each of `n_rows` rows."""
    bounds = lengths_to_bounds(np.bincount(row_ids, minlength=n_rows)).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(bounds, spans)


def _remove_spans(
    texts: pa.ChunkedArray, ranges: pa.Table, whole_characters: bool
) -> list[pa.Array]:
    """Remove byte ranges from a pack's texts and return the `_RESULT_SCHEMA` columns."""
    data, bounds = flatten_bytes(texts)
    row_ids, starts, ends = _sort_ranges(ranges)
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts - is_continuation[bounds[row_ids] + starts]
            ends = ends + is_continuation[bounds[row_ids] + ends]
    row_ids, starts, ends = _merged(row_ids, starts, ends)

    spans = _build_span_lists(row_ids, starts, ends, len(texts))
    retained_ranges = zip(
        [0, *(bounds[row_ids] + ends)], [*(bounds[row_ids] + starts), len(data)]
    )
    retained = np.concatenate([data[start:end] for start, end in retained_ranges])
    return [
        pa.array(np.diff(bounds)),
        spans,
        to_binary_array(
            retained,
            bounds - lengths_to_bounds(ends - starts)[spans.offsets.to_numpy()],
        ),
    ]
