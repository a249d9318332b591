"""Near-duplicate detection using an exact, trie-based Jaccard similarity join on word n-grams.

1. Count every shingle across the corpus and sort each set by ascending frequency. Two similar sets
   must share a shingle in their prefixes, the first few of each (prefix filtering).
2. Route each set to the owners of its prefix shingles, where a shingle's owner is the first
   document containing it. Duplicates have hundreds of prefix shingles but only a few owners.
3. Deduplicate identical sets. A first join, partitioned by primary owner, finds most matches.
4. A second join makes the result exact. It compares only those sets of an owner that are not yet
   connected, so the cost of a large near-duplicate cluster is roughly linear, not quadratic.

Each owner's sets are partitioned into cells of bounded size, and each cell is joined using a trie.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from touchline.llm.arrays import (
    lengths_to_bounds,
    changes,
    expand_runs,
    flatten_bytes,
    mix64,
)
from touchline.llm.components import map_to_leaders, find_connected_components
from touchline.llm.packs import (
    PACK_BYTES,
    ROW_BITS,
    Packs,
    materialise,
    with_positional_names,
)
from touchline.llm.prefix_tree import SetFamily, find_similar, merge_similar
from touchline.llm.tally import (
    KeyOccurrences,
    read_occurrence_counts,
    count_occurrences,
)
from touchline.llm.words import fingerprint_words
from touchline.sources.scratch import materialize, new_scratch_path, scratch_scope

_PROFILE = pa.schema(
    {
        "address": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "shared": pa.int64(),
        "home": pa.int64(),
        "probes_at": pa.list_(pa.int64()),
        "stored_at": pa.list_(pa.int64()),
    }
)
_PAIRS = pa.schema(
    {"a_node": pa.int64(), "b_node": pa.int64(), "jaccard": pa.float64()}
)
# High bits of a token that hold the shingle's frequency class. The rest come from its fingerprint.
_CLASS_BITS = 6
# Approximate limit on sets per side of a cell, enforced by giving small sets a minimum weight.
_CELL_SETS = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Sets of `words`-word shingles match if their Jaccard similarity is at least `percent`%.

    `cell_tokens` and `pack_bytes` limit task memory and do not affect the result.
    """

    words: int = 5
    percent: int = 75
    cell_tokens: int = 1 << 17
    pack_bytes: int = PACK_BYTES

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage lies in (0, 100]."
            )


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    A text shorter than the shingle width has one shingle. A text that is null or has no words has
    no shingles and never matches. Shingles are compared by fingerprint. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    output_path = new_scratch_path(docs.sparkSession, "groups")
    with scratch_scope(docs.sparkSession):
        packs = Packs.of(docs.select("doc_id", "text"), settings.pack_bytes)
        profiles = _build_profiles(packs, docs, settings)
        grouped = profiles.join(
            _with_group_representative(profiles, settings), "address", "left"
        )
        output_exprs = (
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
        )
        return materialise(grouped.selectExpr("doc_id", *output_exprs), output_path)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one unmodified row with the lowest `doc_id` per group, plus all rows without words."""
    renamed_docs = with_positional_names(docs, "doc_id", "text")
    packs = Packs.of(renamed_docs, settings.pack_bytes)
    dropped_path = new_scratch_path(docs.sparkSession, "dropped")
    with scratch_scope(docs.sparkSession):
        members = _with_group_representative(
            _build_profiles(packs, docs, settings), settings
        )
        duplicates = members.where(col("address") != col("first.address")).select(
            "address"
        )
        dropped = materialise(
            duplicates.withColumn("pack", shiftright("address", ROW_BITS)), dropped_path
        )

    def filter_pack(pack_id: int, rows: pa.Table, dropped_rows: pa.Table) -> pa.Table:
        addresses = (pack_id << ROW_BITS) + np.arange(len(rows))
        return rows.filter(~np.isin(addresses, dropped_rows["address"].to_numpy()))

    return packs.join(dropped, filter_pack, renamed_docs.schema).toDF(*docs.columns)


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets and a mapping from document to representative.

    Documents with identical sets use their lowest id as `representative`. The first DataFrame holds
    representatives `a` <= `b` and their `jaccard`; the second, each row's `doc_id` and
    `representative`. Pair counts can be quadratic in cluster size, which `near_duplicate_groups`
    avoids.
    """
    packs = Packs.of(docs.select("doc_id", "text"), settings.pack_bytes)
    profiles = _build_profiles(packs, docs, settings)
    packs.discard()
    sets = _deduplicate_sets(profiles, settings)
    by_digest = profiles.dropna(subset=["digest"]).groupBy("digest")
    representatives = materialize(by_digest.agg(F.min("doc_id").alias("name")))

    def join_cell(cell: pa.Table) -> pa.Table:
        family, stored, probes, nodes = _unpack_cell(cell)
        pair_tables = [_PAIRS.empty_table()]
        for probe, matches, overlap in find_similar(
            family, stored, probes, nodes, settings.percent
        ):
            union = family.sizes[probe] + family.sizes[matches] - overlap
            columns = [
                np.full(len(matches), nodes[probe]),
                nodes[matches],
                overlap / union,
            ]
            pair_tables.append(pa.table(columns, _PAIRS))
        return pa.concat_tables(pair_tables).combine_chunks()

    cells = _group_sets_by_cell(
        _build_candidate_cells(sets.drop("tokens"), settings.percent), sets
    )
    pairs = materialise(cells.applyInArrow(join_cell, from_arrow_schema(_PAIRS)))
    node_representatives = materialize(
        sets.join(representatives, "digest").select("node", "name")
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            node_representatives.toDF(f"{side}_node", side), f"{side}_node"
        )
    members = profiles.join(representatives, "digest", "left")
    return (
        pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
        ).distinct(),
        members.selectExpr("doc_id", "coalesce(name, doc_id) AS representative"),
    )


def shingles(rows: pa.Table, width: int) -> KeyOccurrences:
    """Return the distinct shingle fingerprints of each row, in row order."""
    words, bounds = fingerprint_words(rows["text"])
    lengths = np.diff(bounds)
    row_indices, positions = expand_runs(np.maximum(lengths - width + 1, lengths > 0))
    # Zero-pad each text so that a short one still produces one full shingle.
    padded = np.insert(words, np.repeat(bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[offset : offset + len(hashes)]
    fingerprints = mix64(
        hashes[bounds[row_indices] + row_indices * (width - 1) + positions]
    )
    keys, key_indices = np.unique(fingerprints, return_inverse=True)
    pairs = np.sort(row_indices << 32 | key_indices)
    pairs = pairs[changes(pairs)]
    return KeyOccurrences(keys, pairs & 0xFFFFFFFF, pairs >> 32)


def _build_profiles(packs: Packs, docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's `address` and `size`, plus the other `_PROFILE` fields if it can match."""

    def profile_pack(pack_id: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        occurrences = shingles(rows, settings.words)
        other_counts, owners = read_occurrence_counts(occurrences, responses)
        shared = np.flatnonzero(other_counts)
        freq_class = np.minimum(
            2 * np.log2(other_counts[shared]), (1 << _CLASS_BITS) - 1
        ).astype(np.uint64)
        tokens = (
            freq_class << 64 - _CLASS_BITS
            | occurrences.keys[occurrences.index[shared]] >> _CLASS_BITS
        )
        owners = owners[shared]
        bounds = lengths_to_bounds(
            np.bincount(occurrences.row[shared], minlength=len(rows))
        )

        profiles = []
        for row, size in enumerate(
            np.bincount(occurrences.row, minlength=len(rows)).tolist()
        ):
            row_slice = slice(bounds[row], bounds[row + 1])
            routes = _compute_routes(
                size,
                tokens[row_slice],
                owners[row_slice],
                settings.percent,
                (pack_id, row),
            )
            profiles.append(
                {"address": pack_id << ROW_BITS | row, "size": size} | routes
            )
        return pa.Table.from_pylist(profiles, _PROFILE).append_column(
            "doc_id", rows["doc_id"]
        )

    num_buckets = packs.size // settings.pack_bytes + 1
    counts = count_occurrences(
        packs, partial(shingles, width=settings.words), num_buckets
    )
    schema = from_arrow_schema(_PROFILE).add("doc_id", docs.schema["doc_id"].dataType)
    return materialise(packs.join(counts, profile_pack, schema))


def _compute_routes(
    size: int, tokens: np.ndarray, owners: np.ndarray, percent: int, row_key: tuple
) -> dict:
    """Compute a set's routing fields from the tokens it shares with other sets.

    A match requires an overlap of `percent` of the larger set and 2p / (100 + p) of the smaller.
    The rest of the overlap must fit after the first common token, which bounds the prefix length.
    """
    min_overlap_as_larger = -(-size * percent // 100)
    min_overlap_as_smaller = -(-size * 2 * percent // (100 + percent))
    if not size or len(tokens) < min_overlap_as_larger:
        return {}
    order = np.argsort(tokens)
    token_bytes = tokens[order].tobytes()
    owners = owners[order]
    unique_owners, owner_counts = np.unique(owners, return_counts=True)
    return {
        # A set containing a unique shingle cannot equal any other set.
        "digest": xxh3_128_digest(
            token_bytes if len(tokens) == size else repr(row_key)
        ),
        "tokens": token_bytes,
        "shared": len(tokens),
        "home": unique_owners[owner_counts.argmax()],
        "probes_at": sorted(
            set(owners[: len(tokens) - min_overlap_as_larger + 1].tolist())
        ),
        "stored_at": sorted(
            set(owners[: max(len(tokens) - min_overlap_as_smaller + 1, 0)].tolist())
        ),
    }


def _deduplicate_sets(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one profile per distinct candidate set, with its `node` id and its cell `load`."""
    distinct = profiles.dropna(subset=["digest"]).dropDuplicates(["digest"])
    weight = greatest("shared", lit(settings.cell_tokens // _CELL_SETS))
    load = least(weight / settings.cell_tokens, lit(1.0))
    node = col("address")
    sets = distinct.withColumns({"node": node, "label": node, "load": load})
    return materialise(sets.drop("doc_id", "address"))


def _with_group_representative(
    profiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each candidate row's `address` and its group's representative row as `first`."""
    sets = _deduplicate_sets(profiles, settings)
    labelled = sets.drop("tokens")
    for assign_cells in (
        _home_cells,
        partial(_build_candidate_cells, percent=settings.percent),
    ):
        links = _find_links(
            _group_sets_by_cell(assign_cells(labelled), sets), settings.percent
        )
        labelled = materialize(
            map_to_leaders(
                labelled, "label", find_connected_components(materialise(links))
            )
        )

    candidates = profiles.where(col("digest").isNotNull())
    labels = labelled.select("digest", "label")
    members = candidates.join(labels, "digest").select("label", "doc_id", "address")
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "address")
    ).alias("first")
    representatives = materialize(members.groupBy("label").agg(first_row))
    return members.join(representatives, "label").select("address", "first")


def _hash_partition(parts: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node"), col(parts))


def _home_cells(sets: DataFrame) -> DataFrame:
    """Assign sets to cells by primary owner. If an owner needs several, hash each set to two."""
    home_stats = sets.groupBy("home").agg(
        ceil(F.sum("load")).alias("parts"), count("*").alias("sets")
    )
    candidates = sets.join(materialize(home_stats.where("sets > 1")), "home")
    partition = explode(
        array_distinct(array(_hash_partition("parts", 0), _hash_partition("parts", 1)))
    )
    roles = lit(True).alias("stored"), lit(True).alias("probes")
    cell = array("home", "part").alias("cell")
    return candidates.withColumn("part", partition).select(
        cell, "node", "label", *roles
    )


def _build_candidate_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to cells so that every candidate pair with different labels shares a cell.

    Each owner has two tries. One stores the label with the highest load and is probed only by the
    other labels; the other stores the remaining labels and is probed by all. An oversized build or
    probe side is hash-partitioned.
    """
    routes = sets.select("*", explode("probes_at").alias("owner")).select(
        "owner",
        "node",
        "label",
        "load",
        "size",
        "shared",
        array_contains("stored_at", col("owner")).alias("storable"),
    )
    min_stored_size = F.min(when(col("storable"), col("size"))).alias("smallest")
    label_stats = routes.groupBy("owner", "label").agg(
        F.sum("load").alias("load"), min_stored_size
    )
    owner_stats = label_stats.groupBy("owner").agg(
        max_by("label", "load").alias("heaviest"),
        F.min("smallest").alias("smallest"),
        count("*").alias("labels"),
    )
    candidates = routes.join(
        materialize(owner_stats.where("labels > 1").dropna()), "owner"
    )

    in_heaviest = col("label") == col("heaviest")
    is_main_trie = col("trie") == 0
    can_match = (100 + percent) * col("shared") >= percent * (
        col("size") + col("smallest")
    )
    roles = {
        "stored": col("storable") & (in_heaviest == is_main_trie),
        "probes": can_match & ~(in_heaviest & is_main_trie),
    }
    assignments = candidates.withColumn(
        "trie", explode(array(lit(0), lit(1)))
    ).withColumns(roles)
    assignments = materialize(
        assignments.where("stored OR probes").select(
            "owner", "trie", "node", "label", "load", *roles
        )
    )

    partition_counts = [
        ceil(F.sum(when(col(role), col("load")))).alias(f"{role}_parts")
        for role in roles
    ]
    tries = materialize(
        assignments.groupBy("owner", "trie").agg(*partition_counts).dropna()
    )
    tile_row = _hash_partition("stored_parts", 0)
    tile_column = _hash_partition("probes_parts", 1)

    def build_tiles(role: str, count_col: str, make_tile) -> Column:
        partition_ids = sequence(lit(0), col(count_col) - 1)
        return when(col(role), transform(partition_ids, make_tile)).otherwise(array())

    stored_tiles = build_tiles(
        "stored", "probes_parts", lambda index: array(tile_row, index)
    )
    probe_tiles = build_tiles(
        "probes", "stored_parts", lambda index: array(index, tile_column)
    )
    tiled = assignments.join(tries, ["owner", "trie"]).withColumn(
        "tile", explode(array_union(stored_tiles, probe_tiles))
    )
    return tiled.select(
        concat(array("owner", "trie"), "tile").alias("cell"),
        "node",
        "label",
        (col("stored") & (col("tile")[0] == tile_row)).alias("stored"),
        (col("probes") & (col("tile")[1] == tile_column)).alias("probes"),
    )


def _group_sets_by_cell(cells: DataFrame, sets: DataFrame) -> GroupedData:
    return cells.join(sets.select("node", "size", "tokens"), "node").groupBy("cell")


def _unpack_cell(
    cell: pa.Table,
) -> tuple[SetFamily, np.ndarray, np.ndarray, np.ndarray]:
    """Return a cell's sets, build-side indices, probe-side indices and labels."""
    data, bounds = flatten_bytes(cell["tokens"])
    family = SetFamily(data.view(np.uint64), bounds // 8, cell["size"].to_numpy())
    stored, probes = (
        np.flatnonzero(cell[role].to_numpy()) for role in ("stored", "probes")
    )
    return family, stored, probes, cell["label"].to_numpy()


def _find_links(cells: GroupedData, percent: int) -> DataFrame:
    """Return enough edges between labels to connect all similar sets within each cell."""

    def join_cell(cell: pa.Table) -> pa.Table:
        family, stored, probes, labels = _unpack_cell(cell)
        merged = merge_similar(family, stored, probes, labels, percent)
        _, first_indices = np.unique(labels, return_index=True)
        relabelled = first_indices[labels[first_indices] != merged[first_indices]]
        return pa.table({"a": labels[relabelled], "b": merged[relabelled]})

    return cells.applyInArrow(join_cell, "a bigint, b bigint")
