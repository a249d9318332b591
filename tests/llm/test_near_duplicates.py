import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, rows, settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from touchline.llm import near_duplicates
from touchline.llm.arrays import lengths_to_bounds
from touchline.llm.components import find_connected_components
from touchline.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from touchline.llm.prefix_tree import SetFamily, merge_similar
from touchline.llm.queries import duplicate_groups
from touchline.operators.frames import create_local_df


def partition(labels) -> set[frozenset]:
    return {frozenset(np.flatnonzero(np.array(labels) == label)) for label in labels}


def build_near_duplicate_corpus() -> list:
    """Build a corpus of near duplicates.

    Includes variants above and below the similarity threshold, a transitive chain of overlapping
    texts, texts sharing a passage, and exact duplicates.
    """
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for base_text in (generate_random_text(rng, 90) for _ in range(4)):
        texts += [
            apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(25)
        ]
    chain_words = generate_random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 8)]
    passage = generate_random_text(rng, 70)
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(6, 20))}" for _ in range(40)
    ]
    texts += [passage.upper()[:200]] * 60 + [
        long_text := generate_random_text(rng, 30_000),
        apply_random_edits(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    texts = [row["text"] for row in stored(sample_tables, "documents")]
    assert_rows_equal(
        duplicate_groups(spark, sample_tables), brute_force.duplicate_groups(texts)
    )


@pytest.mark.parametrize(
    "first_join", [True, False], ids=["both joins", "second join alone"]
)
def test_finds_all_duplicates_across_small_cells(spark, monkeypatch, first_join):
    if not first_join:
        original_home_cells = near_duplicates._home_cells
        monkeypatch.setattr(
            near_duplicates,
            "_home_cells",
            lambda sets: original_home_cells(sets).limit(0),
        )
    texts = build_near_duplicate_corpus()
    join_settings = JoinSettings(cell_tokens=600, pack_bytes=20_000)
    with settings(spark, LARGE_DATA_CONF):
        groups_df = near_duplicate_groups(
            with_conflicting_columns(documents(spark, texts)), join_settings
        )
    assert_rows_equal(groups_df, brute_force.duplicate_groups(texts))


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 9)))
        for _ in range(150)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts), JoinSettings(words=1, percent=60)
    )
    assert_rows_equal(
        groups_df, brute_force.duplicate_groups(texts, width=1, percent=60)
    )


def test_similar_pairs_lists_each_pair_of_distinct_sets_once(spark):
    texts = build_near_duplicate_corpus()
    sets = [frozenset(brute_force.shingle_set(text)) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(set(set_ids)), 2)
    ]
    scored_pairs = [
        (a, b, overlap / len(sets[a] | sets[b])) for a, b, overlap in pairs if overlap
    ]
    pairs_df, members_df = similar_pairs(
        documents(spark, texts), JoinSettings(cell_tokens=2000)
    )
    assert_rows_equal(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_rows_equal(members_df, enumerate(set_ids))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    # The second text has three of the first text's four shingles, exactly the 75% threshold.
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        None,
        None,
        "x",
        "x",
        "X",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[5, 4, 6, 7, 7, 9, 9, None])
    )
    deduplicated_df = drop_near_duplicates(docs)
    input_rows = rows(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df, input_rows[1:6])


def test_handles_empty_input(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_prefix_tree_matches_brute_force(percent):
    rng = random.Random(percent)
    for _ in range(20):
        sets = [sorted(rng.sample(range(12), rng.randint(1, 8))) for _ in range(25)]
        sizes = np.array(list(map(len, sets)))
        all_indices = np.arange(25)
        family = SetFamily(np.concatenate(sets), lengths_to_bounds(sizes), sizes)
        expected = brute_force.duplicate_groups(
            [" ".join(map(str, s)) for s in sets], 1, percent
        )
        labels = merge_similar(family, all_indices, all_indices, all_indices, percent)
        assert partition(labels) == partition([group for _, _, group in expected])


def test_finds_connected_components_across_many_tasks(spark):
    edges = [(n, n + 1) for n in range(199)] + [(200, n) for n in range(200, 400)]
    component_ids = dict(
        rows(
            find_connected_components(
                create_local_df(spark, edges, "a bigint, b bigint"), 100
            )
        )
    )
    components = partition([component_ids[node] for node in range(400)])
    assert components == {frozenset(range(200)), frozenset(range(200, 400))}
