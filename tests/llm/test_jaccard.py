import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecook.llm import jaccard, shared_shingles
from tablecook.llm.arrays import RaggedArray
from tablecook.llm.components import connected_components
from tablecook.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tablecook.llm.prefix_filter import merge_linked_labels
from tablecook.llm.words import shingle_sets
from tablecook.operators import keys
from tablecook.workspace import ScratchSpace
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    shingles_of,
    replace_random_words,
)
from tests.support import assert_rows_equal


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low != high
            else labels
        )
    return labels


def brute_force_groups(sets, threshold):
    pairs = combinations([key for key in sets if sets[key]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    return find_connected_components(sets, edges)


def build_edge_case_corpus():
    """Build a corpus of duplicates, borderline near-duplicates, sliding windows, shared boilerplate and edge cases."""
    rng = random.Random(3)
    chain_words = random_text(1, 200).split()
    boilerplate = random_text(2, 60)
    texts = [
        replace_random_words(random_text(seed % 3 + 10, 90), seed, rng.randrange(5))
        for seed in range(120)
    ]
    texts += [replace_random_words(random_text(20, 70), seed, 2) for seed in range(40)]
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 130, 5)]
    texts += [
        f"{boilerplate} {random_text(100 + seed, seed % 18)}" for seed in range(3, 40)
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "One",
        "oNE ",
        "É",
        "é",
        "a b c",
        "a\tb\r\nc",
        "a b c d",
        "a\xa0b c",
    ]
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "x " * 9, "x " * 5, "x " * 4]
    texts += [
        random_text(5, 20_000),
        replace_random_words(random_text(5, 20_000), 1, 100),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "block_shingles", "heavy_rows"),
    [(0.8, 250_000, 50_000), (0.8, 700, 40), (0.55, 1500, 2)],
)
def test_groups_match_brute_force(
    frame, monkeypatch, similarity, block_shingles, heavy_rows
):
    monkeypatch.setattr(keys, "HEAVY_KEY_ROWS", heavy_rows)
    monkeypatch.setattr(shared_shingles, "MAX_HEAVY_SHINGLES", 100)
    monkeypatch.setattr(shared_shingles, "TEXT_BYTES_PER_TASK", 150_000)
    rows = build_edge_case_corpus()
    sets = {doc_id: shingles_of(text) for doc_id, text in rows}
    expected_labels = brute_force_groups(sets, Fraction(str(similarity)))
    groups_df = near_duplicate_groups(
        frame(DOCUMENT_SCHEMA, rows),
        JaccardSettings(similarity, block_shingles=block_shingles),
    )
    assert_rows_equal(
        groups_df,
        [(doc_id, len(sets[doc_id]), expected_labels[doc_id]) for doc_id in sets],
    )


def test_large_group_skips_cross_block_comparison_even_if_anchor_is_an_excerpt(
    frame, monkeypatch
):
    def spy_cell_pairs(*args):
        pair_counts.append((pairs_df := original_cell_pairs(*args)).count())
        return pairs_df

    pair_counts = []
    original_cell_pairs = jaccard._cell_pairs
    monkeypatch.setattr(jaccard, "_cell_pairs", spy_cell_pairs)
    words = random_text(1, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(300)
    ]
    documents_df = frame(
        DOCUMENT_SCHEMA, enumerate([*near_duplicates, " ".join(words[:75])])
    )
    groups_df = near_duplicate_groups(
        documents_df, JaccardSettings(block_shingles=2500)
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 300), (300, 1)])
    assert pair_counts == [0]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([50, 80, 100]),
)
def test_filters_have_no_false_negatives_within_block(sets, percent):
    counts = Counter(item for items in sets for item in items)
    threshold = Fraction(percent, 100)
    ids = np.arange(len(sets))
    rarest_first = [item for item, count in reversed(counts.most_common()) if count > 1]
    shared_items = pa.array(
        [[item for item in rarest_first if item in items] for items in sets],
        pa.list_(pa.int64()),
    )
    sizes = np.array([len(items) for items in sets])
    labels = merge_linked_labels(
        RaggedArray.of_lists(shared_items), sizes, ids, ids, threshold, orders=3
    )
    assert dict(enumerate(labels)) == brute_force_groups(
        dict(enumerate(sets)), threshold
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAé \n\x0b\x1c", max_size=30), min_size=2, max_size=2))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed, (left, right) = shingle_sets(pa.array(texts)), map(shingles_of, texts)
    assert hashed.sizes.tolist() == [len(left), len(right)]
    assert len(np.intersect1d(hashed.row(0), hashed.row(1))) == len(left & right)


def test_connected_components_of_path_star_and_cycle_graphs(spark, frame):
    path = random.Random(1).sample(range(100), 40)
    star = [(300, leaf) for leaf in range(200, 220)]
    cycle = [(401, 402), (402, 400), (400, 401)]
    edges = [*zip(path, path[1:]), *star, *cycle, (7000, 7000)]
    expected_labels = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            frame("a BIGINT, b BIGINT", edges), scratch
        )
        assert_rows_equal(
            components_df,
            [(node, label) for node, label in expected_labels.items() if node != label],
        )


def test_deduplication_keeps_one_row_per_group_with_all_columns(frame):
    text = random_text(1, 100)
    expected = [
        (1, text, 9),
        (3, None, 9),
        (4, None, 9),
        (5, "z", None),
        (6, "twice", 9),
        (None, text, 9),
        (None, text, 9),
    ]
    duplicates = [
        (2, replace_random_words(text, 1, 1), 9),
        (5, "a", 9),
        (6, "twice", 9),
        (7, "TWICE", 9),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            frame(f"{DOCUMENT_SCHEMA}, component_id INT", expected + duplicates)
        ),
        expected,
    )


def test_empty_input_returns_no_groups(frame):
    assert_rows_equal(near_duplicate_groups(frame(DOCUMENT_SCHEMA)), [])
