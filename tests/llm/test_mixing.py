import random
from collections import Counter

import pytest

from tablecook.errors import SettingError
from tablecook.llm import mixing
from tablecook.llm.mixing import Mix, named_weights
from tablecook.llm.queries import build_training_mix
from tests.llm.support import split_words
from tests.support import assert_rows_equal, plan_of

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_corpus():
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "B": 20,
        "a": 150,
        "é": 200,
        "": 60,
        "\U0001f600": 100,
        "￮": 100,
        None: 90,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "a\xa0b\x0b" * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "a"),
        (-2, None, "wordless"),
        (-3, "word " * 3000, "é"),
        (None, "no id", "a"),
    ]


def compute_expected_targets(sizes):
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate([*sorted(sizes.keys() - {None}), None])
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: budget_per_weight * weights[source]
            for source in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["few sources", "many sources and levels"]
)
def test_each_source_is_within_half_a_document_of_target(
    frame, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("small_keys_are_heavy")
        monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    rows, sizes = make_corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    report = build_training_mix(frame(SCHEMA, rows)).report().collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert_rows_equal([row[:3] for row in report], expected)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_larger_budget_selects_superset_regardless_of_partitioning(frame):
    documents_df = frame(SCHEMA, make_corpus())
    weights = named_weights({"B": 0}, default=1)
    small_sample = Counter(
        Mix(documents_df, weights, share=0.3, max_epochs=3).documents().collect()
    )
    large_mix = Mix(documents_df.repartition(3), weights, share=0.6, max_epochs=3)
    assert small_sample < Counter(large_mix.documents().collect()) and not any(
        row.source == "B" for row in small_sample
    )


def test_upsampling_repeats_full_rows_without_shuffle(frame):
    rows = [(1, "a b", None, 7, 8), (1, "a b", None, 7, 8), (2, None, None, None, None)]
    documents_df = frame(f"{SCHEMA}, copies INT, hash INT", rows)
    mixed_df = Mix(
        documents_df, named_weights({None: 1}), share=5, max_epochs=2
    ).documents()
    assert_rows_equal(mixed_df, rows * 2)
    assert "hashpartitioning" not in plan_of(mixed_df) and "Sort" not in plan_of(
        mixed_df
    )


def test_handles_empty_input_and_rejects_negative_weight(frame):
    assert_rows_equal(build_training_mix(frame(SCHEMA)).report(), [])
    with pytest.raises(SettingError, match="weight"):
        Mix(
            frame(SCHEMA, [(1, "a", "s")]),
            named_weights({"s": -1}),
            share=1,
            max_epochs=1,
        )
