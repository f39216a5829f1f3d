import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablecook.llm.arrays import RaggedArray
from tablecook.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tablecook.llm.lattice import SPAN_BYTES, Lattice, PieceTrie
from tests.support import assert_rows_equal

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu ta", "bb": "str ung eck lo üb", "cc": "да не ко ри мы"}
LABELLED_SCHEMA = "text STRING, lang STRING"
TRIE = PieceTrie([b" a", b"ab", b"ba", b"aba", b" abab"])


def generate_text(language, seed, length):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


def enumerate_segmentations(remaining):
    if not remaining:
        return [[]]
    prefixes = filter(remaining.startswith, TRIE.pieces)
    return [
        [piece, *tail]
        for piece in prefixes
        for tail in enumerate_segmentations(remaining.removeprefix(piece))
    ]


def build_lattice(*words):
    return Lattice(TRIE, RaggedArray.of_binary(pa.array(words), np.uint8))


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (generate_text(language, seed, 40), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return train_language_model(
        frame(LABELLED_SCHEMA, [*rows, ("ka lo", None), (None, "dd"), ("123", "ee")]),
        max_texts=30,
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)))
    word_counts = {"ababa": 2, "b": 1, "éab": 3}
    piece_probs = dict(zip(TRIE.pieces, probabilities))
    likelihoods, piece_counts = [], Counter()
    for word, count in word_counts.items():
        paths = [
            (pieces, math.prod(map(piece_probs.get, pieces)))
            for pieces in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for pieces, weight in paths:
            for piece in pieces:
                piece_counts[piece] += count * weight / likelihoods[-1]
    lattice = build_lattice(*word_counts)
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    expected = [piece_counts[piece] for piece in TRIE.pieces]
    assert lattice.expected_counts(
        probabilities, list(word_counts.values())
    ) == pytest.approx(expected)


def test_long_low_probability_word_is_scored_without_truncation_or_underflow():
    length = 1000 * SPAN_BYTES
    log_likelihood = build_lattice("z" * length).log_likelihoods(
        np.full(len(TRIE.pieces), 1e-9)
    )
    assert log_likelihood == pytest.approx((length + 1) * math.log(1e-9))


def test_identifies_language_of_unseen_texts(frame, model):
    rows = [
        (generate_text(language, seed, 8), language)
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    rows += [(text.upper(), language) for text, language in rows]
    rows.append(
        (generate_text("aa", 1, 20_000) + " " + generate_text("bb", 1, 60_000), "bb")
    )
    assert model.languages == list(SYLLABLES)
    predictions = identify_languages(frame(LABELLED_SCHEMA, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_ties_score_low(frame, model):
    texts = None, None, "", " 12 €", "kalo mita"
    df = frame(
        "text STRING, score STRING, found INT", [(text, "x", 1) for text in texts]
    )
    expected = [
        (None, 1, "und", 0.0),
        (None, 1, "und", 0.0),
        ("", 1, "und", 0.0),
        (" 12 €", 1, "und", 0.0),
    ]
    tied_model = model._replace(probabilities=model.probabilities[[0, 0, 0]])
    *undetermined_rows, tied_row = identify_languages(df, tied_model).collect()
    assert undetermined_rows == expected and tied_row == (
        "kalo mita",
        1,
        "aa",
        pytest.approx(1 / 3),
    )


def test_filter_keeps_identified_rows_and_fills_missing_labels(frame, model):
    text = generate_text("bb", 200, 20)
    rows = [
        (text, None),
        (text, "xx"),
        (text, "xx"),
        (None, "aa"),
        ("...", "aa"),
        ("中文 ქართული " * 20, "aa"),
    ]
    assert_rows_equal(
        filter_by_language_score(frame(LABELLED_SCHEMA, rows), model),
        [(text, "bb"), (text, "xx"), (text, "xx")],
    )


def test_handles_empty_input_and_empty_training_set(frame, model):
    assert_rows_equal(identify_languages(frame(LABELLED_SCHEMA), model), [])
    empty_model = train_language_model(frame(LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(frame(LABELLED_SCHEMA, [("ka", None)]), empty_model),
        [("ka", None, "und", 0.0)],
    )
    assert_rows_equal(
        filter_by_language_score(
            frame(LABELLED_SCHEMA, [("ka", None), ("1", None)]), empty_model
        ),
        [("ka", None)],
    )
