import pytest
from pyspark.sql.functions import col

from tablecook.llm import fingerprints
from tablecook.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    shingles_of,
    replace_random_words,
)
from tests.support import assert_rows_equal


def collect_estimates(frame, pairs):
    fingerprints_df = frame("a STRING, b STRING", pairs).select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    left, right = col("a"), col("b")
    similarities = fingerprints.estimate_jaccard(
        left, right
    ), fingerprints.estimate_containment(left, right)
    metrics = *similarities, fingerprints.estimate_cardinality(left)
    return fingerprints_df.select(*metrics).collect()


def exact(pair):
    left, right = map(shingles_of, pair)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_small_sets(frame):
    pairs = [
        (
            random_text(seed, 60),
            replace_random_words(random_text(seed, 100), seed, seed),
        )
        for seed in range(8)
    ]
    pairs.append(("A b", "a\nB"))
    assert collect_estimates(frame, pairs) == [
        pytest.approx(exact(pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_close_and_unbiased(frame):
    pairs = [
        (
            random_text(seed, 3000),
            replace_random_words(random_text(seed, 4000), seed, 20 * seed),
        )
        for seed in range(40)
    ]
    errors = [
        (a - x, b - y, c / z - 1)
        for (a, b, c), (x, y, z) in zip(
            collect_estimates(frame, pairs), map(exact, pairs)
        )
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.15, 0.2, 0.35)):
        assert (
            max(map(abs, metric_errors)) < tolerance
            and abs(sum(metric_errors)) / len(pairs) < tolerance / 7
        )


def test_estimates_for_null_and_blank_texts(frame):
    assert collect_estimates(frame, [(None, ""), (" ", "word"), ("word", None)]) == [
        (1, None, 0),
        (0, None, 0),
        (0, 0, 1),
    ]


def test_merged_fingerprints_of_overlapping_chunks_match_full_document(frame):
    words = random_text(1, 50_000).split()
    chunks = [
        (None, " ".join(words[start : start + 5004]))
        for start in range(0, len(words), 5000)
    ]
    full_df = frame(DOCUMENT_SCHEMA, [(None, " ".join(words)), (2, "")])
    columns = "doc_id", fingerprints.fingerprint_to_hex(col("fingerprint"))
    merged_df = merge_fingerprints(
        fingerprint_documents(frame(DOCUMENT_SCHEMA, [*chunks, *chunks, (2, None)])),
        ["doc_id"],
    )
    assert_rows_equal(
        merged_df.select(*columns), fingerprint_documents(full_df).select(*columns)
    )

    split_df = frame(
        "a STRING, b STRING, text STRING",
        [[" ".join(span) for span in (words[:904], words[900:], words)]],
    )
    assert split_df.select(
        fingerprints.union_fingerprints(fingerprint("a"), fingerprint("b"))
        == fingerprint()
    ).first()[0]


def test_handles_empty_input_and_column_name_collision(frame):
    assert_rows_equal(fingerprint_documents(frame(DOCUMENT_SCHEMA)), [])
    assert (
        fingerprint_documents(
            frame("text STRING, fingerprint INT", [(None, 1)] * 2)
        ).collect()
        == [(None, [])] * 2
    )
