"""Tests that results stay exact when every input task fails once and emits its rows in a different order on retry."""

import pytest
from pyspark import TaskContext

from tablecook.llm.jaccard import near_duplicate_groups
from tablecook.llm.queries import build_packing_plan, build_training_mix
from tests.llm.support import DOCUMENT_SCHEMA, random_text
from tests.support import assert_rows_equal

ROWS = [
    (doc_id, random_text(doc_id % 40, 30), f"source {doc_id % 3}")
    for doc_id in range(100)
]


@pytest.fixture
def documents(frame):
    return frame(f"{DOCUMENT_SCHEMA}, source STRING", ROWS).coalesce(2)


@pytest.fixture
def flaky(documents):
    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        yield from (batch[::-1] if is_retry else batch for batch in batches)
        if not is_retry:
            raise OSError("lost on purpose")

    return documents.mapInArrow(fail_first_attempt, documents.schema)


def test_documents_are_counted_and_grouped_once_after_retry(flaky):
    assert_rows_equal(
        near_duplicate_groups(flaky), [(doc_id, 26, doc_id % 40) for doc_id, *_ in ROWS]
    )


def test_mix_is_unchanged_and_packed_positions_are_unique_after_retry(documents, flaky):
    packed_rows = build_packing_plan(build_training_mix(flaky).documents()).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in packed_rows],
        build_training_mix(documents).documents().select("doc_id"),
    )
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
