"""Tests for the built-in queries and the corpus pipeline against the sample tables."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tablecook.llm import queries
from tablecook.llm.neighbours import PermutationIndex
from tablecook.llm.pii import detect_pii
from tablecook.sources.tables import read_table
from tablecook.workspace import Workspace
from tests.support import assert_rows_equal, get_data_dir, data_folders


def test_language_prediction_accuracy_on_held_out_documents(spark):
    labels = dict(
        read_table(spark, str(get_data_dir()), "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.language_predictions(spark, str(get_data_dir())).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_permutation_index_has_high_recall_on_embeddings(spark):
    embeddings_df = read_table(spark, str(get_data_dir("sf0.1")), "embeddings")
    index = PermutationIndex.build(embeddings_df, queries.NUM_NEIGHBOURS)
    assert index.reranked_share < 0.3
    assert (
        index.measure_recall(
            embeddings_df.where("vec_id % 20 = 0"), queries.NUM_NEIGHBOURS
        )
        > 0.95
    )


def test_each_pipeline_stage_transforms_its_input(spark):
    data_dir = str(data_folders()[-1])
    workspace = Workspace(spark)
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(workspace.keep(stage(spark, stage_dfs[-1], data_dir)).rows)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    source, identified, deduplicated, masked, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert all(row.text for row in identified) and len(identified) > 0.99 * sum(
        bool(row.text) for row in source
    )
    assert set(deduplicated) < set(identified) and len(deduplicated) == len(
        {row.text for row in deduplicated}
    )
    assert_rows_equal(
        [(row.doc_id,) for row in masked], [(row.doc_id,) for row in deduplicated]
    )
    assert (
        set(masked) != set(deduplicated)
        and detect_pii(stage_dfs[3]).where("size(spans) > 0").isEmpty()
    )
    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2}
    assert sum(row.n_chars for row in mixed) / sum(
        row.n_chars for row in masked
    ) == pytest.approx(1.5, abs=0.05)
    assert_rows_equal(
        [(row.doc_id,) for row in packed if row.piece == 0],
        [(row.doc_id,) for row in mixed],
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    read_table(spark, str(get_data_dir()), "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
