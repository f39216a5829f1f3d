import math

import numpy as np
import pytest

from tablecook.llm.neighbours import IndexSettings, PermutationIndex
from tablecook.llm.permutations import InvertedIndex
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_inverted_index_computes_spearman_footrule_distance():
    rng = np.random.default_rng(1)
    rankings = np.array([rng.permutation(12)[:4] for _ in range(30)], np.uint16)
    ranks = np.array(
        [
            [[*ranking, pivot].index(pivot) for pivot in range(12)]
            for ranking in rankings
        ]
    )
    assert (
        InvertedIndex(rankings, 12).footrule(rankings[0]).tolist()
        == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "off centre"])
def test_search_has_high_recall_while_reranking_a_fraction_of_rows(frame, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    norms = rng.lognormal(size=(3000, 1))
    matrix = {
        "sphere": matrix,
        "uneven lengths": matrix * norms,
        "off centre": matrix + 0.3,
    }[shape]
    vectors_df = frame(VECTORS_SCHEMA, enumerate(matrix.tolist()))
    index = PermutationIndex.build(
        vectors_df, 10, IndexSettings(pivots=256, shard_entries=56_000)
    )
    results = index.search(vectors_df.where("vec_id % 2 = 0"), 10).collect()

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    top_k_cutoffs = np.sort(scores, axis=1)[:, -10]
    assert len(results) == 15_000 and index.reranked_share < 0.3
    assert np.allclose(
        [row.score for row in results],
        [scores[row.query_id, row.vec_id] for row in results],
        rtol=1e-12,
    )
    assert (
        np.mean(
            [
                scores[row.query_id, row.vec_id] >= top_k_cutoffs[row.query_id]
                for row in results
            ]
        )
        >= 0.95
    )


def test_search_handles_invalid_rows_ties_and_fewer_than_k_candidates(frame):
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        [0.0, 0.0],
        [],
        None,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = frame(f"{VECTORS_SCHEMA}, score INT", [(*row, 0) for row in rows])
    index = PermutationIndex.build(vectors_df, 20)
    queries_df = vectors_df.where("vec_id = 0 OR vec_id >= 10")
    assert_rows_equal(
        index.search(queries_df, 20),
        [(0, 1, 1, 5.0), (0, 2, 2, 4.0), (0, 3, 3, 4.0), (0, 4, 4, -1.0)],
    )
    assert index.measure_recall(queries_df, 2) == 1


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(frame):
    matrix = np.random.default_rng(3).normal(size=(900, 8))
    matrix[::3] = 2
    vectors_df = frame(VECTORS_SCHEMA, enumerate(matrix.tolist()))
    result_df = PermutationIndex.build(vectors_df, 3).search(
        vectors_df.where("vec_id = 3"), 3
    )
    assert_rows_equal(result_df, [(3, 1, 0, 32.0), (3, 2, 6, 32.0), (3, 3, 9, 32.0)])


def test_empty_index_returns_no_neighbours(frame):
    assert_rows_equal(
        PermutationIndex.build(frame(VECTORS_SCHEMA), 5).search(
            frame(VECTORS_SCHEMA, [(1, [1.0, 2.0])]), 5
        ),
        [],
    )
