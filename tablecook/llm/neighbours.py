"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is stored with a ranking of its nearest pivots, in a shard of bounded size. One task handles each pair of
query block and shard: it ranks the shard's rows using an inverted index of pivots and computes exact inner products
only for the top fraction of candidates. The fraction to rerank depends on the data, so it is calibrated against a
brute-force search when the index is built.

Indexed vectors are mean-centred for ranking. This shifts all of a query's inner products by the same amount, and
spreads out vectors that would otherwise all point in the same direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    expr,
    forall,
    percentile,
    row_number,
    size,
)

from tablecook.errors import SettingError
from tablecook.llm.arrays import RaggedArray, sizes_to_offsets
from tablecook.llm.permutations import (
    InvertedIndex,
    as_matrix,
    row_norms,
    nearest_pivots,
    select_farthest_pivots,
)
from tablecook.llm.samples import bounded_sample
from tablecook.workspace import Workspace

# Shard small indexes too, so that they are searched in parallel.
_FEWEST_SHARDS, _SMALLEST_SHARD = 8, 4096
_SEARCH_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, depth DOUBLE"


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a permutation index.

    :param pivots: number of pivots. Each vector is indexed under the nearest eighth of them.
    :param sample_rows: number of rows, sampled by hash, from which the pivots are selected.
    :param shard_entries: approximate limit on vector components and postings per task, for rows and for queries.
    :param probe_rows: number of rows whose exact neighbours are found by brute force to calibrate the rerank fraction.
    :param recall: fraction of those neighbours that must be among the reranked rows.
    :param min_reranked: minimum number of rows to rerank per query and shard, as a multiple of ``k``.
    """

    pivots: int = 1024
    sample_rows: int = 4096
    shard_entries: int = 6_000_000
    probe_rows: int = 200
    recall: float = 0.98
    min_reranked: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.pivots < 2**16 or not 0 < self.recall <= 1:
            raise SettingError(
                f"an index has 1 to 65535 pivots, and a recall above 0 and at most 1: {self}"
            )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return vectors.where(is_valid).select(col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _posted(pivot_count: int) -> int:
    return max(1, pivot_count // 8)


def _with_rankings(
    vectors: DataFrame, pivots: np.ndarray, centre: np.ndarray | float = 0.0
) -> DataFrame:
    prefix_length = _posted(len(pivots))

    @arrow_udf("binary")
    def rank_pivots(batch: pa.Array) -> pa.Array:
        ranked = nearest_pivots(
            as_matrix(RaggedArray.of_lists(batch), pivots.shape[1]) - centre,
            pivots,
            prefix_length,
        )
        return RaggedArray(
            ranked.ravel(), sizes_to_offsets(np.full(len(ranked), prefix_length))
        ).to_binary()

    return vectors.withColumn("ranking", rank_pivots("embedding"))


def _unpack_vectors(
    table: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rankings = RaggedArray.of_binary(
        table["ranking"].combine_chunks(), np.uint16
    ).values.reshape(len(table), -1)
    return (
        table["vec_id"].to_numpy(),
        as_matrix(RaggedArray.of_lists(table["embedding"]), dim),
        rankings,
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, largest first, breaking ties by lowest index."""
    cutoff_index = max(0, len(values) - k)
    candidates = np.flatnonzero(
        values >= np.partition(values, cutoff_index)[cutoff_index]
    )
    return candidates[np.argsort(-values[candidates], kind="stable")][:k]


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    pivot_count: int,
    centre: np.ndarray,
    k: int,
    rerank_count: int,
) -> Iterator[tuple]:
    """Yield each query's top ``k`` of ``rerank_count`` candidates, with their depth (candidate rank / shard size)."""
    dim = len(centre)
    ids, matrix, rankings = _unpack_vectors(shard.sort_by("vec_id"), dim)
    inverted_index = InvertedIndex(rankings, pivot_count)
    norms = row_norms(matrix - centre)
    for query_id, vector, ranking in zip(*_unpack_vectors(queries, dim)):
        shortlist = _top_k_indices(
            inverted_index.promise(ranking, norms), rerank_count + 1
        )
        candidates = shortlist[ids[shortlist] != query_id][:rerank_count]
        # Unlike a matrix product, this sums every row in the same order, so equal vectors get identical scores.
        scores = (matrix[candidates] * vector).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k], (
            top_k + 1
        ) / len(ids)


@dataclass(frozen=True)
class PermutationIndex:
    """A searchable index over a DataFrame of ``vec_id`` and ``embedding``, materialized in the shared workspace.

    A row is excluded, both as a query and as a candidate, if its id or vector is null, or if its vector is all zeros
    or has a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by ``vec_id``,
    keeping the lexicographically largest vector. Other columns are ignored.
    """

    rows: DataFrame
    count: int
    centre: np.ndarray
    pivots: np.ndarray
    settings: IndexSettings
    reranked_share: float = 1.0

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, settings: IndexSettings = IndexSettings()
    ) -> PermutationIndex:
        """Index all valid rows and calibrate the rerank fraction to reach the target recall at ``k``."""
        valid_vectors = _filter_valid_vectors(vectors)
        dim = valid_vectors.agg(F.max(size("embedding"))).first()[0]
        sample = RaggedArray.of_lists(
            bounded_sample(valid_vectors, settings.sample_rows).toArrow()["embedding"]
        )
        matrix = (
            as_matrix(sample, dim) if len(sample.sizes) else np.zeros((1, dim or 1))
        )
        centre = matrix.mean(axis=0)
        pivots = select_farthest_pivots(matrix - centre, settings.pivots)

        rows, metrics = Workspace(vectors.sparkSession).keep(
            _with_rankings(_deduplicate_by_id(valid_vectors), pivots, centre)
        )
        exact_index = cls(rows, metrics["rows"], centre, pivots, settings)
        probes = bounded_sample(rows.drop("ranking"), settings.probe_rows)
        exact_neighbours = exact_index._nearest(probes, settings.probe_rows, k)
        rerank_fraction = exact_neighbours.agg(
            percentile("depth", settings.recall)
        ).first()[0]
        return replace(exact_index, reranked_share=rerank_fraction or 1.0)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product, with ties broken by lowest id. The row with the query's
        own ``vec_id`` is excluded. If there are at most ``k`` other rows, all of them are returned.
        """
        valid_queries = _deduplicate_by_id(_filter_valid_vectors(queries))
        return self._nearest(valid_queries, valid_queries.count(), k).drop("depth")

    def measure_recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall at ``k`` of :meth:`search`, measured against a brute-force search."""
        exact = (
            replace(self, reranked_share=1.0)
            .search(queries, k)
            .select("query_id", "vec_id")
        )
        joined = exact.join(self.search(queries, k), ["query_id", "vec_id"], "left")
        return joined.agg(
            expr("coalesce(try_divide(count(rank), count(*)), 1D)")
        ).first()[0]

    def _division(self, query_count: int) -> tuple[int, int]:
        """Return the shard and query block counts. Each row is replicated per block, and each query per shard."""
        pivot_count, dim = self.pivots.shape
        max_rows = max(1, self.settings.shard_entries // (dim + _posted(pivot_count)))
        num_shards = max(
            1,
            math.ceil(self.count / max_rows),
            min(_FEWEST_SHARDS, self.count // _SMALLEST_SHARD),
        )
        return num_shards, max(1, math.ceil(query_count / max_rows))

    def _nearest(self, queries: DataFrame, query_count: int, k: int) -> DataFrame:
        num_shards, num_blocks = self._division(query_count)
        pivot_count = len(self.pivots)
        centre = self.centre
        rerank_fraction = self.reranked_share
        min_rerank_count = self.settings.min_reranked * k

        def distribute(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            bucket_expr = f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}"
            return df.selectExpr(
                "*",
                bucket_expr,
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            )

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2]
            if len(block) and len(shard):
                rerank_count = max(
                    min_rerank_count, k, math.ceil(rerank_fraction * len(shard))
                )
                results += _search_shard(
                    block, shard, pivot_count, centre, k, rerank_count
                )
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score", "depth"],
            )

        query_groups = distribute(
            _with_rankings(queries, self.pivots),
            "block",
            num_blocks,
            "shard",
            num_shards,
        ).groupBy("shard", "block")
        cogrouped = query_groups.cogroup(
            distribute(self.rows, "shard", num_shards, "block", num_blocks).groupBy(
                "shard", "block"
            )
        )
        rank = (
            row_number()
            .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
            .alias("rank")
        )
        ranked = cogrouped.applyInArrow(search, _SEARCH_RESULT_SCHEMA).select(
            "query_id", rank, "vec_id", "score", "depth"
        )
        return ranked.where(col("rank") <= k)
