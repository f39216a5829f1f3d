"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    count_rows_per_key,
    skew_aware_left_join,
)
from tablecook.workspace import ScratchSpace


def _normalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("high"),
        least(src, dst).alias("low"),
        changed.alias("moved"),
    )
    return (
        oriented.where("high <> low")
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one iteration of path compression, preserving connectivity. A node's parent is its smallest lower neighbour.
    Each edge to a parent is redirected to the grandparent, and every other edge to the parents of its endpoints.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
    parents = count_rows_per_key(
        endpoints, ["node"], F.min("below").alias("parent")
    ).where("parent IS NOT NULL")
    for join_key in ("high", "low"):
        edges = skew_aware_left_join(
            edges,
            parents.toDF(join_key, f"{join_key}_parent", KEY_ROW_COUNT),
            [join_key],
        ).drop(KEY_ROW_COUNT)
    is_parent_edge = col("low") == col("high_parent")
    src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    return _normalize_edges(
        edges,
        src,
        coalesce("low_parent", "low"),
        ~is_parent_edge | col("low_parent").isNotNull(),
    )


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to ``least``, the smallest node in its component. The smallest node itself is omitted.

    ``edge_list`` has two columns of node ids. Each iteration roughly halves the length of long paths and is
    materialized in ``scratch``.
    """
    src, dst = map(col, edge_list.columns)
    edges = _normalize_edges(edge_list, src, dst, lit(True))
    while True:
        edges, metrics = scratch.keep(
            _compress_paths(edges.drop("moved")), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select(col("high").alias("node"), col("low").alias("least"))
