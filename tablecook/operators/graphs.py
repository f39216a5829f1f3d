"""Iterative graph traversal for row hierarchies, foreign key dependencies and dataset lineage.

Each iteration is an equi-join over all groups at once, so one very large group is not a bottleneck. Its
result is checkpointed to shared storage, which truncates the query plan and lets the next iteration survive
executor loss. Intermediate checkpoints are deleted once the final result is stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    salted_inner_join,
    is_hot_key,
    null_safe_join,
    count_rows_per_key,
    skew_aware_left_join,
    anti_join,
)
from tablecook.workspace import ScratchSpace, Workspace

# Cap path lengths, which double on every iteration around a cycle. No acyclic path is this long.
_MAX_PATH_LENGTH = 2**31 - 1


@dataclass(frozen=True)
class _IterationState:
    """Edges checkpointed after an iteration. Open (unresolved) edges reference their target by ``pointer``."""

    links: DataFrame
    is_open: Column
    pointer: list[str]
    open_count: int

    @classmethod
    def store(
        cls,
        scratch: ScratchSpace,
        edges: DataFrame,
        is_open: Column,
        join_keys: list[str],
    ) -> _IterationState:
        checkpointed, metrics = scratch.keep(edges, open=count_if(is_open))
        return cls(checkpointed, is_open, join_keys, metrics["open"])

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Left join each open edge to its target node."""
        open_edges = self.links.where(self.is_open)
        if not is_hot_key(self.open_count):
            return null_safe_join(open_edges, nodes, self.pointer, "left")
        hot_keys = count_rows_per_key(open_edges, self.pointer).where(
            is_hot_key(col(KEY_ROW_COUNT))
        )
        return skew_aware_left_join(
            open_edges,
            nodes,
            self.pointer,
            weighed=null_safe_join(hot_keys, nodes, self.pointer, "left"),
        )


def tree_depths(
    df: DataFrame, group_keys: Sequence[str], node_column: str, parent_column: str
) -> DataFrame:
    """Return each node's ``status`` within its group, plus ``root_id`` and ``depth`` for ``rooted`` nodes.

    A node is ``orphaned`` if an ancestor is missing, and ``cyclic`` if its parent chain enters a cycle.
    A node with multiple rows uses its minimum parent. Each iteration applies pointer jumping: an open node
    takes its target's pointer, so a chain of length n resolves in about log2(n) iterations.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        return (
            Workspace(df.sparkSession)
            .keep(_compute_depths(df, group_keys, node_column, parent_column, scratch))
            .rows
        )


def _compute_depths(
    df: DataFrame,
    group_keys: Sequence[str],
    node_column: str,
    parent_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    parents = (
        df.where(col(node_column).isNotNull())
        .groupBy(*group_keys, node_column)
        .agg(F.min(parent_column).alias("parent"))
    )
    is_root = col("parent").isNull()
    is_open = col("status").isNull()
    initial_edges = parents.select(
        *group_keys,
        node_column,
        when(is_root, "rooted").alias("status"),
        coalesce("parent", node_column).alias("pointer"),
        (~is_root).cast("long").alias("depth"),
    )
    join_keys = [*group_keys, "pointer"]
    state = _IterationState.store(scratch, initial_edges, is_open, join_keys)
    resolved_dfs: list[DataFrame] = []
    while state.open_count:
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, state.links)
        next_edges = state.follow(
            all_nodes.toDF(*join_keys, "next_status", "next_pointer", "next_depth")
        ).select(
            *group_keys,
            node_column,
            when(col("next_depth").isNull(), "orphaned")
            .otherwise(col("next_status"))
            .alias("status"),
            col("next_pointer").alias("pointer"),
            (col("depth") + col("next_depth")).alias("depth"),
        )
        resolved_dfs.append(state.links.where(~is_open))
        previous_state = state
        state = _IterationState.store(scratch, next_edges, is_open, join_keys)
        if state.open_count == previous_state.open_count:
            break

    is_rooted = col("status") == "rooted"
    return reduce(DataFrame.unionByName, resolved_dfs, state.links).select(
        *group_keys,
        node_column,
        coalesce("status", lit("cyclic")).alias("status"),
        when(is_rooted, col("pointer")).alias("root_id"),
        when(is_rooted, col("depth")).cast("int").alias("depth"),
    )


def compute_load_levels(
    nodes: DataFrame, edges: DataFrame, group_keys: Sequence[str], node_column: str
) -> DataFrame:
    """Return ``load_level`` (the longest dependency chain's length) and ``blocked`` per group and node.

    A node that is in a cycle or depends on one is blocked and has no level. ``edges`` lists dependencies in
    its ``needs`` column. Each edge is weighted by the length of the path it represents, and a null target
    marks a resolved path. Each iteration resolves edges to resolved nodes and bypasses nodes with a single
    open edge, which halves long chains without increasing the number of open edges.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        return (
            Workspace(nodes.sparkSession)
            .keep(_compute_levels(nodes, edges, group_keys, node_column, scratch))
            .rows
        )


def _compute_levels(
    nodes: DataFrame,
    edges: DataFrame,
    group_keys: Sequence[str],
    node_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    null_node = lit(None).cast(nodes.schema[node_column].dataType)
    is_open = col("needs").isNotNull()

    def keep_longest_paths(paths: DataFrame) -> DataFrame:
        length = least(F.max("length"), lit(_MAX_PATH_LENGTH)).cast("long")
        return paths.groupBy(*group_keys, node_column, "needs").agg(
            length.alias("length")
        )

    def summarize_nodes(paths: DataFrame) -> DataFrame:
        return paths.groupBy(*group_keys, node_column).agg(
            count("needs").alias("open_links"),
            F.max(when(~is_open, col("length"))).alias("level"),
            F.max("needs").alias("onward"),
            F.max(when(is_open, col("length"))).alias("onward_length"),
        )

    def extend_path(target: Column, extra_length: Column) -> Column:
        return struct(
            target.alias("needs"), (col("length") + extra_length).alias("length")
        )

    resolved_path = extend_path(null_node, col("level"))
    extended_paths = (
        when(col("open_links") == 0, array(resolved_path))
        .when(
            col("open_links") == 1,
            array(resolved_path, extend_path(col("onward"), col("onward_length"))),
        )
        .otherwise(array(extend_path(col("needs"), lit(0))))
    )
    initial_edges = nodes.select(
        *group_keys, node_column, null_node.alias("needs"), lit(0).alias("length")
    ).unionByName(
        edges.select(*group_keys, node_column, "needs", lit(1).alias("length"))
    )
    join_keys = [*group_keys, "needs"]
    state = _IterationState.store(
        scratch, keep_longest_paths(initial_edges), is_open, join_keys
    )
    while state.open_count:
        joined = state.follow(
            summarize_nodes(state.links).withColumnRenamed(node_column, "needs")
        )
        next_edges = joined.select(
            *group_keys, node_column, inline(extended_paths)
        ).unionByName(state.links.where(~is_open))
        previous_state = state
        state = _IterationState.store(
            scratch, keep_longest_paths(next_edges), is_open, join_keys
        )
        if state.open_count == previous_state.open_count:
            break

    is_blocked = col("open_links") > 0
    level = when(~is_blocked, col("level")).cast("int")
    return summarize_nodes(state.links).select(
        *group_keys, node_column, level.alias("load_level"), is_blocked.alias("blocked")
    )


def find_reachable_nodes(
    start_nodes: DataFrame,
    edges: DataFrame,
    group_keys: Sequence[str],
    node_column: str,
) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them, with the minimum ``distance`` in hops.

    ``edges`` lists each node's dependencies within its group in ``needs``. Other columns of ``start_nodes`` are
    passed through. Distances are computed once per distinct start node and joined to the input rows at the end.
    """
    with ScratchSpace(start_nodes.sparkSession) as scratch:
        origins = scratch.keep(
            start_nodes.distinct().withColumnRenamed(node_column, "_origin")
        ).rows
        edges = scratch.keep(
            edges.select(*group_keys, node_column, "needs").distinct()
        ).rows
        paths = scratch.keep(
            _compute_distances(
                origins.select(*group_keys, "_origin").distinct(),
                edges,
                group_keys,
                node_column,
                scratch,
            )
        ).rows
        reachable = salted_inner_join(origins, paths, [*group_keys, "_origin"])
        min_distances = reachable.groupBy(*start_nodes.columns).agg(
            F.min("distance").alias("distance")
        )
        return Workspace(start_nodes.sparkSession).keep(min_distances).rows


def _compute_distances(
    origins: DataFrame,
    edges: DataFrame,
    group_keys: Sequence[str],
    node_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute ``distance`` from each ``_origin`` by breadth-first search, checkpointing only each new frontier."""
    path_keys = [*group_keys, "_origin", node_column]
    levels = [origins.withColumns({node_column: col("_origin"), "distance": lit(0)})]
    while True:
        visited = reduce(DataFrame.unionByName, levels)
        successors = (
            levels[-1]
            .join(edges, [*group_keys, node_column])
            .select(*group_keys, "_origin", col("needs").alias(node_column))
        )
        unvisited = anti_join(successors.distinct(), visited, path_keys)
        frontier, metrics = scratch.keep(
            unvisited.withColumn("distance", lit(len(levels)))
        )
        if not metrics["rows"]:
            return visited
        levels.append(frontier)
