"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles, with multi-order prefix filtering.

Document pairs are never materialized as rows, since a single cluster may cover a third of the corpus. Instead,
documents are grouped into size-bounded blocks, within which :mod:`~tablecook.llm.prefix_filter` finds the links:

1. Count shingles, drop documents that share too few, and deduplicate equivalent sets, such as exact copies.
2. Assign each set an *anchor*: the set with the highest commonness that shares a prefix shingle with it. Partition
   each anchor's sets into blocks and self-join each block, including the anchor. Sets connected to the anchor are
   *settled*: they need not be compared with each other, even across blocks. If a large group remains unsettled,
   for example because its anchor is only an excerpt, one of its own sets becomes its new anchor.
3. Split each block into two *cells*, settled and unsettled. Join every pair of cells that shares a prefix shingle
   and passes the length and positional filters. Every link is then either found or implied transitively.
4. Compute connected components from the links. Each block yields fewer links than it has sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablecook.errors import SettingError
from tablecook.llm.arrays import RaggedArray
from tablecook.llm.columns import sanitize_text
from tablecook.llm.components import connected_components
from tablecook.llm.prefix_filter import merge_linked_labels
from tablecook.llm.shared_shingles import shingle_profiles
from tablecook.llm.words import SHINGLE_WORDS
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    count_rows_per_key,
    skew_aware_left_join,
)
from tablecook.session import defaults
from tablecook.workspace import ScratchSpace, Workspace

# Broadcast up to this many duplicate ids to avoid shuffling the texts.
MAX_BROADCAST_IDS = 1_000_000
# Fixed cost added to each set's size, which bounds the number of tiny sets in a block or a task.
_SET_OVERHEAD = 64
# The anchoring attempt limit, and the number of connected, unsettled sets in a block needed to trigger a retry.
# Sets that remain unsettled produce more cell pairs, but no links are lost.
_MAX_ANCHOR_ATTEMPTS = 4
_MIN_ANCHOR_GROUP_SIZE = 8
_NEEDS_NEW_ANCHOR = "NOT is_settled AND blocks > 4"
# Every step is materialized, so its shuffle files can be deleted once it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardSettings:
    """Matching and partitioning settings for the similarity join. Only the first two affect the result.

    :param similarity: the minimum Jaccard similarity (intersection over union) for two sets to be linked.
    :param shingle_words: the number of words per shingle.
    :param orders: the number of global orderings. Candidates must share a prefix shingle under each one.
    :param block_shingles: the approximate number of shingles per block.
    """

    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    orders: int = 3
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.orders, self.block_shingles) < 1
        ):
            raise SettingError(
                f"a similarity lies above 0 and at most at 1, and the rest is positive: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The similarity threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def _build_profiles(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    id_stats = count_rows_per_key(
        texts, ["doc_id"], F.max(octet_length("text")).alias("bytes")
    )
    n_docs, n_bytes, max_rows = id_stats.agg(
        count("*"), F.sum(col("bytes") + _SET_OVERHEAD), F.max(KEY_ROW_COUNT)
    ).first()
    if n_docs and max_rows > 1:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return shingle_profiles(
        texts, n_docs, n_bytes or 0, settings.shingle_words, settings.ratio
    )


def _deduplicate_sets(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per ``twin_key``, with its minimum ``doc_id`` and its ``prefix`` in rarest-first order."""
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "shared", "commonness")
    )
    sets = count_rows_per_key(
        profiles.dropna(subset="twin_key"),
        ["twin_key"],
        F.min("doc_id").alias("doc_id"),
        *first_values,
    )
    numer, denom = similarity.as_integer_ratio()
    prefix = expr(
        f"slice(shared, 1, int(size(shared) + 1 - ({numer} * n_shingles + {denom - 1}) div {denom}))"
    )
    return sets.withColumns({"n_shared": size("shared").cast("long"), "prefix": prefix})


def _assign_anchors(sets: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shared`` and ``anchor`` for each set that shares a prefix shingle with another."""
    rank = struct((-col("commonness")).alias("oddness"), "doc_id")
    postings = sets.select(
        "doc_id", "n_shared", rank.alias("rank"), explode("prefix").alias("shingle")
    )
    leaders = count_rows_per_key(
        postings, ["shingle"], F.min("rank").alias("leader")
    ).where(col(KEY_ROW_COUNT) > 1)
    candidates = skew_aware_left_join(
        postings.drop("rank"), leaders, ["shingle"], where=col("leader").isNotNull()
    )
    return candidates.groupBy("doc_id", "n_shared").agg(
        F.min("leader")["doc_id"].alias("anchor")
    )


def _assign_blocks(anchored: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each anchor's sets into blocks, replicating the anchor (``is_guest``) to blocks that lack it."""
    n_blocks = ceil(F.sum(col("n_shared") + _SET_OVERHEAD) / block_shingles).alias(
        "blocks"
    )
    anchor_stats = count_rows_per_key(
        anchored, ["anchor"], n_blocks, expr("bool_or(doc_id = anchor) AS has_anchor")
    )
    block_id = pmod(xxhash64("doc_id"), "blocks")
    members = skew_aware_left_join(anchored, anchor_stats, ["anchor"]).withColumns(
        {"block": block_id, "is_guest": lit(False)}
    )
    explode_blocks = "explode(sequence(0, blocks - 1)) AS block"
    anchor_rows = anchor_stats.selectExpr(
        "*", "anchor AS doc_id", "0 AS n_shared", explode_blocks, "true AS is_guest"
    )
    replicas = anchor_rows.where(~col("has_anchor") | (col("block") != block_id))
    columns = ["doc_id", "n_shared", "anchor", "block", "blocks", "is_guest"]
    return members.select(columns).union(replicas.select(columns))


def _link_within_blocks(
    blocks: DataFrame, shingle_data: DataFrame, similarity: Fraction, orders: int
) -> DataFrame:
    """Add each set's ``label``, the minimum id connected to it within its block, and ``is_settled`` to ``blocks``."""
    columns = blocks.columns

    def join_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("commonness", "descending"), ("doc_id", "ascending")])
        ids = block["doc_id"].to_numpy()
        sizes = block["n_shingles"].to_numpy()
        labels = merge_linked_labels(
            RaggedArray.of_lists(block["shared"]), sizes, ids, ids, similarity, orders
        )
        is_settled = labels == labels[ids == block["anchor"][0].as_py()]
        return (
            block.select(columns)
            .append_column("label", [labels])
            .append_column("is_settled", [is_settled])
        )

    schema = ", ".join(
        map(" ".join, [*blocks.dtypes, ("label", "BIGINT"), ("is_settled", "BOOLEAN")])
    )
    return (
        blocks.join(shingle_data, "doc_id")
        .groupBy("anchor", "block")
        .applyInArrow(join_block, schema)
    )


def _with_next_anchor(members: DataFrame) -> DataFrame:
    """Assign unsettled ``members`` a ``next_anchor`` from their anchor's largest unsettled group, if large enough."""
    group_sizes = members.where(_NEEDS_NEW_ANCHOR).groupBy("anchor", "label").count()
    largest_groups = group_sizes.groupBy("anchor").agg(
        F.max(struct("count", "label")).alias("largest"),
        F.sum("count").alias(KEY_ROW_COUNT),
    )
    should_reassign = ~col("is_settled") & (
        col("largest.count") >= _MIN_ANCHOR_GROUP_SIZE
    )
    next_anchor = when(should_reassign, col("largest.label")).alias("next_anchor")
    return skew_aware_left_join(members, largest_groups, ["anchor"]).select(
        *members.columns, next_anchor
    )


def _resolve_blocks(
    anchored: DataFrame,
    shingle_data: DataFrame,
    settings: JaccardSettings,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the final block assignments, with the attempt number included in ``anchor``, and the intra-block links."""
    assignments, links = [], []
    for attempt in range(1, _MAX_ANCHOR_ATTEMPTS + 1):
        joined = _link_within_blocks(
            _assign_blocks(anchored, settings.block_shingles),
            shingle_data,
            settings.ratio,
            settings.orders,
        )
        labelled, metrics = scratch.keep(joined, open=count_if(expr(_NEEDS_NEW_ANCHOR)))
        members = labelled.where(~col("is_guest"))
        n_reassigned = 0
        if metrics["open"] and attempt < _MAX_ANCHOR_ATTEMPTS:
            next_anchors, metrics = scratch.keep(
                _with_next_anchor(members), moving=count("next_anchor")
            )
            members = next_anchors.where("next_anchor IS NULL").drop("next_anchor")
            n_reassigned = metrics["moving"]
            anchored = next_anchors.selectExpr(
                "doc_id", "n_shared", "next_anchor AS anchor"
            ).dropna()
        links.append(labelled.select("doc_id", "label"))
        assignments.append(
            members.withColumn(
                "anchor", struct(lit(attempt).alias("attempt"), "anchor")
            )
        )
        if not n_reassigned:
            break
    return reduce(DataFrame.union, assignments), reduce(DataFrame.union, links)


def _cell_struct(anchor: Column, block: Column, is_settled: Column) -> Column:
    return struct(
        anchor.alias("anchor"), block.alias("block"), is_settled.alias("is_settled")
    )


def _cell_pairs(members: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return cross-block cell pairs that may contain a non-redundant link, as two-element ``cells`` arrays."""
    numer, denom = similarity.as_integer_ratio()
    # Treat all settled cells of an anchor as a single unit until the pairs have been generated.
    unit = "struct(anchor, is_settled, if(is_settled, 0, block) AS first, if(is_settled, blocks - 1, block) AS last)"
    postings = members.join(sets.drop("n_shared"), "doc_id").selectExpr(
        f"{unit} AS unit",
        "n_shingles",
        "n_shared",
        "posexplode(prefix) AS (position, shingle)",
    )
    # Positional filter: the size of the largest set this one can match if this is their first common shingle.
    max_match_size = expr(
        f"(n_shared - position) * {numer + denom} div {numer} - n_shingles"
    )
    units = postings.groupBy("shingle", "unit").agg(
        F.min("n_shingles").alias("size"),
        F.max(max_match_size).alias("reach"),
        F.max(max_match_size - col("n_shingles")).alias("slack"),
    )
    join_condition = expr("""
        one.shingle = other.shingle AND one.unit <> other.unit
        AND one.size <= other.reach AND other.size <= one.reach AND one.slack + other.slack >= 0
    """)
    candidates = (
        units.where("slack >= 0")
        .alias("one")
        .join(units.alias("other"), join_condition)
    )
    ordered_pair = (
        "least(one.unit, other.unit) AS one",
        "greatest(one.unit, other.unit) AS other",
    )
    pairs = candidates.selectExpr(*ordered_pair).distinct()
    for side in ("one", "other"):
        exploded = pairs.withColumn(
            "block", explode(sequence(f"{side}.first", f"{side}.last"))
        ).hint("rebalance")
        pairs = exploded.withColumn(
            side,
            _cell_struct(
                col(f"{side}.anchor"), col("block"), col(f"{side}.is_settled")
            ),
        )
    cross_block_pairs = pairs.where(
        "one.anchor <> other.anchor OR one.block <> other.block"
    )
    return cross_block_pairs.selectExpr("array(one, other) AS cells")


def _link_across_cells(
    cell_pairs: DataFrame,
    members: DataFrame,
    shingle_data: DataFrame,
    similarity: Fraction,
    orders: int,
) -> DataFrame:
    """Return the pairs of labels connected by links between paired cells."""

    def join_cells(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("commonness", "descending"), ("doc_id", "ascending")])
        sizes, labels, sides = (
            cells[name].to_numpy() for name in ("n_shingles", "label", "side")
        )
        new_labels = merge_linked_labels(
            RaggedArray.of_lists(cells["shared"]),
            sizes,
            labels,
            sides,
            similarity,
            orders,
        )
        changed_labels, indices = np.unique(
            labels[labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "doc_id": changed_labels,
                "label": new_labels[labels != new_labels][indices],
            }
        )

    sides = cell_pairs.selectExpr("cells", "posexplode(cells) AS (side, cell)").select(
        "cells", "side", "cell.*"
    )
    cell_members = sides.join(members, ["anchor", "block", "is_settled"]).select(
        "cells", "side", "doc_id", "label"
    )
    return (
        cell_members.join(shingle_data, "doc_id")
        .groupBy("cells")
        .applyInArrow(join_cells, "doc_id BIGINT, label BIGINT")
    )


def _find_spanning_links(
    sets: DataFrame, settings: JaccardSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return links between sets that yield the same connected components as the full similarity graph."""
    similarity = settings.ratio
    orders = settings.orders
    shingle_data = sets.select("doc_id", "n_shingles", "commonness", "shared")
    members, links = _resolve_blocks(
        scratch.keep(_assign_anchors(sets)).rows, shingle_data, settings, scratch
    )
    cell_pairs, metrics = scratch.keep(_cell_pairs(members, sets, similarity))
    if not metrics["rows"]:
        return links
    return links.union(
        scratch.keep(
            _link_across_cells(cell_pairs, members, shingle_data, similarity, orders)
        ).rows
    )


def near_duplicate_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Texts are shingled as in :func:`~tablecook.llm.words.shingle_sets`. Null texts and texts without words have an
    empty set and match nothing. Rows with the same ``doc_id`` count as one document with the maximum text, and
    rows with a null ``doc_id`` are dropped. Other columns are ignored. Shingles are compared by their 64-bit hashes.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch, defaults(spark, _SHUFFLE_CLEANUP_CONF):
        profiles = scratch.keep(_build_profiles(documents, settings)).rows
        sets = scratch.keep(_deduplicate_sets(profiles, settings.ratio)).rows
        components = connected_components(
            _find_spanning_links(sets, settings, scratch), scratch
        )

        set_groups = sets.join(components, col("doc_id") == col("node"), "left")
        set_groups = set_groups.select(
            "twin_key", coalesce("least", "doc_id").alias("component_id"), KEY_ROW_COUNT
        )
        sizes = profiles.select("doc_id", "n_shingles", "twin_key")
        is_singleton = col("twin_key").isNull()
        grouped = skew_aware_left_join(
            sizes.where(~is_singleton), set_groups, ["twin_key"]
        ).select("doc_id", "n_shingles", "component_id")
        return (
            Workspace(spark)
            .keep(
                grouped.union(
                    sizes.where(is_singleton).select("doc_id", "n_shingles", "doc_id")
                )
            )
            .rows
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep only the document with the minimum ``doc_id`` in each near-duplicate group, preserving all columns.

    Texts without words and rows with a null ``doc_id`` are kept. Rows with the same ``doc_id`` are deduplicated
    to a single row with the maximum text.
    """
    groups = near_duplicate_groups(documents, settings)
    duplicate_ids = groups.where("doc_id <> component_id").select("doc_id")
    n_duplicates, n_distinct_ids = groups.agg(
        expr("count_if(doc_id <> component_id)"), count("*")
    ).first()
    has_id = col("doc_id").isNotNull()
    docs_with_id = documents.where(has_id)
    if docs_with_id.count() > n_distinct_ids:
        max_text_row = max_by(
            struct("*"), struct(sanitize_text(), xxhash64(to_json(struct("*"))))
        )
        docs_with_id = (
            docs_with_id.groupBy("doc_id")
            .agg(max_text_row.alias("row"))
            .select("row.*")
        )
    duplicate_ids = (
        broadcast(duplicate_ids) if n_duplicates <= MAX_BROADCAST_IDS else duplicate_ids
    )
    return documents.where(~has_id).unionByName(
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
    )
