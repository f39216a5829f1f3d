"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards of bounded size, each with roughly the same length distribution as the corpus.
Each shard is bin-packed by :mod:`~tablecook.llm.bins`. Sharding wastes less than one sequence per shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tablecook.errors import SettingError
from tablecook.llm.arrays import RaggedArray, sizes_to_offsets
from tablecook.llm.bins import best_fit, reduce_by_dominance
from tablecook.workspace import Workspace

PIECES_PER_SHARD = 25_000
PLACEMENT_COLUMNS = ("sequence_id", "offset", "is_fixed")


def _pack_shard(shard: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    shard = shard.sort_by([("length", "ascending"), ("row_id", "ascending")])
    fixed_bins, remaining = reduce_by_dominance(shard["length"].to_pylist(), capacity)
    bins = RaggedArray.of_lists(
        pa.array(fixed_bins + best_fit(remaining, capacity), pa.list_(pa.int64()))
    )
    # Pieces of equal length are interchangeable, so match pieces to bin slots in length order.
    slots = np.argsort(bins.values, kind="stable")
    bin_ids = bins.owners()[slots]
    cumulative_lengths = sizes_to_offsets(bins.values)
    return pa.table(
        {
            "row_id": shard["row_id"],
            "sequence_id": bin_ids * num_shards + shard["share"][0].as_py(),
            "offset": cumulative_lengths[slots]
            - cumulative_lengths[bins.offsets[bin_ids]],
            "is_fixed": bin_ids < len(fixed_bins),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, share_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``is_fixed`` is true for sequences built by dominance reduction rather than best fit. Every row, including
    duplicates, gets its own slot and keeps its other columns; existing columns with these three names are overwritten.
    Only lengths are sent to the packing tasks. A ``length`` that is null or outside 1 to ``capacity`` raises an error.
    """
    input_df = pieces.drop(*PLACEMENT_COLUMNS)
    # Materialize the ids before using them, so that a task retry cannot change them.
    with_ids = input_df.select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("row_id")
    )
    has_valid_length = col("piece.length").between(1, capacity)
    stored, metrics = Workspace(pieces.sparkSession).keep(
        with_ids, fitting=count_if(has_valid_length)
    )
    if metrics["fitting"] < metrics["rows"]:
        raise SettingError(
            f"{metrics['rows'] - metrics['fitting']} pieces have no length from 1 to {capacity}"
        )

    num_shards = max(1, math.ceil(metrics["rows"] / share_pieces))
    items = stored.selectExpr(
        "row_id",
        "bigint(piece.length) AS length",
        f"pmod(xxhash64(row_id), {num_shards}) AS share",
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, num_shards)

    schema = "row_id BIGINT, sequence_id BIGINT, offset BIGINT, is_fixed BOOLEAN"
    placements = items.groupBy("share").applyInArrow(pack, schema)
    return stored.join(placements, "row_id").select("piece.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id``, collecting ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("pieces.doc_id AS doc_ids"),
            expr("pieces.offset AS offsets"),
        )
    )
