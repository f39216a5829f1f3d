"""Mix data sources to target weights by sampling documents with a hash threshold.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by one extra copy of
each document whose hash is below a threshold. The threshold is found by histogram refinement: word counts are summed
by source and hash bucket, and only the bucket where the budget runs out is subdivided. Documents are never sorted,
sources of any size are aggregated map-side, and samples are nested: a larger target selects a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablecook.errors import SettingError
from tablecook.llm.columns import sanitize_text, word_count
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    can_broadcast,
    null_safe_join,
    count_rows_per_key,
    skew_aware_left_join,
)
from tablecook.workspace import ScratchSpace, Workspace

_HASH_BITS = 60
_BUCKET_BITS = 12

# Adds a ``weight`` column to a DataFrame with one row per source.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key ``None`` matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles the weights in ``pattern`` over the sources in code point order, nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        pattern
    )
    return lambda sources: sources.withColumn(
        "weight", lit(list(map(float, pattern)))[index]
    )


def _target_word_counts(sources: DataFrame, share: float, max_epochs: float) -> Column:
    """Allocate target word counts by weight, redistributing any excess over a source's cap to the other sources."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        count, new_scale = sources.agg(
            count_if(is_capped), try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()
        if count == prev_capped_count or new_scale is None:
            return least(cap, scale * weight)
        scale = max(scale, new_scale)
        prev_capped_count = count


class Mix:
    """A sampling plan with the number of copies of each document. A document's size is the word count of its ``text``.

    Null text has size 0, and a null ``source`` is treated as a regular source. Only these two columns and ``doc_id``
    affect the result. Documents are never split, so a source misses its target by at most half a document, counting
    rows with the same id and text as one document. The mix is deterministic for the same rows and ``seed``.

    :param share: total word count of the mix, as a multiple of the corpus word count.
    :param max_epochs: cap on a source's target, as a multiple of its size.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight_fn: WeightFunction,
        share: float,
        max_epochs: float,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 0:
            raise SettingError("a mix's share and epochs cannot be negative")
        workspace = Workspace(documents.sparkSession)
        self._documents = documents
        self._hash = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
        ).alias("hash")
        size = word_count(sanitize_text()).alias("size")
        self._sizes = workspace.keep(
            documents.select("doc_id", "source", size, self._hash)
        ).rows

        with ScratchSpace(documents.sparkSession) as scratch:
            weighted_sources = weight_fn(
                count_rows_per_key(
                    self._sizes, ["source"], F.sum("size").alias("source_size")
                )
            )
            sources, metrics = scratch.keep(
                weighted_sources, weighed=count_if(col("weight") >= 0)
            )
            if metrics["weighed"] < metrics["rows"]:
                raise SettingError("every source needs a weight of 0 or more")
            self._source_count = metrics["rows"]
            sources = sources.withColumn(
                "target", _target_word_counts(sources, share, max_epochs)
            )
            sources = sources.withColumn(
                "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
            sampling_plan = null_safe_join(
                sources, self._thresholds(sources, scratch), ["source"], "left"
            )
            self._sources = workspace.keep(sampling_plan).rows

    def _with_source(self, rows: DataFrame, source_stats: DataFrame) -> DataFrame:
        if can_broadcast(self._source_count):
            return null_safe_join(rows, broadcast(source_stats), ["source"], "left")
        return skew_aware_left_join(rows, source_stats, ["source"])

    def _boundaries(self, pending: DataFrame, shift: int) -> DataFrame:
        """Split each source's ``bucket`` and return the sub-bucket where ``budget`` runs out, with the budget left."""
        is_in_bucket = shiftright("hash", shift + _BUCKET_BITS) == col("bucket")
        matched = self._with_source(self._sizes, pending).where(is_in_bucket)
        histogram = matched.groupBy(
            "source", KEY_ROW_COUNT, "budget", shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("hash"),
            expr("min(hash) = max(hash) AS is_single"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - col("words")
        return histogram.withColumn("budget", col("budget") - preceding_words).where(
            "budget >= 0 AND budget < words"
        )

    def _thresholds(self, sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return ``source`` and hash ``threshold`` for each source whose target is not a whole number of epochs."""
        pending = sources.selectExpr(
            "source",
            KEY_ROW_COUNT,
            "target - epochs * source_size AS budget",
            "0L AS bucket",
        )
        pending = pending.where("budget > 0")
        resolved = []
        for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            boundaries, metrics = scratch.keep(
                self._boundaries(pending, shift), ended=count_if("is_single")
            )
            resolved.append(boundaries.where("is_single"))
            if metrics["ended"] == metrics["rows"]:
                break
            pending = boundaries.where("NOT is_single").select(pending.columns)
        # Include the boundary document if that brings the total closer to the target.
        return reduce(DataFrame.union, resolved).selectExpr(
            "source", "hash + int(2 * budget >= words) AS threshold"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        copies = expr("int(epochs + if(hash < threshold, 1, 0))")
        return self._with_source(rows, self._sources).withColumn("copies", copies)

    def report(self) -> DataFrame:
        """Report ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source``, ``copies`` per row."""
        return self._with_copies(self._sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the corpus rows with all their columns, each repeated once per sampled copy."""
        rows = self._with_copies(
            self._documents.select(struct("*").alias("row"), "source", self._hash)
        )
        return rows.select("row", explode(array_repeat(lit(0), col("copies")))).select(
            "row.*"
        )
