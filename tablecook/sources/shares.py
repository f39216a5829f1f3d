"""Partition predicates for reading a database table in parallel over several connections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from tablecook.sources.connection import ColumnType, Connection

_INTEGER_TYPES = {"TINYINT", "SMALLINT", "INTEGER", "BIGINT"}
_NUMERIC_TYPES = _INTEGER_TYPES | {"DECIMAL", "NUMERIC", "REAL", "FLOAT", "DOUBLE"}
# Ranges are skewed if one partition exceeds this multiple of the average partition size.
_MAX_SKEW_FACTOR = 2


def sql_literal(text: str, column_type: ColumnType) -> str:
    """Format ``text`` as a standard SQL literal that is comparable with a column of ``column_type``."""
    if column_type.name in _NUMERIC_TYPES:
        return f"{Decimal(text):f}"
    return "'" + text.replace("'", "''") + "'"


def build_partition_predicates(
    column: str, splits: Sequence[str], separate_nulls: bool = False
) -> list[str]:
    """Build predicates such that every row matches exactly one. Nulls go to the first partition or to their own.

    A row is assigned by the first split point greater than its value. Repeating all earlier lower bounds keeps
    the partitions disjoint even if the database's collation sorts the split points in a different order.
    """
    if not splits:
        return ["1 = 1"]
    lower_bounds = [f"{column} >= {split}" for split in splits]
    middle = [
        " AND ".join([*lower_bounds[:i], f"{column} < {splits[i]}"])
        for i in range(1, len(splits))
    ]
    lowest = [f"{column} < {splits[0]}", f"{column} IS NULL"]
    return [
        *(lowest if separate_nulls else [" OR ".join(lowest)]),
        *middle,
        " AND ".join(lower_bounds),
    ]


def find_partition_predicates(
    conn: Connection,
    relation: str,
    column: str,
    column_type: ColumnType,
    num_partitions: int,
) -> list[str]:
    """Return up to ``num_partitions`` predicates that split ``relation``. Frequent nulls get their own partition."""
    total, non_null = map(
        int, conn.first_row(f"SELECT COUNT(*), COUNT({column}) FROM {relation}")
    )
    separate_nulls = (
        num_partitions > 2 and 2 * (total - non_null) * num_partitions > total
    )
    splits = (
        _find_split_points(
            conn,
            relation,
            column,
            column_type,
            non_null,
            num_partitions - separate_nulls,
        )
        if non_null
        else []
    )
    return build_partition_predicates(column, splits, separate_nulls)


def _find_split_points(
    conn: Connection,
    relation: str,
    column: str,
    column_type: ColumnType,
    count: int,
    num_partitions: int,
) -> list[str]:
    """Return up to ``num_partitions - 1`` SQL literals that split the ``count`` non-null values of ``column``.

    Numeric and temporal columns use equal-width ranges, which need no sort. If those ranges are skewed (for
    example, by a few rows dated 1900) or the column is text, query the database for quantiles in its own sort
    order. Rows with the same value always go to the same partition.
    """

    def to_literals(splits: Iterable[str]) -> list[str]:
        return [sql_literal(split, column_type) for split in dict.fromkeys(splits)]

    if column_type.name in _NUMERIC_TYPES | {"DATE", "TIMESTAMP"}:
        low, high = conn.first_row(
            f"SELECT MIN({column}), MAX({column}) FROM {relation}"
        )
        splits = to_literals(
            _equal_width_split_points(low, high, column_type, num_partitions)
        )
        count_exprs = ", ".join(
            f"COUNT(CASE WHEN {column} < {split} THEN 1 END)" for split in splits
        )
        cumulative = [
            0,
            *map(int, conn.first_row(f"SELECT {count_exprs} FROM {relation}")),
            count,
        ]
        if (
            max(upper - lower for lower, upper in pairwise(cumulative))
            <= _MAX_SKEW_FACTOR * count / num_partitions
        ):
            return splits
    sorted_query = (
        f"SELECT {column} FROM {relation} WHERE {column} IS NOT NULL ORDER BY {column}"
    )
    offsets = (count * step // num_partitions for step in range(1, num_partitions))
    quantiles = (
        conn.first_row(f"{sorted_query} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY")
        for offset in offsets
    )
    return to_literals(row[0] for row in quantiles if row)


def _equal_width_split_points(
    low: str, high: str, column_type: ColumnType, num_partitions: int
) -> list[str]:
    steps = range(1, num_partitions)
    if column_type.name == "DATE":
        first = date.fromisoformat(low)
        last = date.fromisoformat(high)
        return [str(first + (last - first) * step // num_partitions) for step in steps]
    if column_type.name == "TIMESTAMP":
        start = datetime.fromisoformat(low)
        end = datetime.fromisoformat(high)
        return [
            (start + (end - start) * step // num_partitions).isoformat(" ", "seconds")
            for step in steps
        ]
    splits = (
        Decimal(low) + (Decimal(high) - Decimal(low)) * step / num_partitions
        for step in steps
    )
    return [
        str(int(split)) if column_type.name in _INTEGER_TYPES else f"{split:.12g}"
        for split in splits
    ]
