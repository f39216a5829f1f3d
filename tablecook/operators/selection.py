"""Predicates for selecting the tables to load from a manifest or a data dictionary."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, lower, when

from tablecook.functions.names import column
from tablecook.operators.dictionary import TABLE_KEY_COLUMNS


def matches_condition(condition: str) -> Column:
    """Match rows that satisfy a SQL condition."""
    return expr(condition)


def equals_ignore_case(column_name: str, value: str) -> Column:
    """Match rows where the column equals ``value``, ignoring case."""
    return isin_ignore_case(column_name, [value])


def isin_ignore_case(column_name: str, values: Iterable[str]) -> Column:
    """Match rows where the column is one of ``values``, ignoring case."""
    return lower(column(column_name)).isin([value.lower() for value in values])


def matches_any(column_name: str, patterns: Iterable[str]) -> Column:
    """Match rows where the column contains a match for any regex in ``patterns``, ignoring case."""
    return reduce(
        or_,
        (column(column_name).rlike(f"(?iu){pattern}") for pattern in patterns),
        lit(False),
    )


def picked_tables(dictionary: DataFrame, selectors: Mapping[str, Column]) -> DataFrame:
    """Return one row per ``selector`` and table with at least one matching dictionary row, in a single scan."""
    matched_selectors = array(
        *(when(predicate, name) for name, predicate in selectors.items())
    )
    matches = dictionary.select(
        explode(matched_selectors).alias("selector"), *TABLE_KEY_COLUMNS
    )
    return matches.where(col("selector").isNotNull()).distinct()
