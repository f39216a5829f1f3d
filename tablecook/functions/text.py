"""Helpers for parsing delimited lines and sanitizing text for delimited output."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from tablecook.functions.names import column, quote_literal

# Raw files separate fields with U+263A. Values never contain a line feed, carriage return or U+0001.
RAW_SEPARATOR = "☺"
ROW_DELIMITERS = "\n\r\x01"

_QUOTED_FIELD_PATTERN = quote_literal(r'\A"(?:[^"]++|"")++"\z')


def _escape_regex(separator: str) -> str:
    return "".join(
        "\\" + char if char in string.punctuation else char for char in separator
    )


def split_fields(line: Column, separator: str, quoted: bool = False) -> Column:
    """Split a line into fields, including empty ones. An empty line has one field.

    With ``quoted``, a field enclosed in double quotes may contain the separator. The enclosing quotes are
    left for :func:`field_text` to remove. Quotes anywhere else are treated as literal characters.
    """
    separator_pattern = _escape_regex(separator)
    simple_split = split(line, separator_pattern)
    if not quoted:
        return simple_split
    field_pattern = (
        f'(?s)("(?:[^"]++|"")*+"(?={separator_pattern})|.*?){separator_pattern}'
    )
    quote_aware_split = regexp_extract_all(
        concat(line, lit(separator)), lit(field_pattern)
    )
    return when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def has_fields(
    line: Column, min_fields: int, separator: str, quoted: bool = False
) -> Column:
    """Check whether a line has at least ``min_fields`` fields, avoiding a split where possible."""
    if min_fields <= 1:
        return lit(True)
    split_check = size(split_fields(line, separator, quoted)) >= min_fields
    if len(separator) > 1:
        return split_check
    substring_check = octet_length(
        substring_index(line, separator, min_fields - 1)
    ) < octet_length(line)
    return (
        when(line.contains('"'), split_check).otherwise(substring_check)
        if quoted
        else substring_check
    )


def field_text(field: str, quoted: bool) -> str:
    """Build a SQL expression for a field's value: null if empty, and unquoted if ``quoted`` is set.

    Like the type conversions, this uses SQL because building a Column per step is slow for hundreds of fields.
    """
    if not quoted:
        return f"CASE WHEN {field} <> '' THEN {field} END"
    return f"""CASE
        WHEN startswith({field}, '"') AND {field} RLIKE {_QUOTED_FIELD_PATTERN}
            THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} NOT IN ('', '""') THEN {field}
    END"""


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since a delimited file stores both as an empty field."""
    return when(text != "", text)


def strip_row_delimiters(text: Column) -> Column:
    """Remove characters that a raw file reader could interpret as row delimiters."""
    for char in ROW_DELIMITERS:
        text = replace(text, lit(char))
    return text


def map_text_columns(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to every string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(column(name)) for name in string_columns})
