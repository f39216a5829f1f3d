"""Parse raw lines into cooked rows: map fields to catalog columns, keep the latest versions and cast types."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tablecook.functions.names import column
from tablecook.functions.text import field_text, has_fields, split_fields
from tablecook.operators.keys import KEY_ROW_COUNT, is_hot_key, count_rows_per_key
from tablecook.operators.typed import cast_to_cooked_type, parse_source_value
from tablecook.operators.versions import get_latest_per_key
from tablecook.plans.cooking import CookSpec, FeedLayout, CookRules
from tablecook.sources.paths import SharedPath
from tablecook.workspace import materialize_rows

# The legacy rules compare a null version as this string, which sorts after every digit.
LEGACY_NULL_VERSION = "None"


def has_all_fields(layout: FeedLayout) -> Column:
    """Check whether ``line_text`` has every field listed in the catalog. Extra fields are allowed."""
    return has_fields(col("line_text"), layout.width, layout.separator, layout.quoted)


def get_short_lines(
    lines: DataFrame, layout: FeedLayout, *passthrough: str
) -> DataFrame:
    """Return the lines with too few fields, along with their source file paths."""
    return lines.where(~has_all_fields(layout)).select(
        "file_path", "line_text", *passthrough
    )


def _fields(layout: FeedLayout) -> Column:
    # Exploding a single-element array keeps Spark from re-evaluating the split inside a filter.
    return explode(
        array(split_fields(col("line_text"), layout.separator, layout.quoted))
    ).alias("_fields")


def _field_texts(layout: FeedLayout) -> list[Column]:
    positions = layout.places.items()
    return [
        expr(field_text(f"get(_fields, {position})", layout.quoted)).alias(name)
        for name, position in positions
    ]


def bind_fields(
    lines: DataFrame, layout: FeedLayout, **passthrough: Column
) -> DataFrame:
    """Map fields to catalog columns by position, as strings. Short lines are dropped; empty fields become null.

    :param passthrough: additional columns to carry over from ``lines``.
    """
    split_df = lines.select(
        *(value.alias(name) for name, value in passthrough.items()), _fields(layout)
    )
    return split_df.where(size("_fields") >= layout.width).select(
        *passthrough, *_field_texts(layout)
    )


def with_key_and_version(
    parsed_df: DataFrame, layout: FeedLayout, rules: CookRules, prefix: str = "_"
) -> tuple[DataFrame, list[str], str]:
    """Add the deduplication columns for ``rules``. Return the DataFrame and its key and version column names."""
    key_col = f"{prefix}key"
    version_col = f"{prefix}version"
    version_entry = layout.find(layout.version)
    if rules != CookRules.LEGACY:
        return (
            parsed_df.withColumn(
                version_col, parse_source_value(version_entry, layout.date_format)
            ),
            layout.key_names,
            version_col,
        )
    composite_key = concat_ws(
        ",", *(coalesce(column(name), lit("")) for name in layout.key_names)
    )
    version_text = coalesce(column(version_entry.name), lit(LEGACY_NULL_VERSION))
    return (
        parsed_df.withColumns({key_col: composite_key, version_col: version_text}),
        [key_col],
        version_col,
    )


def get_latest_lines(
    parsed_df: DataFrame,
    layout: FeedLayout,
    rules: CookRules,
    group_cols: Sequence[str] = (),
    weighed: DataFrame | None = None,
) -> DataFrame:
    """Return the parsed lines with the highest version per key within each ``group_cols`` group.

    All lines are kept if the layout has no keys or no version column.
    """
    if not layout.deduplicates:
        return parsed_df
    keyed_df, keys, version_col = with_key_and_version(parsed_df, layout, rules)
    return get_latest_per_key(
        keyed_df, [*group_cols, *keys], version_col, weighed
    ).select(*map(column, parsed_df.columns))


def cooked_columns(spec: CookSpec) -> list[Column]:
    """Return the table's columns as expressions over parsed lines, with the partition column last.

    Tables cooked by folder take the partition value from ``_folder``, as a string.
    """
    layout = spec.layout
    columns = [
        cast_to_cooked_type(entry, spec.rules, layout.date_format)
        for entry in spec.data_columns
    ]
    if spec.partition is None:
        return columns
    if spec.by_folder:
        partition = col("_folder")
    elif spec.typed_partition:
        partition = cast_to_cooked_type(
            spec.typed_partition, spec.rules, layout.date_format
        )
    elif excluded_entry := layout.find(spec.partition):
        partition = column(excluded_entry.name)
    else:
        partition = lit(None).cast("string")
    return [*columns, partition.alias(spec.partition)]


def cook_lines(
    lines: DataFrame, spec: CookSpec, weighed: DataFrame | None = None
) -> DataFrame:
    """Convert data lines to cooked table rows. ``weighed`` holds their precomputed hot keys, if available."""
    passthrough = {"_folder": col("folder_value")} if spec.by_folder else {}
    parsed_df = bind_fields(lines, spec.layout, **passthrough)
    latest_df = get_latest_lines(
        parsed_df, spec.layout, spec.rules, list(passthrough), weighed
    )
    cooked_df = latest_df.select(*cooked_columns(spec))
    if spec.by_folder and spec.typed_partition:
        (partition_field,) = latest_df.select(
            cast_to_cooked_type(spec.typed_partition, spec.rules)
        ).schema
        return cooked_df.withColumn(
            spec.partition, column(spec.partition).try_cast(partition_field.dataType)
        )
    return cooked_df


class SplitResult(NamedTuple):
    """The cooked table rows, and the rejected short lines with their ``file_path`` and ``folder_value``."""

    cooked: DataFrame
    short: DataFrame


def split_valid_and_rejected(
    lines: DataFrame, spec: CookSpec, scratch_dir: SharedPath
) -> SplitResult:
    """Split data lines into cooked rows and rejected lines. Writing both scans the raw text twice in total.

    When deduplicating, the first pass materializes both the short lines and the hot keys' latest versions
    in ``scratch_dir``.
    """
    if not spec.layout.deduplicates:
        return SplitResult(
            cook_lines(lines, spec), get_short_lines(lines, spec.layout, "folder_value")
        )
    # A unique ID puts each short line in its own group.
    raw_line = struct(
        "file_path",
        "line_text",
        "folder_value",
        monotonically_increasing_id().alias("number"),
    )
    short_line = when(size("_fields") < spec.layout.width, raw_line).alias("_short")
    split_df = lines.select("*", _fields(spec.layout))
    parsed_df = split_df.select(
        short_line, col("folder_value").alias("_folder"), *_field_texts(spec.layout)
    )
    keyed_df, keys, version_col = with_key_and_version(
        parsed_df, spec.layout, spec.rules
    )
    key_stats = count_rows_per_key(
        keyed_df,
        ["_short", *(["_folder"] if spec.by_folder else []), *keys],
        F.max(version_col).alias(version_col),
    )
    is_short = col("_short").isNotNull()
    short_or_hot_df, counts = materialize_rows(
        key_stats.where(is_short | is_hot_key(col(KEY_ROW_COUNT))),
        scratch_dir,
        short=count("_short"),
    )
    # The literal predicates let Spark optimize away the scan, broadcast and shuffle when either subset is empty.
    hot_keys = short_or_hot_df.where(
        ~is_short & lit(counts["short"] < counts["rows"])
    ).drop("_short")
    rejected_df = (
        short_or_hot_df.where(is_short & lit(counts["short"] > 0))
        .select("_short.*")
        .drop("number")
    )
    return SplitResult(cook_lines(lines, spec, hot_keys), rejected_df)
