"""Data quality checks on raw lines that preview what a cook job would reject, mislabel or silently change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    sequence,
    size,
    struct,
    trim,
    try_element_at,
    when,
)

from tablecook.frames import create_report_df
from tablecook.functions.names import column
from tablecook.functions.text import empty_to_null, field_text, has_fields, split_fields
from tablecook.operators.binding import (
    bind_fields,
    has_all_fields,
    with_key_and_version,
)
from tablecook.operators.typed import COOKED_TYPES, parse_source_value
from tablecook.operators.versions import flag_latest
from tablecook.plans.cooking import FeedLayout, CookRules
from tablecook.sources.catalog import CatalogColumn


def check_field_counts(
    lines: DataFrame, layout: FeedLayout, file_columns: Sequence[Column]
) -> DataFrame:
    """Return ``expected_fields``, ``line_count``, ``short_lines``, ``wide_lines`` and a ``verdict`` per file.

    The verdict is ``mismatch`` if every line has too few fields, which usually means schema drift between the
    file and the catalog. Otherwise it is ``damaged`` if any has too few, ``wide`` if any has too many, or ``ok``.

    :param file_columns: expressions over ``file_path`` that identify a file in the result.
    """
    has_extra_fields = has_fields(
        col("line_text"), layout.width + 1, layout.separator, layout.quoted
    )
    counts = {
        "line_count": F.count("*"),
        "short_lines": count_if(~has_all_fields(layout)),
        "wide_lines": count_if(has_extra_fields),
    }
    # Pre-aggregate so each path is decoded once rather than per line. One file may be split across several paths.
    per_path = lines.groupBy("file_path").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    per_file = per_path.groupBy(*file_columns).agg(
        lit(layout.width).alias("expected_fields"),
        *(F.sum(name).alias(name) for name in counts),
    )
    verdict = (
        when(col("short_lines") == col("line_count"), "mismatch")
        .when(col("short_lines") > 0, "damaged")
        .when(col("wide_lines") > 0, "wide")
        .otherwise("ok")
    )
    return per_file.withColumn("verdict", verdict)


def find_header_mismatches(
    headers: DataFrame, layout: FeedLayout, file_columns: Sequence[Column]
) -> DataFrame:
    """Return each ``field_no`` where a file's ``header_name`` differs from the expected ``catalog_name``.

    The comparison ignores case and padding. A name missing from either side is reported as null.
    """
    names = split_fields(col("line_text"), layout.separator, layout.quoted)
    fields = headers.select(*file_columns, names.alias("names")).withColumn(
        "field_no",
        explode(sequence(lit(1), greatest(size("names"), lit(len(layout.names))))),
    )
    header_name = empty_to_null(
        trim(expr(field_text("try_element_at(names, field_no)", layout.quoted)))
    )
    catalog_name = try_element_at(lit(layout.names), col("field_no"))
    name_pairs = fields.withColumns(
        {"header_name": header_name, "catalog_name": catalog_name}
    ).drop("names")
    return name_pairs.where(
        coalesce(lower("header_name") != lower("catalog_name"), lit(True))
    )


def count_conversion_failures(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Count, per converted column, the values that type conversion would turn into a default or null.

    Returns ``column_name``, ``value_count``, ``empty_count``, ``unreadable_count`` and
    ``commonest_unreadable``. Only unparseable text is shuffled, once per task and distinct value.
    """

    def check_conversion(catalog_column: CatalogColumn) -> Column:
        raw_value = column(catalog_column.name)
        invalid_value = when(
            parse_source_value(catalog_column, layout.date_format).isNull(), raw_value
        )
        return struct(
            lit(catalog_column.name).alias("column_name"),
            raw_value.isNull().alias("is_empty"),
            invalid_value.alias("text"),
        )

    converted_columns = [
        catalog_column
        for catalog_column in layout.columns
        if catalog_column.data_type in COOKED_TYPES
    ]
    value_counts = create_report_df(
        lines.sparkSession,
        [(catalog_column.name, False, None, 0) for catalog_column in converted_columns],
        "column_name STRING, is_empty BOOLEAN, text STRING, count BIGINT",
    )
    if converted_columns:
        check_results = bind_fields(lines, layout).select(
            inline(array(*map(check_conversion, converted_columns)))
        )
        value_counts = value_counts.unionByName(
            check_results.groupBy("column_name", "is_empty", "text").count()
        )

    count = col("count")
    is_invalid = col("text").isNotNull()
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("value_count"),
        F.sum(when(col("is_empty"), count).otherwise(0)).alias("empty_count"),
        F.sum(when(is_invalid, count).otherwise(0)).alias("unreadable_count"),
        F.min(when(is_invalid, struct(-count, "text")))["text"].alias(
            "commonest_unreadable"
        ),
    )


def compare_dedup_rules(
    lines: DataFrame, layout: FeedLayout, within: Sequence[str] = ()
) -> DataFrame:
    """Return the lines that deduplication keeps under either the standard or the legacy rules, but not both.

    The result has the ``within`` columns of ``lines``, the raw keys and version, and ``kept_by``, which is
    ``corrected`` or ``legacy``.
    """
    records = bind_fields(lines, layout, **{name: col(name) for name in within})
    records, keys, version = with_key_and_version(records, layout, CookRules.STANDARD)
    records, legacy_keys, legacy_version = with_key_and_version(
        records, layout, CookRules.LEGACY, "_legacy_"
    )
    flagged = flag_latest(records, records, [*within, *keys], version, "_corrected")
    flagged = flag_latest(
        flagged, records, [*within, *legacy_keys], legacy_version, "_legacy"
    )
    return flagged.where(col("_corrected") != col("_legacy")).select(
        *map(column, [*within, *keys, layout.find(layout.version).name]),
        when(col("_legacy"), "legacy").otherwise("corrected").alias("kept_by"),
    )
