"""Compact a raw change log down to the lines that the cook job would retain."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tablecook.errors import ConcurrentChangeError, SchemaMismatchError, SettingError
from tablecook.frames import write_with_metrics
from tablecook.functions.names import parse_partition_folder
from tablecook.jobs.cook import CookResult, read_data_lines, resolve_layout
from tablecook.operators.binding import bind_fields, get_latest_lines, get_short_lines
from tablecook.plans.cooking import FeedLayout, CookRules
from tablecook.sources.lines import list_partition_folder_names
from tablecook.sources.raw import QUOTED_FLAG, RUN_COLUMN, RawFolder, write_column_names
from tablecook.sources.rejects import RejectsTable


def compact_log(
    spark: SparkSession,
    raw_folder: str,
    layout: FeedLayout,
    rules: CookRules = CookRules.STANDARD,
    allow_empty: bool = False,
) -> CookResult:
    """Rewrite a change log, keeping only the lines with each key's latest version, verbatim.

    The compacted log produces the same cooked table. Watermarks are preserved, so incremental loads are
    unaffected. Lines written before a source schema change are aligned to the current columns.
    Lines with too few fields are quarantined in ``<raw folder>.rejected``. Do not compact a log that another
    table deduplicates on different keys, or one that a stream reads: it would treat the rewritten files as new.

    :param allow_empty: proceed even if every line is rejected, which usually indicates an incorrect catalog.
    """
    if not layout.deduplicates or layout.has_header:
        raise SettingError(
            "only a headerless change log with key and version columns can be compacted"
        )
    raw = RawFolder(spark, raw_folder)
    base_version = raw.settle()
    if any(
        parse_partition_folder(folder)[0] != RUN_COLUMN
        for folder in list_partition_folder_names(raw.path)
    ):
        raise SettingError(
            f"{raw.path} holds snapshots or deliveries, which compaction would merge"
        )
    if not raw.path.exists():
        return CookResult(0, 0)
    layout = resolve_layout(raw, layout)
    watermarks = raw.marks()
    initial_extent = raw.path.extent()

    lines_df = read_data_lines(raw, layout)
    rows_rejected = RejectsTable.beside(spark, raw.path).set_aside(
        get_short_lines(lines_df, layout), f"compaction-{base_version}"
    )
    latest_df = get_latest_lines(
        bind_fields(lines_df, layout, _line=col("line_text")), layout, rules
    )
    with raw.begin() as transaction:
        subfolder = watermarks.run_folder if watermarks.run_no else ""
        output_path = str(transaction.files / subfolder)
        rows_written = write_with_metrics(
            latest_df.select("_line"), lambda df: df.write.text(output_path)
        )["rows"]
        if rows_rejected and not rows_written and not allow_empty:
            raise SchemaMismatchError(
                f"no line in {raw.path} has the {layout.width} fields of its catalog"
            )
        if watermarks.run_no:
            replace(watermarks, rows=rows_written).save(transaction.files)
        if raw.is_quoted():
            (transaction.files / QUOTED_FLAG).write_text("")
        if columns := raw.aligned_columns(layout.places):
            write_column_names(columns, transaction.files, subfolder)
        if raw.path.extent() != initial_extent:
            raise ConcurrentChangeError(
                f"files have landed in {raw.path} meanwhile; compact it again"
            )
        transaction.publish(based_on=base_version)
    return CookResult(rows_written, rows_rejected)
