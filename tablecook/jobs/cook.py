"""Cook job: convert a raw folder into a typed, deduplicated ORC table registered in the metastore."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecook.errors import NoDataError, SchemaMismatchError
from tablecook.frames import create_report_df
from tablecook.functions.names import (
    find_name,
    parse_partition_folder,
    partition_folder,
)
from tablecook.jobs.runner import DEFAULT_WORKERS, Outcome, RunReport, now, run_each
from tablecook.operators.binding import cook_lines, split_valid_and_rejected
from tablecook.plans.cooking import CookSpec, FeedLayout, CookRules
from tablecook.plans.manifest import ManifestEntry
from tablecook.sources.catalog import (
    DEFAULT_PRECISION_SCALE,
    get_catalog_columns,
    prefetch_catalog,
    read_catalog,
    renumber_ordinals,
)
from tablecook.sources.lines import (
    read_folder_lines,
    read_lines,
    list_partition_folder_names,
)
from tablecook.sources.paths import ScratchFolder, SharedPath
from tablecook.sources.raw import RawFolder
from tablecook.sources.rejects import RejectsTable
from tablecook.sources.stored import StoredTable

log = logging.getLogger(__name__)

# A partition is complete only if it contains this marker, so partially written partitions are reprocessed.
# Several raw folders can map to one typed partition value, so the marker lists its source folders.
COOKED_FLAG = "_SUCCESS"


@dataclass(frozen=True)
class CookResult:
    """Written and rejected row counts for a run, plus the partition values processed when cooking by folder."""

    rows_written: int
    rows_rejected: int
    snapshots: tuple[str | None, ...] = ()


def cooked_table(spark: SparkSession, spec: CookSpec) -> StoredTable:
    """Return the target table for ``spec``."""
    return StoredTable(
        spark,
        spec.cooked_folder,
        [spec.partition] if spec.partition else [],
        spec.table,
    )


def resolve_layout(raw: RawFolder, layout: FeedLayout) -> FeedLayout:
    """Adjust ``layout`` to the raw folder's metadata: its files may be quoted and contain only catalog columns."""
    if raw.is_quoted() and raw.aligned_columns(layout.places) == tuple(
        map(str.lower, layout.names)
    ):
        layout = replace(layout, columns=renumber_ordinals(layout.columns))
    return replace(layout, quoted=raw.is_quoted() or layout.quoted)


def read_data_lines(
    raw: RawFolder, layout: FeedLayout, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read data lines from a raw folder, or from selected ``column=value`` subfolders, aligned to ``layout``."""
    if folders is None:
        return raw.aligned(
            read_lines(raw.spark, raw.path, layout.has_header), layout.places
        )
    return raw.aligned(
        read_folder_lines(raw.spark, raw.path, folders, layout.has_header),
        layout.places,
    )


def cook_table(spark: SparkSession, spec: CookSpec) -> CookResult:
    """Cook a raw folder and register the result. On failure, the cooked table is left unchanged.

    Lines missing a catalog field are quarantined in ``<cooked folder>.rejected``.
    """
    raw = RawFolder(spark, spec.raw_folder)
    spec = replace(spec, layout=resolve_layout(raw, spec.layout))
    table = cooked_table(spark, spec)
    with ScratchFolder(table.history) as scratch:
        return (_cook_pending_folders if spec.by_folder else _cook_full_table)(
            spec, raw, table, scratch
        )


def _cook_full_table(
    spec: CookSpec, raw: RawFolder, table: StoredTable, scratch: SharedPath
) -> CookResult:
    valid_df, rejected_df = split_valid_and_rejected(
        read_data_lines(raw, spec.layout), spec, scratch
    )
    rows_rejected = RejectsTable.beside(raw.spark, table.path).set_aside(
        rejected_df.drop("folder_value"), "cook"
    )
    staged = table.stage(valid_df, redefine=True)
    with staged.change:
        if not staged.count:
            _raise_no_data(spec, rows_rejected)
    return CookResult(staged.replace_table(), rows_rejected)


def _cook_pending_folders(
    spec: CookSpec, raw: RawFolder, table: StoredTable, scratch: SharedPath
) -> CookResult:
    """Cook all unprocessed folders and the current snapshot in a single Spark job."""
    table.settle()
    needs_full_refresh = _has_different_partitioning(table)
    success_markers = {} if needs_full_refresh else _find_success_markers(table)
    folders_by_partition = _group_folders_by_partition(spec, raw)

    def is_pending(value: str | None) -> bool:
        if value not in success_markers or any(
            map(spec.is_current, folders_by_partition[value])
        ):
            return True
        return bool(spec.typed_partition) and success_markers[
            value
        ].read_text() != json.dumps(folders_by_partition[value])

    pending = set(filter(is_pending, folders_by_partition))
    if success_markers and not pending:
        table.update_catalog(redefined=True)
        return CookResult(0, 0)

    folders = [folder for value in pending for folder in folders_by_partition[value]]
    valid_df, rejected_df = split_valid_and_rejected(
        read_data_lines(raw, spec.layout, folders), spec, scratch
    )
    if success_markers.keys() - pending:
        _check_types_unchanged(table, valid_df)
    rejects_table = RejectsTable.beside(raw.spark, table.path)
    rows_rejected = rejects_table.set_aside_labelled(
        rejected_df.withColumnRenamed("folder_value", "rejected_in"), pending
    )
    staged = table.stage(valid_df, redefine=True, rebalance=spec.layout.deduplicates)
    with staged.change:
        if not staged.count and (rows_rejected or not success_markers):
            _raise_no_data(spec, rows_rejected)
        for value in pending:
            marker = (
                staged.change.files
                / partition_folder(spec.partition, value)
                / COOKED_FLAG
            )
            marker.write_text(json.dumps(folders_by_partition[value]))
    rows_written = (
        staged.replace_table()
        if needs_full_refresh
        else staged.replace_partitions((value,) for value in pending)
    )
    return CookResult(
        rows_written,
        rows_rejected,
        tuple(sorted(pending, key=lambda value: value or "")),
    )


def _check_types_unchanged(table: StoredTable, df: DataFrame) -> None:
    """Raise on type changes, which would make earlier snapshots unreadable. Columns may be added or dropped."""
    stored_types = {field.name.lower(): field.dataType for field in table.schema}
    changed_columns = [
        field.name
        for field in df.schema
        if stored_types.get(field.name.lower()) not in (None, field.dataType)
    ]
    if changed_columns:
        raise SchemaMismatchError(
            f"the type of {', '.join(changed_columns)} differs from the snapshots in {table}; cook them all into a new folder"
        )


def _has_different_partitioning(table: StoredTable) -> bool:
    """Check whether the existing data is unpartitioned or partitioned by a different column."""
    partition_columns = {
        parse_partition_folder(folder)[0]
        for folder in list_partition_folder_names(table.path)
    }
    return bool(table.path.data_files()) or not all(
        find_name(name, table.partition_by) for name in partition_columns
    )


def _find_success_markers(table: StoredTable) -> dict[str | None, SharedPath]:
    """Map each completed partition's value to the path of its success marker."""
    markers = table.path.matching(f"?*=*/{COOKED_FLAG}")
    return {
        parse_partition_folder(str(marker).split("/")[-2])[1]: marker
        for marker in markers
    }


def _group_folders_by_partition(
    spec: CookSpec, raw: RawFolder
) -> dict[str | None, list[str]]:
    """Group raw folders by typed partition value (as an int, 007 is 7). Raise if a value cannot be cast."""
    raw_values = {
        folder: parse_partition_folder(folder)[1]
        for folder in list_partition_folder_names(raw.path)
    }
    folder_values = raw_values.items()
    if raw_values and spec.typed_partition:
        partition_type = (
            cook_lines(read_folder_lines(raw.spark, raw.path, []), spec)
            .schema[spec.partition]
            .dataType
        )
        folders_df = create_report_df(
            raw.spark, raw_values.items(), "folder STRING, text STRING"
        )
        folder_values = folders_df.select(
            "folder", F.col("text").try_cast(partition_type).cast("string")
        ).collect()
    folders_by_partition = defaultdict(list)
    for folder, value in folder_values:
        if value is None and raw_values[folder] is not None:
            raise SchemaMismatchError(
                f"{raw.path / folder} names no value of the column {spec.partition}"
            )
        folders_by_partition[value].append(folder)
    return folders_by_partition


def _raise_no_data(spec: CookSpec, rows_rejected: int) -> None:
    if spec.allow_empty:
        return
    if rows_rejected:
        raise SchemaMismatchError(
            f"none of the {rows_rejected} lines in {spec.raw_folder} has the {spec.layout.width} fields that the "
            "catalog lists; the catalog or the separator does not match these files"
        )
    raise NoDataError(f"there are no data lines in {spec.raw_folder}")


def build_cook_spec(
    spark: SparkSession,
    entry: ManifestEntry,
    root: str,
    current_snapshot: str | None = None,
    catalog: DataFrame | None = None,
    rules: CookRules = CookRules.STANDARD,
    digits: tuple[int, int] = DEFAULT_PRECISION_SCALE,
) -> CookSpec:
    """Build the spec for a manifest entry, using columns from ``catalog`` or the entry's own catalog files.

    :param digits: the precision and scale to round decimals to when the catalog does not specify them.
    """
    root_path = SharedPath.of(spark, root)
    if catalog is None:
        catalog = read_catalog(
            spark, str(root_path.resolve(entry.catalog_path)), entry.separator
        )
    catalog_columns = get_catalog_columns(catalog, *entry.catalog_names)
    missing_precision = [
        col.name for col in catalog_columns if col != col.with_digits(digits)
    ]
    if missing_precision and CookRules(rules).keeps_source_types:
        log.warning(
            "the catalog of %s gives no digits for %s; using DECIMAL%s",
            entry.target,
            missing_precision,
            digits,
        )
    return entry.cook_spec(
        root_path,
        tuple(col.with_digits(digits) for col in catalog_columns),
        current_snapshot,
        rules,
    )


def cook_entries(
    spark: SparkSession,
    entries: Sequence[ManifestEntry],
    root: str,
    current_snapshot: str | None = None,
    catalog: DataFrame | None = None,
    rules: CookRules = CookRules.STANDARD,
    workers: int = DEFAULT_WORKERS,
    digits: tuple[int, int] = DEFAULT_PRECISION_SCALE,
) -> RunReport:
    """Cook each manifest entry and report it as ``cooked``, ``failed`` or ``skipped`` (no catalog rows).

    :param root: the base folder for resolving relative paths.
    :param catalog: a column catalog shared by all entries, used instead of each entry's catalog files.
    """
    started_at = now()
    if catalog is not None:
        catalog = prefetch_catalog(
            catalog, {name for entry in entries for name in entry.catalog_names}
        )

    def cook_entry(entry: ManifestEntry) -> tuple[int, int]:
        spec = build_cook_spec(
            spark, entry, root, current_snapshot, catalog, rules, digits
        )
        log.info(
            "cooking %s from %s. %s", spec.table, spec.raw_folder, entry.comments or ""
        )
        result = cook_table(spark, spec)
        total_rows = (
            spark.table(str(spec.table)).count()
            if spec.by_folder
            else result.rows_written
        )
        return total_rows, result.rows_rejected

    def build_report_row(outcome: Outcome[ManifestEntry, tuple[int, int]]) -> tuple:
        status = (
            "cooked"
            if outcome.result
            else "failed" if outcome.has_failed else "skipped"
        )
        return (
            outcome.item.line_no,
            outcome.item.hive_table,
            status,
            *(outcome.result or (None, None)),
        )

    outcomes = run_each(
        spark,
        entries,
        cook_entry,
        lambda entry: [entry.cooked_path, str(entry.target)],
        workers,
    )
    report_schema = "line_no BIGINT, hive_table STRING, status STRING, rows_cooked BIGINT, rows_rejected BIGINT"
    return RunReport.of(spark, outcomes, build_report_row, report_schema, started_at)
