"""Incremental conversion of raw files into a cooked table, without rereading earlier files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablecook.errors import SettingError
from tablecook.functions.names import column, parse_partition_folder
from tablecook.jobs.cook import cooked_table, resolve_layout
from tablecook.operators.binding import (
    bind_fields,
    cook_lines,
    cooked_columns,
    get_short_lines,
    with_key_and_version,
)
from tablecook.operators.versions import get_latest_per_key
from tablecook.plans.cooking import CookSpec, CookRules
from tablecook.sources.definition import HIDDEN_PREFIX
from tablecook.sources.lines import (
    flag_first_lines,
    line_schema,
    list_partition_folder_names,
    drop_headers,
)
from tablecook.sources.paths import ScratchFolder
from tablecook.sources.raw import RawFolder
from tablecook.sources.rejects import RejectsTable
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import BATCH_BYTES
from tablecook.streaming.batches import MicroBatch, StreamRunConfig, materialize_batch


def cook_stream(
    spark: SparkSession,
    spec: CookSpec,
    run_config: StreamRunConfig,
    max_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain a cooked table that matches the batch job's output for all files so far, in any arrival order.

    Change logs are upserted by key. Files without keys, such as deliveries, are appended exactly once to their
    partition. Lines with too few fields are written to ``<cooked folder>.rejected``.

    :param max_bytes: the approximate maximum size of raw input per batch.
    """
    if spec.by_folder and spec.typed_partition and spec.layout.deduplicates:
        raise SettingError(
            "a stream cannot deduplicate folders whose column is also a field of the lines"
        )
    raw = RawFolder(spark, spec.raw_folder)
    table = cooked_table(spark, spec)
    rejects = RejectsTable.beside(spark, spec.cooked_folder)
    convert = _build_versioned_rows if spec.layout.deduplicates else cook_lines

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            table.update_catalog()
            return
        resolved_spec = replace(spec, layout=resolve_layout(raw, spec.layout))
        batch_lines = raw.aligned(
            drop_headers(batch.rows, raw.path), spec.layout.places
        )
        rejects.set_aside(
            get_short_lines(batch_lines, resolved_spec.layout), batch.label
        )
        cooked_df = convert(batch_lines, resolved_spec)
        if spec.layout.deduplicates:
            _upsert_latest(table, cooked_df, spec, batch)
        else:
            table.stage(cooked_df, rebalance=not spec.by_folder).noting(
                batch.progress
            ).append()

    lines = _read_line_stream(raw, spec, max_bytes)
    table.create(convert(lines, spec).schema)
    table.update_catalog()
    return run_config.for_each_batch(lines, process_batch)


def _read_line_stream(raw: RawFolder, spec: CookSpec, max_bytes: int) -> DataFrame:
    raw.settle()
    raw.path.make_folder()
    discovered_columns = (
        parse_partition_folder(name)[0]
        for name in list_partition_folder_names(raw.path)
    )
    folder_column = next(discovered_columns, spec.partition) if spec.by_folder else None
    # Newly delivered files may have old modification times and must not be skipped.
    reader = raw.spark.readStream.schema(line_schema(folder_column)).option(
        "maxFileAge", "36500d"
    )
    reader = reader.option("maxBytesPerTrigger", max_bytes)
    if folder_column:
        scan = reader.option("basePath", str(raw.path)).text(str(raw.path / "?*=*"))
    else:
        scan = reader.text(str(raw.path), recursiveFileLookup=True)
    return flag_first_lines(scan, spec.layout.has_header, folder_column)


def _build_versioned_rows(lines: DataFrame, spec: CookSpec) -> DataFrame:
    """Convert each complete line to a cooked row, with its raw key and exact version in hidden columns.

    The conversion is lossy, so the table must retain these values to deduplicate against later batches.
    """
    folder = {"_folder": col("folder_value")} if spec.by_folder else {}
    df, keys, version = with_key_and_version(
        bind_fields(lines, spec.layout, **folder), spec.layout, spec.rules
    )
    hidden_columns = (
        column(name).alias(f"{HIDDEN_PREFIX}{i}")
        for i, name in enumerate([*folder, *keys, version])
    )
    return df.select(*cooked_columns(spec), *hidden_columns)


def _get_key_determined_columns(spec: CookSpec) -> list[str]:
    """Return the cooked columns that are constant per key. Excludes legacy keys, whose concatenation can collide."""
    key_columns = [] if spec.rules == CookRules.LEGACY else spec.layout.key_names
    return [*key_columns, spec.partition] if spec.by_folder else key_columns


def _upsert_latest(
    table: StoredTable, df: DataFrame, spec: CookSpec, batch: MicroBatch
) -> None:
    *keys, version = [name for name in df.columns if name.startswith(HIDDEN_PREFIX)]
    with ScratchFolder(table.history) as scratch:
        batch_df = materialize_batch(table.spark, df, scratch)
        table.rewrite_keys(
            batch_df,
            _get_key_determined_columns(spec),
            lambda existing_df: get_latest_per_key(
                existing_df.unionByName(batch_df), keys, version
            ),
            batch.progress,
        )
