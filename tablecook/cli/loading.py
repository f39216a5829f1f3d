"""CLI commands that ingest tables into the data lake."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from tablecook.cli.context import AddCommand, Context, print_report
from tablecook.functions.names import find_name, quote_name
from tablecook.jobs.compact import compact_log
from tablecook.jobs.cook import cook_entries, build_cook_spec
from tablecook.jobs.extract import extract_entries, extract_table, repair_change_log
from tablecook.jobs.load import load_entries
from tablecook.jobs.runner import DEFAULT_WORKERS, run_each
from tablecook.operators.dictionary import column_catalog
from tablecook.operators.selection import equals_ignore_case, matches_condition
from tablecook.plans.cooking import CookSpec, CookRules
from tablecook.plans.extraction import ExtractSpec, LoadMode, check_operation
from tablecook.plans.manifest import (
    ManifestEntry,
    field_name,
    manifest_entries,
    read_manifest,
)
from tablecook.sources.catalog import (
    DEFAULT_PRECISION_SCALE,
    read_catalog,
    write_catalog,
)
from tablecook.sources.database import DatabaseTable
from tablecook.sources.tables import BATCH_BYTES, Source
from tablecook.streaming.batches import StreamRunConfig
from tablecook.streaming.cooking import cook_stream


def add_commands(add_parser: AddCommand) -> None:
    parser = add_parser("extract", help="land one table as raw text")
    parser.set_defaults(run=extract)
    parser.add_argument("operation", help="must be 'import'")
    parser.add_argument(
        "load_type", help="'incremental', 'snapshot', or anything else for a full load"
    )
    parser.add_argument("table")
    parser.add_argument("raw_folder")
    parser.add_argument("catalog_folder")
    parser.add_argument(
        "--database",
        default="",
        help="the source database, for the catalog and the mark",
    )
    parser.add_argument("--where", metavar="CONDITION")
    parser.add_argument(
        "--split-column",
        help="divides the readers, and carries an incremental load's mark",
    )
    parser.add_argument("--readers", type=int, default=1)
    parser.add_argument("--snapshot", metavar="COLUMN=VALUE")
    parser.add_argument("--alias", help="the table's name in the column catalog")
    parser.add_argument(
        "--dictionary",
        help="take the catalog from this table, or from 'SERVER:' itself",
    )
    parser.add_argument(
        "--repair",
        action="store_true",
        help="load in full and start a change log from that",
    )

    parser = add_parser(
        "harvest", help="write the column catalog of every table of a server"
    )
    parser.set_defaults(run=harvest)
    parser.add_argument(
        "dictionary", help="'SERVER:', or a table that holds its data dictionary"
    )
    parser.add_argument("catalog_folder")

    parser = add_parser(
        "extract-manifest", help="land every table that the newest manifest lists"
    )
    parser.set_defaults(run=extract_manifest)
    _add_manifest_options(parser)
    parser.add_argument(
        "--dictionary",
        help="take the catalogs from this table, or from each '{server}:' itself",
    )

    parser = add_parser(
        "load",
        help="land and then cook every table that the newest manifest lists for a server",
    )
    parser.set_defaults(run=load)
    _add_manifest_options(parser)
    parser.add_argument("server")
    parser.add_argument(
        "--dictionary",
        default="{server}:",
        help="a table that holds it; by default the server's own",
    )
    parser.add_argument(
        "--rules", type=CookRules, choices=list(CookRules), default=CookRules.STANDARD
    )

    parser = add_parser("cook", help="cook every table that the newest manifest lists")
    parser.set_defaults(run=cook)
    add_cook_options(parser)

    parser = add_parser(
        "stream-cook", help="cook only the files that have landed since the last time"
    )
    parser.set_defaults(run=stream_cook)
    add_cook_options(parser)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch at this interval",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="about the most raw text in a batch",
    )

    parser = add_parser(
        "compact",
        help="shrink the listed change logs to the lines that a cook would keep",
    )
    parser.set_defaults(run=compact)
    add_cook_options(parser)


def _add_manifest_options(parser: ArgumentParser) -> None:
    parser.add_argument("manifest_folder")
    parser.add_argument(
        "--root", default=".", help="the folder under which relative locations lie"
    )
    parser.add_argument(
        "--snapshot", metavar="COLUMN=VALUE", help="the current snapshot"
    )
    parser.add_argument(
        "--filter",
        nargs=2,
        metavar=("FIELD", "VALUE"),
        help="only the entries with this value",
    )
    parser.add_argument(
        "--where",
        metavar="CONDITION",
        help="only the entries that meet this SQL condition",
    )
    parser.add_argument(
        "--workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="tables to work on at a time",
    )


def add_cook_options(parser: ArgumentParser) -> None:
    _add_manifest_options(parser)
    parser.add_argument(
        "--rules", type=CookRules, choices=list(CookRules), default=CookRules.STANDARD
    )
    parser.add_argument(
        "--catalog", metavar="FOLDER", help="one column catalog for all entries"
    )
    parser.add_argument(
        "--decimal-digits",
        nargs=2,
        type=int,
        default=DEFAULT_PRECISION_SCALE,
        metavar=("PRECISION", "SCALE"),
        help="for the decimals whose catalog rows give none; by default %(default)s",
    )


def _select_entries(
    context: Context, options: Namespace, extra_filter: Column | bool = True
) -> list[ManifestEntry]:
    predicate = matches_condition(options.where or "true") & extra_filter
    if options.filter:
        field, value = options.filter
        predicate &= equals_ignore_case(field_name(field) or field, value)
    return manifest_entries(
        read_manifest(context.spark, options.manifest_folder), predicate
    )


def run_for_each_spec(
    context: Context,
    options: Namespace,
    job: Callable[[CookSpec], None],
    workers: int | None = None,
) -> int:
    """Run ``job`` on each selected entry's ``CookSpec``, all concurrently by default. Return the failure count."""
    spark = context.spark
    entries = _select_entries(context, options)
    catalog = read_catalog(spark, options.catalog) if options.catalog else None

    def process_entry(entry: ManifestEntry) -> None:
        precision_scale = tuple(options.decimal_digits)
        job(
            build_cook_spec(
                spark,
                entry,
                options.root,
                options.snapshot,
                catalog,
                options.rules,
                precision_scale,
            )
        )

    outcomes = run_each(
        spark,
        entries,
        process_entry,
        lambda entry: [entry.cooked_path],
        workers or len(entries) or 1,
    )
    return sum(outcome.has_failed for outcome in outcomes)


def _base_table_name(table: str) -> str:
    """Return the table name without its server prefix, directory or ``.parquet`` extension."""
    return PurePosixPath(table).name.rpartition(":")[2].removesuffix(".parquet")


def extract(context: Context, options: Namespace) -> None:
    check_operation(options.operation)
    spec = ExtractSpec(
        database=options.database,
        table=_base_table_name(options.table),
        raw_folder=options.raw_folder,
        catalog_folder=options.catalog_folder,
        mode=LoadMode.of(options.load_type),
        condition=options.where,
        check_column=options.split_column,
        readers=options.readers,
        snapshot=options.snapshot,
        alias=options.alias,
    )
    dictionary_df = (
        context.dictionary(options.dictionary) if options.dictionary else None
    )
    extract_fn = repair_change_log if options.repair else extract_table
    print(extract_fn(context.spark, context.source(options.table), spec, dictionary_df))


def harvest(context: Context, options: Namespace) -> None:
    write_catalog(
        column_catalog(context.dictionary(options.dictionary)), options.catalog_folder
    )


def _open_source(context: Context, entry: ManifestEntry) -> Source:
    """Open an entry's source table, falling back to the Spark catalog if its server is not in the connections file."""
    if find_name(entry.source_server or "", context.servers):
        return DatabaseTable(
            context.spark,
            context.database(entry.source_server, entry.source_database),
            entry.table,
        )
    return context.spark.table(
        quote_name(entry.source_database or "default", entry.table)
    )


def _open_dictionary(
    context: Context, place: str | None, entry: ManifestEntry
) -> DataFrame | None:
    return (
        context.dictionary(
            place.format(server=entry.source_server), entry.source_database
        )
        if place
        else None
    )


def extract_manifest(context: Context, options: Namespace) -> int:
    source_fn = partial(_open_source, context)
    dictionary_fn = partial(_open_dictionary, context, options.dictionary)
    spark = context.spark
    entries = _select_entries(context, options)
    root = options.root
    return print_report(
        extract_entries(
            spark,
            entries,
            source_fn,
            root,
            options.snapshot,
            options.workers,
            dictionary_fn,
        )
    )


def load(context: Context, options: Namespace) -> int:
    """Extract and cook a server's tables.

    Export entries are skipped because another job handles them. Any other non-import operation is reported as an error.
    """
    source_fn = partial(_open_source, context)
    dictionary_fn = partial(_open_dictionary, context, options.dictionary)
    is_export = lower("operation").eqNullSafe("export")
    entries = _select_entries(
        context,
        options,
        equals_ignore_case("source_server", options.server) & ~is_export,
    )
    report = load_entries(
        context.spark,
        entries,
        source_fn,
        dictionary_fn,
        options.root,
        options.snapshot,
        options.rules,
        options.workers,
    )
    return print_report(
        replace(report, outcomes=report.outcomes.drop("cooked_columns"))
    )


def cook(context: Context, options: Namespace) -> int:
    spark = context.spark
    entries = _select_entries(context, options)
    catalog = read_catalog(spark, options.catalog) if options.catalog else None
    precision_scale = tuple(options.decimal_digits)
    return print_report(
        cook_entries(
            spark,
            entries,
            options.root,
            options.snapshot,
            catalog,
            options.rules,
            options.workers,
            precision_scale,
        )
    )


def stream_cook(context: Context, options: Namespace) -> int:
    def run_stream(spec: CookSpec) -> None:
        run_config = StreamRunConfig(f"{spec.cooked_folder}.checkpoint", options.every)
        cook_stream(
            context.spark, spec, run_config, options.batch_bytes
        ).awaitTermination()

    return run_for_each_spec(
        context, options, run_stream, None if options.every else options.workers
    )


def compact(context: Context, options: Namespace) -> int:
    """Compact the selected change logs. Entries run sequentially because several may share a raw folder."""

    def compact_entry(spec: CookSpec) -> None:
        if spec.layout.deduplicates and not spec.by_folder:
            print(
                spec.raw_folder,
                compact_log(context.spark, spec.raw_folder, spec.layout, spec.rules),
            )

    return run_for_each_spec(context, options, compact_entry, workers=1)
