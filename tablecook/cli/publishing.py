"""CLI commands that refresh and publish tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date

from tablecook.cli.context import AddCommand, Context, print_report
from tablecook.errors import NoDataError, SettingError
from tablecook.functions.calendar import Frequency
from tablecook.functions.names import split_list
from tablecook.jobs.activity_log import ActivityLog
from tablecook.jobs.export import export_folders, export_rows, export_slice
from tablecook.jobs.materialize import materialize_view
from tablecook.jobs.replicate import Replicator, copies_by_day, replicate_tables
from tablecook.jobs.reprocess import reprocess_period
from tablecook.operators.dictionary import filter_views
from tablecook.operators.selection import isin_ignore_case, matches_any
from tablecook.plans.replication import Replication, replications
from tablecook.sources.slices import Slice, SliceFolders
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import Source, Target


def add_commands(add_parser: AddCommand) -> None:
    parser = add_parser(
        "materialize", help="store a view as a table, or refresh its open periods"
    )
    parser.set_defaults(run=materialize)
    parser.add_argument("database")
    parser.add_argument("view")
    parser.add_argument("partition_column", nargs="?")
    parser.add_argument(
        "destination", nargs="?", help="by default m_ and the view's name"
    )
    parser.add_argument(
        "--backfill",
        action="store_true",
        help="also add closed periods that the table lacks",
    )
    parser.add_argument("--root", help="store a new table in ROOT/DATABASE/DESTINATION")

    parser = add_parser(
        "reprocess", help="reload the trailing period of a stored table"
    )
    parser.set_defaults(run=reprocess)
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("time_column")
    parser.add_argument("frequency", type=str.lower, choices=list(Frequency))
    parser.add_argument("--as-of", type=date.fromisoformat, default=date.today())

    parser = add_parser(
        "export", help="replace one period and version of a table by that slice's files"
    )
    parser.set_defaults(run=export)
    _add_slice_arguments(parser)
    parser.add_argument("slices_folder")
    parser.add_argument(
        "--from",
        dest="source",
        metavar="TABLE",
        help="first write the files from this table",
    )
    parser.add_argument(
        "--quoted",
        action="store_true",
        help="another tool's files wrap fields in double quotes",
    )

    parser = add_parser(
        "export-all",
        help="export every period and version that a folder of slices holds",
    )
    parser.set_defaults(run=export_all)
    parser.add_argument("table")
    parser.add_argument("slices_folder")
    parser.add_argument(
        "--quoted",
        action="store_true",
        help="another tool's files wrap fields in double quotes",
    )

    parser = add_parser(
        "delete-slice", help="withdraw one period and version from a table"
    )
    parser.set_defaults(run=delete_slice)
    _add_slice_arguments(parser)

    parser = add_parser(
        "copy", help="reload a table from another, or with --keys stage and merge it"
    )
    parser.set_defaults(run=copy)
    parser.add_argument("source")
    parser.add_argument("target")
    _add_run_arguments(parser)
    parser.add_argument(
        "--columns", type=split_list, default=(), help="by default all of the source's"
    )
    parser.add_argument("--keys", type=split_list, default=())
    parser.add_argument("--delete-missing", action="store_true")
    parser.add_argument("--split-column")
    parser.add_argument(
        "--partition-by", type=split_list, default=(), help="for a new stored target"
    )

    parser = add_parser(
        "replicate",
        help="copy the views of a data dictionary, with the column lists found there",
    )
    parser.set_defaults(run=replicate)
    parser.add_argument(
        "dictionary", help="'SERVER:', or a table that holds its data dictionary"
    )
    parser.add_argument(
        "source", help="the source tables, with {schema} and {table} for their names"
    )
    parser.add_argument(
        "target", help="the serving tables, with {table} for their names"
    )
    _add_run_arguments(parser)
    parser.add_argument(
        "--include",
        type=split_list,
        default=(),
        help="the views' names; by default all",
    )
    parser.add_argument(
        "--pattern", action="append", default=[], help="also the views that match this"
    )
    parser.add_argument(
        "--keys",
        action="append",
        default=[],
        metavar="TABLE=A,B",
        help="merge this table",
    )
    parser.add_argument(
        "--frequency-of", action="append", default=[], metavar="TABLE=FREQUENCY"
    )
    parser.add_argument(
        "--copies-by",
        metavar="COLUMN",
        help="catch up on all copies, told apart by this date",
    )
    parser.add_argument(
        "--again",
        action="store_true",
        help="also copy the tables that are done for this day",
    )


def _add_slice_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument("period")
    parser.add_argument("version", type=int)


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "work_folder",
        help="the job's own folder for staging, rejected rows and its run log",
    )
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="the day of this copy",
    )
    parser.add_argument("--readers", type=int, default=1)
    parser.add_argument(
        "--frequency", type=Frequency, choices=list(Frequency), default=Frequency.DAILY
    )


def materialize(context: Context, options: Namespace) -> None:
    table = materialize_view(
        context.spark,
        options.database,
        options.view,
        options.partition_column,
        options.destination,
        backfill=options.backfill,
        root=options.root,
    )
    print(f"refreshed {table} in {table.path}")


def reprocess(context: Context, options: Namespace) -> None:
    target = context.target(options.target)
    if not isinstance(target, StoredTable):
        raise SettingError("only a stored table can be reprocessed")
    reprocess_period(
        context.rows(options.source),
        target,
        options.time_column,
        options.frequency,
        options.as_of,
    )


def export(context: Context, options: Namespace) -> None:
    folders = SliceFolders(context.spark, options.slices_folder, options.quoted)
    target_slice = Slice(options.period, options.version)
    target = context.target(options.table, partition_by=list(target_slice.key))
    if options.source:
        source_df = context.rows(options.source)
        if isinstance(target, StoredTable):
            target.create(source_df.schema)
        row_count = export_rows(source_df, folders, target, [target_slice])[
            target_slice
        ]
    else:
        row_count = export_slice(folders, target, target_slice)
    print(f"exported {row_count} rows to {target}")


def export_all(context: Context, options: Namespace) -> int:
    folders = SliceFolders(context.spark, options.slices_folder, options.quoted)
    if not folders.folders():
        raise NoDataError(f"there are no slices in {options.slices_folder}")
    return print_report(export_folders(folders, context.target(options.table)))


def delete_slice(context: Context, options: Namespace) -> None:
    context.target(options.table).delete_slice(
        Slice(options.period, options.version).key
    )


def copy(context: Context, options: Namespace) -> None:
    source = context.source(options.source)
    target = context.target(options.target, options.partition_by)
    plan = Replication(
        options.source,
        options.target,
        options.columns or tuple(source.schema.names),
        options.keys,
        options.delete_missing,
        split_column=options.split_column,
        readers=options.readers,
        frequency=options.frequency,
    )
    activity_log = ActivityLog(context.spark, f"{options.work_folder}/run_log")
    print(
        Replicator(context.spark, plan, target, options.work_folder, activity_log).run(
            source, options.day
        )
    )


def replicate(context: Context, options: Namespace) -> int:
    views_df = filter_views(context.dictionary(options.dictionary))
    if options.include or options.pattern:
        views_df = views_df.where(
            isin_ignore_case("table_name", options.include)
            | matches_any("table_name", options.pattern)
        )
    merge_keys = {
        table: split_list(columns)
        for table, _, columns in (arg.partition("=") for arg in options.keys)
    }

    def open_snapshots(plan: Replication) -> dict[date, Source]:
        source_table = options.source.format(
            schema=plan.source_schema, table=plan.source
        )
        if options.copies_by:
            return copies_by_day(context.rows(source_table), options.copies_by)
        return {options.day: context.source(source_table)}

    def open_target(plan: Replication) -> Target:
        return context.target(options.target.format(table=plan.target))

    frequency_overrides = (arg.partition("=") for arg in options.frequency_of)
    frequencies = {
        table: Frequency.parse(frequency) for table, _, frequency in frequency_overrides
    }
    plans = replications(
        views_df, merge_keys, options.readers, options.frequency, frequencies
    )
    report = replicate_tables(
        context.spark,
        plans,
        open_snapshots,
        open_target,
        options.work_folder,
        options.again,
    )
    return print_report(report)
