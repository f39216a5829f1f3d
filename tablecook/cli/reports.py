"""Diagnostic CLI commands: raw file validation and run log reports."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablecook.cli.context import AddCommand, Context, add_output_option, write_or_print
from tablecook.cli.loading import add_cook_options, run_for_each_spec
from tablecook.jobs import deliveries
from tablecook.jobs.runner import now
from tablecook.operators import forecasts, runlog, sketches
from tablecook.operators.selection import matches_any
from tablecook.plans.cooking import CookSpec

CHECKS = ("widths", "headers", "conversions", "legacy-rules")
REPORTS = {
    "failures": lambda log_df, options: runlog.get_failed_attempts(
        log_df, options.as_of, options.days
    ),
    "summary": lambda log_df, options: runlog.summarize_runs(log_df),
    "readiness": lambda log_df, options: runlog.compute_period_readiness(
        log_df, options.as_of
    ),
    "gaps": lambda log_df, options: runlog.find_coverage_gaps(log_df),
    "rerun-failed": lambda log_df, options: runlog.get_latest_failed_slices(
        log_df, options.as_of
    ),
    "rerun-ended": lambda log_df, options: runlog.get_recently_ended_slices(
        log_df, options.as_of
    ),
    "rerun-upstream": lambda log_df, options: runlog.get_slices_to_rerun(log_df),
    "durations": lambda log_df, options: sketches.summarize_activity_durations(log_df),
    "expected-durations": lambda log_df, options: forecasts.predict_durations(
        log_df, options.since
    ),
    "expected-rows": lambda log_df, options: forecasts.check_row_counts(
        log_df, options.since
    ),
}


def add_commands(add_parser: AddCommand) -> None:
    parser = add_parser(
        "check", help="check the listed tables' raw files against their catalogs"
    )
    parser.set_defaults(run=check)
    parser.add_argument("kind", choices=CHECKS)
    add_cook_options(parser)
    add_output_option(parser)

    parser = add_parser("report", help="report on a run log")
    parser.set_defaults(run=report)
    parser.add_argument("kind", choices=REPORTS)
    parser.add_argument("run_log")
    parser.add_argument("--as-of", type=datetime.fromisoformat, default=now())
    parser.add_argument(
        "--days", type=int, default=1, help="how far 'failures' looks back"
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=now().date().replace(day=1),
        help="the 'expected-' reports learn from before this day; by default the first of this month",
    )
    parser.add_argument(
        "--datasets",
        action="append",
        metavar="PATTERN",
        help="only the datasets that match",
    )
    add_output_option(parser)


def _run_check(spark: SparkSession, kind: str, spec: CookSpec) -> DataFrame | None:
    """Run one check and return its results, or None if it does not apply to this table."""
    match kind:
        case "widths":
            return deliveries.check_widths(spark, spec.raw_folder, spec.layout)
        case "headers" if spec.layout.has_header:
            return deliveries.check_headers(spark, spec.raw_folder, spec.layout)
        case "conversions":
            return deliveries.check_conversions(spark, spec.raw_folder, spec.layout)
        case "legacy-rules" if spec.layout.deduplicates:
            return deliveries.check_legacy_rules(
                spark, spec.raw_folder, spec.layout, spec.by_folder
            )
    return None


def check(context: Context, options: Namespace) -> int:
    def check_table(spec: CookSpec) -> None:
        result_df = _run_check(context.spark, options.kind, spec)
        if result_df is not None:
            print(spec.table)
            write_or_print(
                result_df,
                options.output
                and f"{options.output}/{spec.table.database}/{spec.table.table}",
            )

    return run_for_each_spec(context, options, check_table, workers=1)


def report(context: Context, options: Namespace) -> None:
    log_df = context.rows(options.run_log)
    if options.datasets:
        log_df = log_df.where(matches_any("dataset", options.datasets))
    write_or_print(REPORTS[options.kind](log_df, options), options.output)
