"""Command-line interface. Every command exits with status 1 on any failure, so schedulers can detect it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tablecook.cli import loading, publishing, reports
from tablecook.cli.context import TABLE_ARGUMENT_HELP, Context
from tablecook.errors import TablecookError, format_error
from tablecook.session import build_session

log = logging.getLogger("tablecook")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablecook",
        description="Extract, cook and publish tables with Spark.",
        epilog=TABLE_ARGUMENT_HELP,
    )
    parser.add_argument(
        "--connections",
        metavar="FILE",
        help="a TOML file with a section per database server",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command_module in (loading, publishing, reports):
        command_module.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        context = Context.of(
            build_session(f"tablecook {options.command}"), options.connections
        )
        failure_count = options.run(context, options)
    except Exception as error:
        log.error(
            "%s failed: %s",
            options.command,
            format_error(error),
            exc_info=not isinstance(error, TablecookError),
        )
        return 1
    return 1 if failure_count else 0
