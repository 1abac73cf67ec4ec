"""Command-line interface with one subcommand per job or analysis and one option per function parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from tallyhouse import catalog
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.datasets import FORMATS, Source
from tallyhouse.sources.warehouse import Connection


def parse_source(text: str) -> Source:
    """Parse ``<format>=<location>``. A location without a format is treated as a Parquet path."""
    prefix, _, location = text.partition("=")
    return Source(location, prefix) if prefix in FORMATS else Source(text)


ARGUMENT_PARSERS = {
    Source: parse_source,
    Connection: Connection.from_file,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each function's docstring as the help text of its subcommand."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Product, retail and experiment analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, func in {
        **catalog.discover_jobs(),
        **catalog.discover_analyses(),
    }.items():
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(function=func)
        _add_parameters(subparser, func)
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; default: print its first rows",
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, func: Callable) -> None:
    hints = get_type_hints(func)
    for name, parameter in list(inspect.signature(func).parameters.items())[1:]:
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=ARGUMENT_PARSERS.get(arg_type, arg_type),
            nargs="+" if get_origin(hints[name]) is Sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            metavar=(
                "[FORMAT=]LOCATION" if arg_type is Source else arg_type.__name__.upper()
            ),
            help=None if required else f"default: {parameter.default}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    func = options.pop("function")
    output_path = options.pop("output")
    result_df = func(build_session(f"tallyhouse {func.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)
