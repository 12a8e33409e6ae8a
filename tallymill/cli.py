"""Command-line interface: ``tallymill GROUP COMMAND ARGUMENTS``.

Each command is a function from ``tallymill.commands``. Parameters without a default become required
arguments, parameters with a default become options, and the docstring becomes the help text.
"""

import inspect
import logging
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from tallymill.bronze.undo import UndoError
from tallymill.commands import COMMANDS
from tallymill.feeds.files import FeedRejectedError
from tallymill.session import build_session
from tallymill.sources.csv_files import MissingColumnsError
from tallymill.sources.loads import LoadChecksumMismatchError
from tallymill.sources.manifests import VersionNotAvailableError
from tallymill.sources.versioned import SchemaMismatch
from tallymill.streaming.runner import StreamOptions

# Errors reported without a stack trace, which would only obscure their self-explanatory messages.
USER_ERRORS = (
    AnalysisException,
    UndoError,
    FeedRejectedError,
    FileExistsError,
    FileNotFoundError,
    LoadChecksumMismatchError,
    MissingColumnsError,
    SchemaMismatch,
    VersionNotAvailableError,
)

# Command functions keyed by group, then by command name.
Commands = Mapping[str, Mapping[str, Callable]]


def main(argv: Sequence[str] | None = None, offered: Commands = COMMANDS) -> None:
    """Run a command and show or save its result, if any."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session(f"tallymill {args.group} {args.command}", args.master)
    try:
        result = args.run(spark, **_build_kwargs(args.run, args))
    except USER_ERRORS as error:
        sys.exit(f"tallymill: {error}")
    if result is None:
        return
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.show_rows, truncate=False)


def build_parser(offered: Commands = COMMANDS) -> ArgumentParser:
    """Build the argument parser, with a subparser for each group and command."""
    parser = ArgumentParser(
        prog="tallymill", description="Run a tallymill job or report on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--save-to", help="write the result as Parquet instead of showing it"
    )
    parser.add_argument(
        "--show-rows", type=int, default=20, help="how many result rows to show"
    )
    group_parsers = parser.add_subparsers(dest="group", required=True)
    for group, functions in offered.items():
        command_parsers = group_parsers.add_parser(group).add_subparsers(
            dest="command", metavar="COMMAND", required=True
        )
        for name, function in functions.items():
            text = inspect.getdoc(function).replace("``", "")
            subparser = command_parsers.add_parser(
                name,
                help=text.splitlines()[0].replace("%", "%%"),
                description=text,
                formatter_class=RawDescriptionHelpFormatter,
            )
            subparser.set_defaults(run=function)
            _add_parameters(subparser, function)
    return parser


def _non_empty(text: str) -> str:
    """Reject an empty argument, which usually comes from an unset shell variable."""
    if not text:
        raise ArgumentTypeError("must not be empty")
    return text


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_parameters(parser: ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        annotation = parameter.annotation
        default = parameter.default
        option = "--" + parameter.name.replace("_", "-")
        arg_type = int if int in (annotation, *get_args(annotation)) else _non_empty
        if annotation is StreamOptions:
            _add_parameters(parser, StreamOptions)
        elif annotation is bool:
            parser.add_argument(option, action="store_true")
        elif get_origin(annotation) is Sequence:
            parser.add_argument(option, type=arg_type, nargs="+", default=default)
        elif default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            help_text = None if default is None else "default: %(default)s"
            parser.add_argument(option, type=arg_type, default=default, help=help_text)


def _build_kwargs(function: Callable, args: Namespace) -> dict[str, object]:
    def get_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is StreamOptions:
            return StreamOptions(**_build_kwargs(StreamOptions, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_cli_parameters(function)
    }
