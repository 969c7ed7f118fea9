"""Command-line interface. Each public function in ``commands`` is a subcommand; ``job NAME`` runs a ``plans`` job.

Parameters without a default become positional arguments, and the rest become options.
"""

import argparse
import inspect
import signal
import threading
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from tickweir import commands
from tickweir.plans.catalog import jobs, get_public_functions
from tickweir.session import get_session
from tickweir.streaming.service import Service


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_session_parser(
        "tickweir", "Ingest, store, monitor and analyze trade ticks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_commands(
        subparsers,
        {
            name.replace("_", "-"): function
            for name, function in get_public_functions(commands).items()
        },
    )
    job_parser = subparsers.add_parser(
        "job", help="Run a job over a data folder; 'job --help' lists them."
    )
    add_commands(job_parser.add_subparsers(required=True, metavar="JOB"), jobs())
    run(parser.parse_args(argv))


def run(args: argparse.Namespace) -> None:
    """Run a parsed command. A service runs until SIGTERM or SIGINT and then finishes its pending writes."""
    kwargs = dict(vars(args))
    function = kwargs.pop("function")
    output = kwargs.pop("output", None)
    spark = get_session(
        kwargs.pop("master"),
        dict(setting.split("=", 1) for setting in kwargs.pop("conf")),
    )
    result = function(spark, **kwargs)
    if isinstance(result, Service):
        stop_event = threading.Event()
        for signum in (signal.SIGTERM, signal.SIGINT):
            signal.signal(signum, lambda *_: stop_event.set())
        with result:
            result.run_until(stop_event.is_set)
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print(result)


def build_session_parser(prog: str, description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the options that configure the Spark session."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of Spark's own configuration",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def add_commands(subparsers, functions: Mapping[str, Callable]) -> None:
    """Register each function as a subcommand. Its first parameter must be the Spark session."""
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=function)
        for parameter in list(signature.parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                argument_options = _get_argument_options(parameter.annotation)
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **argument_options,
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="a new folder for the result as Parquet, instead of a preview",
            )


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing an option of the annotated type."""
    if isinstance(annotation, types.UnionType):
        return _get_argument_options(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(typing.get_args(annotation)[0])}
    options_by_type = {
        datetime: {"type": _parse_timestamp, "metavar": "ISO_TIME"},
        timedelta: {"type": _parse_seconds, "metavar": "SECONDS"},
    }
    return options_by_type.get(annotation, {"type": annotation})


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
