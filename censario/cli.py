"""Run any ready-made query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from censario.plans import (
    ages,
    census,
    files,
    maps,
    quality,
    report,
    schools,
    streams,
    values,
    views,
)
from censario.session import build_session

PLAN_MODULES = (
    census,
    report,
    ages,
    schools,
    maps,
    quality,
    files,
    streams,
    views,
    values,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`censario.plans`, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and an option for each of its keyword parameters."""
    parser = argparse.ArgumentParser(prog="censario", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, function in available_queries().items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "data_dir", help="the folder that holds the source tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not give one"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if isinstance(default, bool):
                subparser.add_argument(option, action="store_true")
            elif isinstance(default, tuple):
                subparser.add_argument(
                    option, nargs="+", default=default, help="default: %(default)s"
                )
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(
                    option, type=arg_type, default=default, help="default: %(default)s"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either show its first rows or write the full result as Parquet."""
    options = vars(build_parser().parse_args(argv))
    query = available_queries()[options.pop("query")]
    master = options.pop("master")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("censario").setLevel(logging.INFO)
    result = query(build_session(master), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)
