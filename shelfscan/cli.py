"""CLI that exposes each function in :mod:`shelfscan.queries` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from shelfscan.plans.outputs import Outputs
from shelfscan.queries import (
    catalogue,
    cleaning,
    crawls,
    estimates,
    files,
    history,
    jobs,
    loading,
    quality,
    streams,
)
from shelfscan.session import build_session
from shelfscan.sources.scratch import scratch_scope

Commands = dict[str, Callable[..., DataFrame]]


def discover_commands(*modules: ModuleType) -> Commands:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


COMMANDS = discover_commands(
    jobs,
    crawls,
    files,
    cleaning,
    loading,
    catalogue,
    quality,
    history,
    streams,
    estimates,
)


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> None:
    """Run a command and print the first rows of its result and of any reports in its output folder."""
    args = _build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfscan").setLevel(logging.INFO)
    spark = build_session(args.master)
    query = commands[args.command]
    options = {
        name: _get_option_value(name, default, args)
        for name, default in _get_parameter_defaults(query).items()
    }

    with scratch_scope(spark):
        result_df = query(spark, args.data_dir, **options)
        if args.save:
            result_df.write.parquet(args.save)
            result_df = spark.read.parquet(args.save)
        reports = (
            Outputs(options["out_dir"]).reports(spark) if options.get("out_dir") else {}
        )
        for name, df in (reports | {"result": result_df}).items():
            print(name)
            _sort_by_rank(df).show(args.show, truncate=40)


def _build_parser(queries: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfscan", description="Turns crawled shop pages into catalogue tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the whole result, as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print of each table",
        )
        for parameter, default in _get_parameter_defaults(query).items():
            if is_dataclass(default):
                for field, value in asdict(default).items():
                    _add_option(subparser, _get_option_name(parameter, field), value)
            else:
                _add_option(subparser, parameter, default)
    return parser


def _get_parameter_defaults(query: Callable) -> dict[str, object]:
    """Return the query's parameter defaults by name, skipping the Spark session and data folder."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(query).parameters.values())[2:]
    }


def _get_option_name(parameter: str, field: str) -> str:
    """Return the option name of a dataclass field: ``<field>`` for ``rules``, ``old_<field>`` for ``old_rules``."""
    return "_".join([*parameter.split("_")[:-1], field])


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "*", "type": type(default[0]) if default else str}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        help="default: %(default)s",
        **kwargs
    )


def _get_option_value(name: str, default: object, args: argparse.Namespace) -> object:
    if is_dataclass(default):
        return replace(
            default,
            **{
                field: getattr(args, _get_option_name(name, field))
                for field in asdict(default)
            }
        )
    return getattr(args, name)


def _sort_by_rank(df: DataFrame) -> DataFrame:
    """Sort a ranked result by its grouping columns (those before ``place``), then by ``place``."""
    return (
        df.orderBy(df.columns[: df.columns.index("place") + 1])
        if "place" in df.columns
        else df
    )
