"""Command-line interface: each job and query is a subcommand with its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyloom import plans, streaming
from tallyloom.session import build_session

JOB_PACKAGES = (plans, streaming)


def discover_commands(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable]:
    """Return the ``run_*`` jobs and the queries defined in ``packages``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_command(function)
    }


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    is_query = (
        required == ["spark", "folder"] and signature.return_annotation is DataFrame
    )
    name = function.__name__
    return name.startswith("run_") or (is_query and not name.startswith(("_", "load_")))


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job or query."""
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(packages).items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        if not name.startswith("run_"):
            subparser.add_argument(
                "--save-to", help="a new Parquet folder; without it, rows are shown"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        required=required,
        default=None if required else parameter.default,
        type=parameter.annotation if parameter.annotation in (int, float) else str,
        nargs="+" if parameter.annotation in (list[str], Sequence[str]) else None,
        help=(
            "the path of a Parquet table" if parameter.annotation is DataFrame else None
        ),
    )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser(packages).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    result = function(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show()
