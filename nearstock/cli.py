"""Command-line interface. Each job and built-in query is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from nearstock.catalog import discover_queries
from nearstock.commands import JOBS
from nearstock.config import LossRules, SalesFilters
from nearstock.session import build_session
from nearstock.sinks.reports import publish_report, publish_table
from nearstock.sources.checks import InputError


def _build_settings(settings_cls: type, overrides: dict) -> object:
    """Instantiate a settings class, overriding its defaults with values parsed from JSON."""

    def coerce_value(name: str, value: object) -> object:
        default = getattr(settings_cls, name, None)
        if isinstance(default, date):
            return date.fromisoformat(value)
        return (
            float(value)
            if isinstance(default, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return settings_cls(
        **{name: coerce_value(name, value) for name, value in overrides.items()}
    )


def _json_option_parsers(settings_cls: type) -> dict[str, Callable]:
    def settings(text: str) -> object:
        return _build_settings(settings_cls, json.loads(text))

    def named_settings(text: str) -> dict:
        return {
            name: _build_settings(settings_cls, overrides)
            for name, overrides in json.loads(text).items()
        }

    return {
        settings_cls.__name__: settings,
        f"Mapping[str, {settings_cls.__name__}]": named_settings,
    }


JSON_OPTION_PARSERS = (
    _json_option_parsers(LossRules)
    | _json_option_parsers(SalesFilters)
    | {"Sequence[str]": json.loads}
)
OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    **JSON_OPTION_PARSERS,
}
OPTION_HELP = {
    "location": "the warehouse: a folder of Parquet tables, or catalog:<database>",
    "source": "the exported file or folder",
    "output": "the folder below which results are stored",
    "as_of": "the run date; the last full week before it is reported",
    "rules": 'the loss rules that differ from the usual ones, such as {"overdue_days": 35}',
    "scenarios": "an object from each scenario's name to the loss rules that it changes",
    "filters": 'the sales filters that differ from the usual ones, such as {"start": "2017-04-01"}',
    "filter_sets": "an object from each set's name to the sales filters that it changes",
}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name not in OPTION_TYPES:
            continue
        required = parameter.default is parameter.empty
        show_default = (
            not required
            and parameter.default is not None
            and type_name not in JSON_OPTION_PARSERS
        )
        default_help = f" (default: {parameter.default})" if show_default else ""
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=OPTION_TYPES[type_name],
            required=required,
            default=argparse.SUPPRESS,
            metavar=(
                "YYYY-MM-DD"
                if type_name == "date"
                else "JSON" if type_name in JSON_OPTION_PARSERS else None
            ),
            help=(OPTION_HELP.get(name, "") + default_help).strip(),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="nearstock", description="Sales, returns and supply-chain jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in [*JOBS, *discover_queries().values()]:
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        group = subparser.add_mutually_exclusive_group()
        group.add_argument(
            "--save-csv",
            metavar="FOLDER",
            help="publish the result as CSV in FOLDER/COMMAND",
        )
        group.add_argument(
            "--save-parquet",
            metavar="FOLDER",
            help="publish the result as Parquet in FOLDER/COMMAND",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    function, csv_dir, parquet_dir = map(
        options.pop, ["function", "save_csv", "save_parquet"]
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nearstock").setLevel(logging.INFO)
    try:
        result_df = function(build_session(f"nearstock {function.__name__}"), **options)
    except (InputError, AnalysisException) as error:
        print(f"nearstock: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    if csv_dir:
        result_df = publish_report(result_df, csv_dir, function.__name__)
    elif parquet_dir:
        result_df = publish_table(result_df, parquet_dir, function.__name__)
    result_df.show()
    return 0
