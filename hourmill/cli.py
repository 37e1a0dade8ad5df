"""Command-line interface.

Each public function in :mod:`hourmill.commands` is a subcommand, with its keyword parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from hourmill import commands
from hourmill.functions.times import as_utc
from hourmill.session import build_session
from hourmill.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print or write its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourmill").setLevel(logging.INFO)
    spark = build_session(f"hourmill {command.__name__}")
    warehouse_or_spark = (
        Warehouse(spark, options.pop("warehouse")) if "warehouse" in options else spark
    )

    result = command(warehouse_or_spark, **options)
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=80)
    elif result is not None:
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourmill", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if inspect.getmodule(command) is commands and not name.startswith("_"):
            doc = inspect.getdoc(command)
            summary = doc.partition("\n")[0]
            _add_command_arguments(
                subparsers.add_parser(
                    _to_kebab_case(name), help=summary, description=doc
                ),
                command,
            )
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command, output=None)
    signature = inspect.signature(command, eval_str=True)
    first_parameter, *parameters = signature.parameters.values()
    if first_parameter.annotation is Warehouse:
        parser.add_argument(
            "--warehouse", required=True, help="the folder of the tables"
        )
    for parameter in parameters:
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **_get_argument_options(parameter)
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    converter = _time if parameter.annotation is datetime else parameter.annotation
    if parameter.name == "run_time":
        return {"type": converter, "default": datetime.now(UTC), "help": "default: now"}
    if parameter.default is parameter.empty:
        return {"type": converter, "required": True}
    return {
        "type": converter,
        "default": parameter.default,
        "help": "default: %(default)r",
    }


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
