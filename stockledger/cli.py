"""Run a named query or job: ``python -m stockledger NAME --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockledger.operators.lookups import UnlistedIdError
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.plans.posting import ClosedBooksError
from stockledger.queries import (
    counts,
    demand,
    inventory,
    loading,
    orders,
    planning,
    predictions,
    purchasing,
    shipping,
    stock,
    streams,
    tables,
)
from stockledger.schemas import SchemaError
from stockledger.session import get_session
from stockledger.sources.manifests import IncompleteError

_MODULES = [
    tables,
    loading,
    stock,
    orders,
    counts,
    purchasing,
    shipping,
    inventory,
    demand,
    planning,
    predictions,
    streams,
]


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all public queries and jobs, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_options(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    params = inspect.signature(query).parameters
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data",
        dest="data_dir",
        metavar="FOLDER",
        help="the input tables, as NAME.parquet",
    )
    if "landing_dir" in params:
        source.add_argument(
            "--landing",
            dest="landing_dir",
            metavar="FOLDER",
            help="the landed tables, as NAME.csv",
        )
    if "inbox_dir" in params:
        subparser.add_argument(
            "--inbox",
            dest="inbox_dir",
            metavar="FOLDER",
            help="the files to post, as NAME.csv",
        )
    if "out_dir" in params:
        subparser.add_argument(
            "--out",
            dest="out_dir",
            metavar="FOLDER",
            required=True,
            help="where the job writes",
        )
    if "period" in params:
        for option, day in (
            ("--start", DEFAULT_PERIOD.start),
            ("--end", DEFAULT_PERIOD.end),
        ):
            subparser.add_argument(
                option,
                type=date.fromisoformat,
                default=day,
                help="of the period (%(default)s)",
            )
    if "strict" in params:
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on ids missing from the master tables",
        )
    for name, param in params.items():
        if (param_type := type(param.default)) in (int, float):
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option,
                type=param_type,
                default=param.default,
                metavar="N",
                help="(%(default)s)",
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not the screen",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockledger", description="Inventory, purchasing and delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in commands().items():
        _add_options(
            subparsers.add_parser(name, help=query.__doc__, description=query.__doc__),
            query,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    query = commands()[options.pop("name")]
    save_path = options.pop("save")
    if "start" in options:
        try:
            options["period"] = Period(options.pop("start"), options.pop("end"))
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = query(get_session(), **options)
    except (ClosedBooksError, IncompleteError, SchemaError, UnlistedIdError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n=100, truncate=40)
