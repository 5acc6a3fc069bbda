"""Close the books, or run a ready-made query, from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from tallybridge.jobs.closing import close_books
from tallybridge.jobs.intake import InvalidDataError
from tallybridge.queries.catalog import all_queries
from tallybridge.session import build_session
from tallybridge.sinks.datasets import write_parquet
from tallybridge.sources.currencies import ISO_CURRENCIES
from tallybridge.sources.tariffs import read_tariffs

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallybridge").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except InvalidDataError as error:
        sys.exit(f"stopped: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybridge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    close_parser = subparsers.add_parser(
        "close-books", help="turn raw deliveries into all reports"
    )
    close_parser.add_argument(
        "--input", required=True, help="folder of ZIP archives and register CSVs"
    )
    close_parser.add_argument(
        "--output", required=True, help="folder for the published datasets"
    )
    close_parser.add_argument(
        "--tariffs", required=True, help="tariff table, as CSV or Parquet"
    )
    close_parser.add_argument(
        "--company", required=True, help="the company's name as a provider"
    )
    close_parser.add_argument(
        "--currencies", nargs="+", default=ISO_CURRENCIES, help="accepted codes"
    )
    close_parser.add_argument(
        "--banks", nargs="+", help="providers that charge a monthly price"
    )
    close_parser.add_argument(
        "--strict", action="store_true", help="stop at invalid or unreadable input"
    )
    close_parser.add_argument(
        "--large-register",
        action="store_true",
        help="split register files between tasks, so that they may be of any size",
    )
    close_parser.set_defaults(command=_run_close_books)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query and store its result"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    query_parser.add_argument("--output", required=True, help="folder for the result")
    query_parser.add_argument("--company", help="the company's name as a provider")
    query_parser.set_defaults(command=_run_query)

    list_parser = subparsers.add_parser("list", help="list the ready-made queries")
    list_parser.set_defaults(command=_list_queries)
    return parser


def _run_close_books(options: argparse.Namespace) -> None:
    spark = build_session()
    report = close_books(
        spark,
        options.input,
        options.output,
        read_tariffs(spark, options.tariffs),
        options.company,
        currencies=options.currencies,
        banks=options.banks,
        strict=options.strict,
        large_register=options.large_register,
    )
    report.orderBy("year_month", "currency").show(_MAX_DISPLAY_ROWS, truncate=False)
    for row in spark.read.csv(f"{options.output}/conclusions", header=True).collect():
        print(row.conclusion)


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    cli_kwargs = {"output_dir": options.output, "company": options.company}
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in cli_kwargs.items()
        if value and name in query_params
    }
    result = query(build_session(), options.data, **kwargs)
    write_parquet(result, options.output, options.name).show(_MAX_DISPLAY_ROWS)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")
