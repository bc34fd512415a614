"""Command-line interface for running jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.text import PROVINCE_PATTERN
from tillscope.jobs.customer_table import run_customer_table
from tillscope.jobs.inputs import PurchaseFiles
from tillscope.jobs.net_sales import run_net_sales
from tillscope.jobs.purchase_analysis import run_purchase_analysis
from tillscope.jobs.segment_history import run_segment_history
from tillscope.jobs.user_analysis import run_user_analysis
from tillscope.plans.index import named_queries
from tillscope.session import build_session
from tillscope.sources.json_files import write_json_lines


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and print the first rows of each of its results."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(dict(arguments.conf))
    for name, result_df in arguments.run(spark, arguments).items():
        print(name)
        result_df.show(arguments.show, truncate=60)


def _run_users(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    options = (arguments.as_of, arguments.exact, arguments.province_pattern)
    return vars(run_user_analysis(spark, arguments.input, arguments.output, *options))


def _run_purchases(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    return vars(
        run_purchase_analysis(spark, _build_purchase_files(arguments), arguments.output)
    )


def _run_net_sales(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    return vars(
        run_net_sales(spark, _build_purchase_files(arguments), arguments.output)
    )


def _run_customers(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    files = _build_purchase_files(arguments)
    return {
        "customers": run_customer_table(
            spark, arguments.users, files, arguments.output, arguments.as_of
        )
    }


def _run_segment_history(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    return vars(
        run_segment_history(spark, arguments.input, arguments.output, *arguments.months)
    )


def _run_query(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    query = named_queries()[arguments.name]
    if "output_dir" in inspect.signature(query).parameters:
        return {arguments.name: query(spark, arguments.data, arguments.output)}
    result_df = query(spark, arguments.data)
    return {
        arguments.name: (
            write_json_lines(result_df, arguments.output)
            if arguments.output
            else result_df
        )
    }


def _build_purchase_files(arguments: argparse.Namespace) -> PurchaseFiles:
    paths = (arguments.input, arguments.catalog, arguments.taxonomy)
    return PurchaseFiles(
        *paths,
        multiline_catalog=not arguments.json_lines,
        draw_labels=arguments.draw_labels,
    )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common_options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print of each result",
    )

    job_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    job_options.add_argument(
        "--output", required=True, help="folder that gets one folder per result"
    )

    purchase_options = argparse.ArgumentParser(add_help=False, parents=[job_options])
    purchase_options.add_argument(
        "--input",
        required=True,
        help="Parquet file, folder or glob of purchase records",
    )
    purchase_options.add_argument(
        "--catalog",
        required=True,
        help="JSON file, folder or glob of catalog documents",
    )
    purchase_options.add_argument(
        "--taxonomy",
        help="Parquet table of leaf and main_category, in place of the built-in one",
    )
    purchase_options.add_argument(
        "--json-lines",
        action="store_true",
        help="catalog files hold one document per line",
    )
    purchase_options.add_argument(
        "--draw-labels",
        action="store_true",
        help="invent payment methods and statuses if absent",
    )

    parser = argparse.ArgumentParser(
        prog="tillscope", description="Customer and purchase analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    users = subparsers.add_parser(
        "users",
        parents=[job_options],
        help="quality report, high-value segment and chart data",
    )
    users.add_argument(
        "--input", required=True, help="Parquet file, folder or glob of user records"
    )
    users.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day on which accounts are aged",
    )
    users.add_argument(
        "--exact", action="store_true", help="use exact instead of approximate cuts"
    )
    users.add_argument(
        "--province-pattern",
        default=PROVINCE_PATTERN,
        help="its first group is an address's province",
    )
    users.set_defaults(run=_run_users)

    purchases = subparsers.add_parser(
        "purchases",
        parents=[purchase_options],
        help="payments, seasons, sequences and refunds",
    )
    purchases.set_defaults(run=_run_purchases)

    net_sales = subparsers.add_parser(
        "net-sales",
        parents=[purchase_options],
        help="sales ledger and monthly reconciliation",
    )
    net_sales.set_defaults(run=_run_net_sales)

    customers = subparsers.add_parser(
        "customers",
        parents=[purchase_options],
        help="one row per customer from all analyses",
    )
    customers.add_argument(
        "--users", required=True, help="Parquet file, folder or glob of user records"
    )
    customers.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the reporting day",
    )
    customers.set_defaults(run=_run_customers)

    history = subparsers.add_parser(
        "segment-history",
        parents=[job_options],
        help="the high-value segment month by month",
    )
    history.add_argument(
        "--input", required=True, help="Parquet file, folder or glob of user records"
    )
    history.add_argument(
        "--months",
        type=_parse_month,
        nargs=2,
        required=True,
        metavar="YYYY-MM",
        help="first and last",
    )
    history.set_defaults(run=_run_segment_history)

    query = subparsers.add_parser(
        "query", parents=[common_options], help="run a named query"
    )
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder that holds the raw tables")
    query.add_argument(
        "--output",
        help="folder for the result alone; what it holds is replaced or resumed",
    )
    query.set_defaults(run=_run_query)
    return parser
