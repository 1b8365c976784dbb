"""CLI to load, update, backfill, stream into and validate a warehouse, or run a single query."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from staylake.functions.months import OutOfOrderError
from staylake.plans.backfill import backfill
from staylake.plans.monthly import run_monthly
from staylake.plans.quality import MINIMUM_ROWS, QualityError, all_checks_passed
from staylake.plans.raw_layer import RAW_LISTINGS, LandingFolder, load_baseline
from staylake.plans.warehouse import Warehouse
from staylake.session import get_session
from staylake.sources.store import TableStore
from staylake.streaming.inbox import Inbox
from staylake.streaming.layers import start_marts_stream

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("staylake").setLevel(logging.INFO)
    try:
        return args.run(get_session(), args) or 0
    except (FileNotFoundError, OutOfOrderError, QualityError) as error:
        logging.error("%s: %s", type(error).__name__, error)
        return 1


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Empty the warehouse and load the baseline and reference files as raw text."""
    load_baseline(TableStore(spark, args.warehouse), args.landing)


def _run_monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pending monthly files in order, updating every layer after each file."""
    warehouse = Warehouse(spark, args.warehouse)
    run_log = run_monthly(
        warehouse, args.landing, args.bootstrap, args.fatal_tests, args.catch_up
    )
    run_log.orderBy("raw_rows").show(_MAX_DISPLAY_ROWS)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill an earlier month from a pending late-arriving or corrected file."""
    landing = LandingFolder(spark, args.landing)
    if args.file not in landing.waiting_months():
        raise FileNotFoundError(
            f"no monthly file {args.file} is waiting in {landing.root}"
        )
    backfill(Warehouse(spark, args.warehouse), landing.read_listings(args.file))
    landing.archive(landing.listing_file(args.file))


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a folder of Parquet extracts into a bootstrapped warehouse."""
    inbox = Inbox(args.inbox, args.interval)
    start_marts_stream(Warehouse(spark, args.warehouse), inbox).awaitTermination()


def _run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the table tests and row-count checks; exit with status 1 if any fail."""
    warehouse = Warehouse(spark, args.warehouse)
    counts = warehouse.count_rows(warehouse.table(RAW_LISTINGS), **dict(args.minimum))
    reports = [warehouse.test("check", afresh=True), counts]
    for report in reports:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if all(map(all_checks_passed, reports)) else 1


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query, such as market.mortgage_cover, on a folder of raw Parquet tables."""
    result = args.name(spark, args.data_dir)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _resolve_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"staylake.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _parse_min_rows(text: str) -> tuple[str, int]:
    table, _, min_rows = text.partition("=")
    if table not in MINIMUM_ROWS or not min_rows.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected TABLE=ROWS for one of {', '.join(MINIMUM_ROWS)}"
        )
    return table, int(min_rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        return subparser

    add_command("load", _run_load, "landing", "warehouse")

    monthly_cmd = add_command("monthly", _run_monthly, "landing", "warehouse")
    monthly_cmd.add_argument(
        "--bootstrap", action="store_true", help="empty the warehouse first"
    )
    monthly_cmd.add_argument(
        "--fatal-tests", action="store_true", help="stop at a failed table test"
    )
    monthly_cmd.add_argument(
        "--catch-up", action="store_true", help="build once for all waiting files"
    )

    backfill_cmd = add_command("backfill", _run_backfill, "landing", "warehouse")
    backfill_cmd.add_argument("file", help="its name, as in 07_2020.csv")

    follow_cmd = add_command("follow", _run_follow, "inbox", "warehouse")
    follow_cmd.add_argument(
        "--interval", help="keep running, and look this often, as in '10 minutes'"
    )

    check_cmd = add_command("check", _run_check, "warehouse")
    check_cmd.add_argument(
        "--minimum",
        type=_parse_min_rows,
        action="append",
        default=[],
        metavar="TABLE=ROWS",
    )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", type=_resolve_query, help="module and function in staylake.queries"
    )
    query_cmd.add_argument("data_dir", help="the folder of raw Parquet tables")
    query_cmd.add_argument("--to", help="write the result to this new Parquet folder")
    return parser
