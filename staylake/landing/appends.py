"""Append accepted deliveries to fixed-schema raw tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylake.functions.months import is_monthly_file
from staylake.landing.deliveries import accepted, data_records, build_validation_report
from staylake.plans.raw_layer import append_fixed
from staylake.session import run_concurrently
from staylake.sources.raw import LISTING_COLUMNS, SUBURB_COLUMNS
from staylake.sources.store import TableStore

log = logging.getLogger(__name__)

DELIVERED_LISTINGS = "delivered_listings"
DELIVERED_SUBURBS = "delivered_suburbs"


def parse_listing_records(files: DataFrame) -> DataFrame:
    """Parse accepted listing files into records, mapping cells to columns by position."""
    column_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(LISTING_COLUMNS)
    )
    records = data_records(accepted(files, "listings"), "delivery_id")
    return records.selectExpr("delivery_id", "record_no", *column_exprs)


def parse_suburb_records(files: DataFrame) -> DataFrame:
    """Parse the first two columns of accepted suburb files, converting empty cells to null."""
    column_exprs = (
        f"nullif(cells[{index}], '') AS {name}"
        for index, name in enumerate(SUBURB_COLUMNS)
    )
    records = data_records(accepted(files, "lga_suburbs"), "delivery_id")
    return records.selectExpr("delivery_id", "record_no", *column_exprs)


def append_listing_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Append each new monthly listing file atomically and return the table."""
    monthly_files = files.filter(
        (col("kind") == "listings") & is_monthly_file(col("file_name"))
    )
    return _append(store, DELIVERED_LISTINGS, monthly_files, parse_listing_records)


def append_suburb_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Append the first two columns of each new suburb file and return the table."""
    suburb_files = files.filter(col("kind") == "lga_suburbs")
    return _append(store, DELIVERED_SUBURBS, suburb_files, parse_suburb_records)


def get_rejected_files(store: TableStore, table: str) -> DataFrame:
    """Return the deliveries to `table` that failed validation, with the reason."""
    return store.read(_ledger_table_name(table)).filter(col("status") != "accepted")


def _ledger_table_name(table: str) -> str:
    return f"{table}_ledger"


def _append(
    store: TableStore,
    table: str,
    files: DataFrame,
    parse_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append rows and their ledger entries in one transaction, so no delivery is loaded twice."""
    ledger = _ledger_table_name(table)
    partition = f"load-{store.version + 1}"
    with store.transaction():
        if table not in store or store.read(table, []).dtypes != parse_fn(files).dtypes:
            store.drop(ledger)
        if ledger in store:
            files = files.join(store.read(ledger), "delivery_id", "left_anti")
        run_concurrently(
            store.spark,
            lambda: append_fixed(store, table, parse_fn(files), partition),
            lambda: store.append(ledger, build_validation_report(files), partition),
        )
    if rejected_count := get_rejected_files(store, table).count():
        log.warning(
            "%d deliveries to %s were refused; see %s", rejected_count, table, ledger
        )
    return store.read(table)
