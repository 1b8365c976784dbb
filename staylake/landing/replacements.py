"""Full-refresh raw tables whose schema comes from file headers. Each delivery overwrites them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    posexplode,
    size,
    when,
)

from staylake.functions.columns import named
from staylake.landing.deliveries import (
    ARRIVAL_ORDER_COLUMNS,
    accepted,
    data_records,
    with_column_names,
)
from staylake.landing.progress import incremental_transaction, get_latest_per_feed
from staylake.operators.sequences import OrderedRows
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore

HEADER_DEFINED_KINDS = ("census", "lga_codes")
FEED_TABLES = "feed_tables"
FEED_CELLS = "feed_cells"


def _parse_headers(files: DataFrame) -> DataFrame:
    files_with_names = with_column_names(accepted(files, *HEADER_DEFINED_KINDS))
    return files_with_names.select("feed_id", *ARRIVAL_ORDER_COLUMNS, "names")


def _with_table_columns(headers: DataFrame) -> DataFrame:
    """Add each delivery's schema `action` and the resulting column names of its feed's table.

    A header with the same column count as the table keeps the existing names; any other header
    replaces them.
    """
    column_count = size("names")
    prev_column_count = col("width_before")
    action = when(prev_column_count.isNull(), "create").when(
        prev_column_count == column_count, "keep"
    )
    new_names = when(~prev_column_count.eqNullSafe(column_count), col("names"))
    ordered_headers = (
        OrderedRows.of(
            materialize(headers, "headers"), ["feed_id"], ARRIVAL_ORDER_COLUMNS
        )
        .with_nearest("width_before", column_count)
        .with_nearest("names_before", new_names)
    )
    return ordered_headers.rows.withColumns(
        {
            "action": action.otherwise("rebuild"),
            "table_names": coalesce(new_names, "names_before"),
        }
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report whether each accepted delivery creates, keeps or rebuilds its feed's table schema."""
    return _with_table_columns(_parse_headers(files)).select(
        "delivery_id",
        "feed_id",
        "action",
        *named(
            table_columns=array_join("table_names", ","),
            names_differ=col("names") != col("table_names"),
        ),
    )


def replace_feed_tables(store: TableStore, files: DataFrame) -> DataFrame:
    """Overwrite each feed with its latest accepted delivery and return all tables in long format.

    Feeds without a newer accepted delivery keep their stored data. Out-of-order deliveries are
    rejected; see `incremental_transaction`.
    """
    with incremental_transaction(store, FEED_TABLES, _parse_headers(files)) as headers:
        latest = get_latest_per_feed(_with_table_columns(headers))
        store.replace(
            FEED_TABLES,
            latest.selectExpr(
                "feed_id", *ARRIVAL_ORDER_COLUMNS, "table_names AS names"
            ),
        )
        current_tables = store.read(FEED_TABLES).select("delivery_id", "names")
        cells = _explode_cells(files.join(current_tables, "delivery_id"))
        if FEED_CELLS in store:
            unchanged_tables = current_tables.join(files, "delivery_id", "left_anti")
            unchanged_cells = store.read(FEED_CELLS).join(
                unchanged_tables, "delivery_id", "left_semi"
            )
            cells = cells.unionByName(unchanged_cells)
        store.replace(FEED_CELLS, cells)
    return store.read(FEED_CELLS)


def _explode_cells(files_with_names: DataFrame) -> DataFrame:
    accepted_files = accepted(files_with_names, *HEADER_DEFINED_KINDS)
    cells = data_records(accepted_files, "feed_id", "delivery_id", "names").select(
        "*", posexplode(arrays_zip("names", "cells")).alias("index", "cell")
    )
    return cells.selectExpr(
        "feed_id",
        "record_no",
        "index + 1 AS position",
        "delivery_id",
        "cell.names AS column_name",
        "cell.cells AS value",
    )
