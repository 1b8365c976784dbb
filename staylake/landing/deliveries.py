"""Parse delivered CSV files and validate them for strict loading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    get,
    least,
    lit,
    posexplode,
    row_number,
    size,
    substring,
    transform,
    translate,
    when,
)

from staylake.functions import csv_text
from staylake.functions.columns import evaluate_once, named
from staylake.functions.months import BASELINE_FILE
from staylake.operators.ranking import first_per_key
from staylake.sources.raw import LISTING_COLUMNS, SUBURB_COLUMNS

# The order in which a feed's deliveries are applied.
ARRIVAL_ORDER_COLUMNS = ("arrived_at", "delivery_id")


def get_pending_extracts(files: DataFrame, baseline: str = BASELINE_FILE) -> DataFrame:
    """Return each feed's non-baseline extracts with their load order and archive names.

    Files are deduplicated by name, keeping the latest delivery. Each feed then has at most one row
    per six-digit name, so the window partition stays bounded regardless of the delivery count.
    """
    file_name = col("file_name")
    is_extract = (col("kind") == "listings") & file_name.rlike(r"^\d\d_\d{4}\.csv\z")
    latest_files = first_per_key(
        files.filter(is_extract & (file_name != baseline)),
        ["feed_id", "file_name"],
        [desc(column) for column in ARRIVAL_ORDER_COLUMNS],
    )
    year = substring(file_name, 4, 4).cast("int")
    month = substring(file_name, 1, 2).cast("int")
    timestamp = translate(
        substring(col("arrived_at").cast("string"), 1, 19), " -:", "-"
    )
    return latest_files.select(
        "feed_id",
        file_name,
        "delivery_id",
        *named(
            file_year=year,
            file_month=month,
            load_order=row_number().over(
                Window.partitionBy("feed_id").orderBy(year, month)
            ),
            archive_name=concat(
                substring(file_name, 1, 7), lit("_"), timestamp, lit(".csv")
            ),
        ),
    )


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Replace `content` with the `header` text, data `records` and expected cell count."""
    lines = col("lines")
    header_cells = coalesce(csv_text.cell_count(get(lines, 0)), lit(0))
    expected_cells = (
        when(col("kind") == "listings", len(LISTING_COLUMNS))
        .when(col("kind") == "lga_suburbs", len(SUBURB_COLUMNS))
        .otherwise(col("header_cells"))
    )
    return (
        files.withColumn("lines", evaluate_once(csv_text.split_records(col("content"))))
        .withColumn("header_cells", evaluate_once(header_cells))
        .withColumns(
            {
                "header": get(lines, 0),
                "records": F.slice(lines, 2, size(lines)),
                "expected_cells": expected_cells,
            }
        )
        .drop("content", "lines")
    )


def _count_cells(record: Column) -> Column:
    """Count a record's cells, ignoring extra cells in suburb files because they are truncated."""
    limit = when(col("kind") == "lga_suburbs", col("expected_cells"))
    return least(csv_text.cell_count(record), limit)


def _is_malformed(record: Column) -> Column:
    return csv_text.has_open_quote(record) | (
        _count_cells(record) != col("expected_cells")
    )


def validate(files: DataFrame) -> DataFrame:
    """Add each file's `header`, `records`, record counts and validation `status`.

    The status is 'empty' without a header, 'rejected' if any record is malformed, else 'accepted'.
    """
    status = (
        when(col("header").isNull(), "empty")
        .when(col("bad_records") > 0, "rejected")
        .otherwise("accepted")
    )
    malformed_count = size(F.filter("records", _is_malformed)).cast("bigint")
    return (
        _split_header_and_records(files)
        .withColumn("bad_records", evaluate_once(malformed_count))
        .withColumns({"data_records": size("records").cast("bigint"), "status": status})
    )


def build_validation_report(files: DataFrame) -> DataFrame:
    """Return one row per delivery with its counts and validation status."""
    return validate(files).select(
        "delivery_id", "header_cells", "data_records", "bad_records", "status"
    )


def accepted(files: DataFrame, *kinds: str) -> DataFrame:
    """Return the files of the given kinds that pass strict validation."""
    return validate(files.filter(col("kind").isin(*kinds))).filter(
        col("status") == "accepted"
    )


def _explode_records(files: DataFrame, *keep_columns: str) -> DataFrame:
    return files.select(
        *keep_columns, posexplode("records").alias("index", "record_text")
    ).select(
        *keep_columns,
        (col("index") + 1).cast("bigint").alias("record_no"),
        "record_text",
    )


def data_records(validated: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode files into one row per data record, with `keep_columns`, `record_no` and `cells`."""
    cells = evaluate_once(csv_text.split_cells(col("record_text")))
    return (
        _explode_records(validated, *keep_columns)
        .withColumn("cells", cells)
        .drop("record_text")
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return one row per malformed record, with its raw text and rejection reason."""
    text = col("record_text")
    actual = col("found_cells")
    expected = col("expected_cells")
    reason = (
        when(csv_text.has_open_quote(text), "unclosed_quote")
        .when(actual < expected, "too_few_cells")
        .otherwise("too_many_cells")
    )
    return (
        _explode_records(
            _split_header_and_records(files), "delivery_id", "kind", "expected_cells"
        )
        .filter(_is_malformed(text))
        .withColumn("found_cells", _count_cells(text))
        .select(
            "delivery_id", "record_no", expected, actual, reason.alias("reason"), text
        )
    )


def with_column_names(df: DataFrame) -> DataFrame:
    """Split each file's `header` into raw `headings` and sanitized, unique column `names`."""
    return (
        df.withColumn("headings", evaluate_once(csv_text.split_cells(col("header"))))
        .withColumn("names", evaluate_once(transform("headings", csv_text.safe_name)))
        .withColumn("names", csv_text.unique_names(col("names")))
    )


def header_columns(files: DataFrame) -> DataFrame:
    """Return one row per header cell of each file, with its sanitized column name."""
    headers = files.select(
        "delivery_id", csv_text.first_record(col("content")).alias("header")
    )
    cells = with_column_names(headers).select(
        "delivery_id",
        posexplode(arrays_zip("headings", "names")).alias("index", "cell"),
    )
    return cells.select(
        "delivery_id",
        *named(
            position=col("index") + 1,
            raw_name=coalesce("cell.headings", lit("")),
            column_name=col("cell.names"),
        ),
    )
