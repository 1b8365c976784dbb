"""Data quality audits on raw text: parse failures, parsing profiles and drift across files."""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    every,
    inline,
    lag,
    length,
    lit,
    posexplode,
    size,
    struct,
    trim,
    trunc,
    when,
    year,
)

from staylake.functions import parsing
from staylake.functions.arithmetic import percent_change
from staylake.functions.columns import named
from staylake.functions.months import file_month
from staylake.models.listings import (
    OBSERVATION_KEY,
    filter_monthly_rows,
    typed_columns,
    parse_raw_rows,
)
from staylake.sources.raw import LISTING_COLUMNS
from staylake.sources.store import TableStore

CELL_QUARANTINE = "cell_quarantine"


class CellParseError(ValueError):
    """Raised in strict mode when a cell cannot be parsed as its target type."""


@cache
def _invalid_cell_conditions() -> dict[str, Column]:
    """Map each typed column to a condition matching raw values that are present but unparseable.

    Cleaning converts these values to null, whereas a strict cast would fail on them. A condition
    may evaluate to null.
    """
    numeric_columns = (
        "accommodates",
        "availability_30",
        "number_of_reviews",
        "review_scores_rating",
    )
    has_value = {name: col(name) != parsing.MISSING_MARKER for name in numeric_columns}
    for name in ("listing_id", "host_id"):
        has_value[name] = trim(name) != ""
    for name in ("scraped_date", "host_since"):
        has_value[name] = parsing.detect_date_format(col(name)) != "other"
    has_value["price"] = parsing.strip_non_numeric(col("price")).isNotNull()
    return {
        name: typed_columns()[name].isNull() & present
        for name, present in has_value.items()
    }


def has_invalid_cell() -> Column:
    """Return true for a raw row with at least one invalid cell, otherwise false or null."""
    return reduce(or_, _invalid_cell_conditions().values())


def find_invalid_cells(raw_df: DataFrame) -> DataFrame:
    """Return one row per invalid cell in the monthly files, with columns to trace its source."""
    invalid_cells = (
        when(is_invalid, struct(*named(column_name=lit(name), raw_value=col(name))))
        for name, is_invalid in _invalid_cell_conditions().items()
    )
    return (
        filter_monthly_rows(raw_df)
        .filter(has_invalid_cell())
        .select(
            "source_file",
            *named(
                raw_listing_id=col("listing_id"), raw_scraped_date=col("scraped_date")
            ),
            inline(array(*invalid_cells)),
        )
        .filter(col("column_name").isNotNull())
    )


def quarantine_cells(
    store: TableStore, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with the invalid cells. If `strict`, raise if any exist."""
    store.replace(CELL_QUARANTINE, find_invalid_cells(raw_df))
    quarantined = store.read(CELL_QUARANTINE)
    if strict and (example := quarantined.first()):
        raise CellParseError(
            f"see {CELL_QUARANTINE} in {store.root}: {example.asDict()}"
        )
    return quarantined


def profile_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw date with its detected format, parsed date and row count."""
    raw_dates = raw_df.unpivot(
        [], ["scraped_date", "host_since"], "column_name", "raw_value"
    )
    raw_value = col("raw_value")
    return raw_dates.groupBy("column_name", raw_value).agg(
        *named(
            format=parsing.detect_date_format(raw_value),
            parsed_date=parsing.parse_date(raw_value),
            row_count=count("*"),
        )
    )


def profile_price_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw price with its parsed amount, parse status and row count."""
    raw_price = col("raw_price")
    price = parsing.parse_price(raw_price)
    status = (
        when(price.isNotNull(), "ok")
        .when(parsing.strip_non_numeric(raw_price).isNull(), "missing")
        .otherwise("invalid")
    )
    prices = raw_df.select(col("price").alias("raw_price"))
    return prices.groupBy(raw_price).agg(
        *named(price=price, status=status, row_count=count("*"))
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile nulls, blanks, missing markers, padding, cardinality and max length per file column.

    Cells are pre-aggregated by value, so each distinct value is evaluated once.
    """
    cells = raw_df.unpivot("source_file", list(LISTING_COLUMNS), "column_name", "value")
    value, trimmed = col("value"), trim("value")

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        cells.groupBy("source_file", "column_name", value)
        .count()
        .groupBy("source_file", "column_name")
        .agg(
            *named(
                row_count=F.sum("count"),
                null_count=count_cells_where(value.isNull()),
                blank_count=count_cells_where(trimmed == ""),
                marker_count=count_cells_where(trimmed == parsing.MISSING_MARKER),
                padded_count=count_cells_where((trimmed != "") & (trimmed != value)),
                distinct_count=count(value),
                max_length=F.max(length(value)),
            )
        )
    )


def profile_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, non-empty cells and characters per string column, for load reconciliation."""

    def profile_table(table: str) -> DataFrame:
        column_stats = (
            f"struct('{name}' AS column_name, {position} AS position, count(*) AS row_count,"
            f" count_if(`{name}` != '') AS filled_count,"
            f" coalesce(sum(length(`{name}`)), 0) AS char_count)"
            for position, name in enumerate(tables[table].columns, 1)
        )
        totals = tables[table].selectExpr(
            f"array({', '.join(column_stats)}) AS columns"
        )
        return totals.select(lit(table).alias("table_name"), inline("columns"))

    return reduce(DataFrame.unionByName, map(profile_table, tables))


def find_duplicate_observations(raw_df: DataFrame) -> DataFrame:
    """Return duplicated (listing, date) keys. More than one variant indicates a conflict."""
    # Partial aggregation collapses any number of exact duplicates before the first shuffle.
    variants = (
        parse_raw_rows(raw_df)
        .groupBy(*typed_columns())
        .agg(*named(copies=count("*"), files=collect_set("loaded_in")))
    )
    # Each variant has exactly one row at position 0, so it can be counted without its other columns.
    exploded_files = posexplode("files").alias("position", "file")
    variant_files = variants.select(
        *OBSERVATION_KEY, "scrape_id", "host_id", "copies", exploded_files
    )
    is_first = col("position") == 0
    all_have_ids = every(col("scrape_id").isNotNull())
    key_stats = (
        variant_files.repartition(*OBSERVATION_KEY)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            *named(
                row_count=F.sum(when(is_first, col("copies"))),
                variant_count=count_if(is_first),
                file_count=size(collect_set("file")).cast("bigint"),
                host_count=count_distinct("host_id"),
                kept_scrape_id=when(all_have_ids, F.max("scrape_id")),
            )
        )
    )
    return key_stats.filter("row_count > 1")


def profile_volume_and_freshness(raw_df: DataFrame) -> DataFrame:
    """Compare each monthly file's row count to the previous file, and its dates to its month."""
    scraped_date = col("day")
    month = col("file_month")
    row_count = col("row_count")
    scraped_month = trunc(scraped_date, "month")
    file_stats = (
        filter_monthly_rows(raw_df)
        .select("source_file", typed_columns()["scraped_date"].alias("day"))
        .withColumn("file_month", file_month(col("source_file")))
        .groupBy("source_file", month)
        .agg(
            *named(
                row_count=count("*"),
                on_time_rows=count_if(scraped_month == month),
                late_rows=count_if(scraped_month < month),
                early_rows=count_if(scraped_month > month),
                undated_rows=count_if(scraped_date.isNull()),
                oldest_date=F.min(scraped_date),
                newest_date=F.max(scraped_date),
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(month)
    month_number = year(month) * 12 + F.month(month)
    month_gap = month_number - lag(month_number).over(month_window) - 1
    return file_stats.withColumns(
        {
            "pct_change_rows": percent_change(
                row_count, lag(row_count).over(month_window)
            ),
            "months_missing": coalesce(month_gap, lit(0)),
        }
    )
