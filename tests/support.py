"""Test data builders and assertion helpers. All names and places are fictional."""

import csv
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from staylake.models.census import AGE_GROUPS, MEDIAN_COLUMN_MAP, POPULATION_COLUMN_MAP
from staylake.plans.star import Star
from staylake.sources.raw import (
    AREA_COLUMNS,
    EXTRACT_COLUMNS,
    LISTING_COLUMNS,
    SUBURB_COLUMNS,
)

AREAS = [("10", "Northby"), ("20", "Southby"), ("30", "Bareby")]
SUBURBS = [
    ("NORTHBY", "HILLTOP"),
    ("NORTHBY", "BORDER"),
    ("SOUTHBY", "BORDER"),
    ("SOUTHBY", "SEA  SIDE"),
]
PEOPLE_COLUMNS = [
    *POPULATION_COLUMN_MAP,
    *(band for group in AGE_GROUPS.values() for band in group),
]

_DEFAULT_ROW = {
    "scrape_id": "1",
    "host_id": "7",
    "host_name": "Ann",
    "host_since": "1/2/2015",
    "host_is_superhost": "f",
    "host_neighbourhood": "Hilltop",
    "listing_neighbourhood": "Northby",
    "property_type": "Flat",
    "room_type": "Whole home",
    "accommodates": "2",
    "price": "$100.00",
    "has_availability": "t",
    "availability_30": "20",
    "number_of_reviews": "3",
    "review_scores_rating": "90",
}


def seen(listing: int, day: str | None, file: str | None = None, **cells) -> dict:
    """Build a raw listing row with `cells` as overrides. `file` defaults to `day`'s monthly file."""
    row = _DEFAULT_ROW | {"listing_id": listing, "scraped_date": day} | cells
    row["source_file"] = file or f"{day[5:7]}_{day[:4]}.csv"
    return {
        name: None if row.get(name) is None else str(row[name])
        for name in EXTRACT_COLUMNS
    }


def make_text_table(columns, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, pa.string()) for name in columns])
    )


def extracts(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_text_table(EXTRACT_COLUMNS, rows))


def make_area_lists(spark) -> tuple[DataFrame, DataFrame]:
    tables = make_text_table(AREA_COLUMNS, AREAS), make_text_table(
        SUBURB_COLUMNS, SUBURBS
    )
    return tuple(map(spark.createDataFrame, tables))


def make_star(spark, *rows: dict) -> Star:
    return Star(extracts(spark, *rows), *make_area_lists(spark), host_names=True)


def make_deliveries_table(deliveries) -> pa.Table:
    """Build a landing files table from (id, feed, kind, name, arrival minute, content) tuples."""
    schema = pa.schema(
        [
            ("delivery_id", pa.int64()),
            ("feed_id", pa.int64()),
            ("kind", pa.string()),
            ("file_name", pa.string()),
            ("arrived_at", pa.timestamp("us")),
            ("content", pa.string()),
        ]
    )
    # Start of a one-hour daylight saving gap in the test time zone.
    start = datetime(2020, 10, 4, 2)
    rows = [(*row[:4], start + timedelta(minutes=row[4]), row[5]) for row in deliveries]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_csv(path: Path, header, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def write_reference_files(landing_dir: Path) -> None:
    reference_dir = landing_dir / "reference"
    write_csv(reference_dir / "lga_codes.csv", AREA_COLUMNS, AREAS)
    write_csv(
        reference_dir / "lga_suburbs.csv",
        [*SUBURB_COLUMNS, ""],
        [(*s, "", "") for s in SUBURBS],
    )
    for table, columns in (
        ("census_people", PEOPLE_COLUMNS),
        ("census_medians", MEDIAN_COLUMN_MAP),
    ):
        row = ["LGA10", *["5"] * (len(columns) - 1)]
        write_csv(
            reference_dir / f"{table}.csv", [name.title() for name in columns], [row]
        )


def write_listing_files(landing_dir: Path, *rows: dict) -> None:
    for name in {row["source_file"] for row in rows}:
        records = [
            [row[c] for c in LISTING_COLUMNS]
            for row in rows
            if row["source_file"] == name
        ]
        write_csv(landing_dir / "listings" / name, LISTING_COLUMNS, records)


def write_to_inbox(inbox_dir: Path, name: str, *rows: dict) -> None:
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_text_table(EXTRACT_COLUMNS, rows), inbox_dir / f"{name}.parquet"
    )


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def format_rows(df: DataFrame, *expressions: str) -> list[str]:
    """Return sorted, pipe-delimited rows of the given SQL expressions (all columns by default)."""
    string_exprs = [f"coalesce(string({e}), 'null')" for e in expressions or df.columns]
    rows = df.selectExpr(f"concat_ws('|', {', '.join(string_exprs)})").collect()
    return sorted(row[0].replace(" 00:00:00", "") for row in rows)


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(to_tuples(actual_df)) == Counter(to_tuples(expected_df))


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: Path) -> None:
    """Assert that columns, types and rows match the DuckDB result, with a tolerance for floats."""
    actual, expected = actual_df.toArrow(), run_sql(statement, data_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert to_tuples(actual.drop_columns(float_columns)) == to_tuples(
        expected.drop_columns(float_columns)
    )
    for name in float_columns:
        assert actual[name].is_null() == expected[name].is_null()
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9)
