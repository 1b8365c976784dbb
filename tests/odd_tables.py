"""Synthetic, deliberately corrupted raw tables in which nearly every row is an edge case.

Listings, hosts and dates have low cardinality, so corrections, ties and host changes are frequent.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylake.models.census import MEDIAN_COLUMN_MAP
from staylake.sources.raw import AREA_COLUMNS, EXTRACT_COLUMNS, SUBURB_COLUMNS
from tests.support import (
    AREAS,
    PEOPLE_COLUMNS,
    SUBURBS,
    make_deliveries_table,
    seen,
    make_text_table,
)

MONTHLY_FILE_NAMES = [
    "05_2020.csv",
    "06_2020.csv",
    "08_2020.csv",
    "12_2020.csv",
    "01_2021.csv",
    "06_2021.csv",
]
INVALID_FILE_NAMES = ["13_2020.csv", "06_2020.CSV", "06_2020.csv\n", "6_2020.csv"]
EDGE_CASE_DATES = [
    None,
    "",
    "2020-02-30",
    "0000-01-01",
    "1/1/0000",
    "3/5/1850",
    "0001-01-01",
    " 2020-05-03",
]
PLACES = [
    "Northby",
    "NORTHBY",
    " Southby ",
    "Border",
    "sea\tside",
    "Twin",
    "Élan",
    "Nowhere",
    "",
    None,
]
VALUES_BY_COLUMN = {
    "scrape_id": ["9", "10", "draft", "", None],
    "host_id": [1, 1, 1, " +1 ", 2, 3, -4, "NaN", None],
    "host_name": ["Ann", "ann", 'A, "B"\nC', "\U0001f3e1", "～", " NaN ", None],
    "host_since": ["1/2/15", "2015-02-01T10:00", "31/4/2015", "1/2/201", None],
    "host_is_superhost": ["t", "T", "f", "true", None],
    "host_neighbourhood": PLACES,
    "listing_neighbourhood": ["Northby"] * 4 + PLACES,
    "property_type": ["Flat"] * 4 + ["flat", "UNK", None],
    "room_type": ["Whole home"] * 4 + ["Room", "NaN"],
    "accommodates": [2, 2, 2, 4, 0, "4.0", "\t2", None],
    "price": [
        "$1,200.00",
        "80",
        "-80",
        "0",
        "1.005",
        "0.01",
        ".5",
        "1.2.3",
        "99999999.994",
        "1e9",
        None,
    ],
    "has_availability": ["t", "t", "t", "f", " t "],
    "availability_30": [0, 7, 7, 29, 30, 45, -200, "2147483648", "", None],
    "number_of_reviews": [0, 12, "1,024", "NaN"],
    "review_scores_rating": [85, 90, 97, 5000, "nan", None],
}


def generate_listing_rows(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        file_name = rng.choice(MONTHLY_FILE_NAMES)
        listing_id = rng.randrange(1, 40)
        scrape_month_file = (
            file_name if rng.random() < 0.7 else rng.choice(MONTHLY_FILE_NAMES)
        )
        month = scrape_month_file[:2]
        year = scrape_month_file[3:7]
        day = rng.choice([3, 20, 20, 20])
        date = rng.choice(
            [f"{year}-{month}-{day:02}", f"{day}/{int(month)}/{year[2:]} 9:00"]
        )
        overrides = {
            name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()
        }
        if listing_id > 15:
            overrides["host_id"] = listing_id + (rng.random() < 0.03)
        if rng.random() < 0.1:
            date = rng.choice(EDGE_CASE_DATES)
            file_name = rng.choice(MONTHLY_FILE_NAMES + INVALID_FILE_NAMES)
            listing_id = rng.choice(
                [listing_id, listing_id, "NaN", None, " ", "9" * 19]
            )
        rows += [seen(listing_id, date, file_name, **overrides)] * rng.choice(
            [1, 1, 1, 2]
        )
    return rows + [
        row | {"source_file": MONTHLY_FILE_NAMES[-1]} for row in rows[: count // 20]
    ]


def generate_csv_content(rng: random.Random, num_columns: int) -> str | None:
    if rng.random() < 0.25:
        return rng.choice([None, *["".join(rng.choices('a,,""\n\r \\', k=12))] * 9])
    fields = [
        "",
        '""',
        "1",
        "2",
        "3",
        "A b",
        "a-B",
        '"x,\r\n""y"""',
        'q"r,"s',
        " é ",
        "\\",
        "\r ",
    ]
    lines = [
        ",".join(rng.choices(fields, k=num_columns)) for _ in range(rng.randrange(6))
    ]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
    return bom + line_ending.join(lines) + rng.choice(["", line_ending])


def landing_files(rng: random.Random, count: int) -> pa.Table:
    column_counts = {
        "listings": [22, 22, 21],
        "census": [3, 3, 4],
        "lga_codes": [2, 2, 2, 3],
        "lga_suburbs": [1, 2, 5],
    }
    rows = []
    for delivery_id in rng.sample(range(10 * count), count):
        kind = rng.choice(list(column_counts))
        file_name = rng.choice(MONTHLY_FILE_NAMES + INVALID_FILE_NAMES)
        content = generate_csv_content(rng, rng.choice(column_counts[kind]))
        rows.append(
            (
                delivery_id,
                rng.randrange(3),
                kind,
                file_name,
                rng.randrange(40) / 2,
                content,
            )
        )
    return make_deliveries_table(rows)


def census(rng: random.Random, columns) -> pa.Table:
    codes = ["LGA10", "LGA010", "LGA20", "LGA40", "LGA77", "LGA", "LGA99999999999"]
    values = ["16", "40", "200", "33", " 7 ", "+2.5", "-8"] * 3 + [
        "0",
        "..",
        "1e3",
        None,
    ]
    return make_text_table(
        columns, [(c, *rng.choices(values, k=len(columns) - 1)) for c in codes]
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    areas = [*AREAS, ("40", " Twin "), ("5", "twin"), ("60", None), ("X", "Élan")]
    suburbs = [
        *SUBURBS * 2,
        ("TWIN", "northby"),
        ("ÉLAN", None),
        (None, "A"),
        ("Lost", "B"),
    ]
    tables = {
        "listing_extracts": make_text_table(
            EXTRACT_COLUMNS, generate_listing_rows(rng, 500)
        ),
        "lga_codes": make_text_table(AREA_COLUMNS, areas),
        "lga_suburbs": make_text_table(SUBURB_COLUMNS, suburbs),
        "census_people": census(rng, PEOPLE_COLUMNS),
        "census_medians": census(rng, list(MEDIAN_COLUMN_MAP)),
        "landing_files": landing_files(rng, 300),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
