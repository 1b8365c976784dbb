"""Test that incremental loads of delivered files match a single full load."""

import csv
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staylake.functions.months import OutOfOrderError
from staylake.landing import appends, intake, progress, releases, replacements
from staylake.models.listings import clean_listings
from staylake.sources.raw import LANDING_SCHEMA, LISTING_COLUMNS
from staylake.sources.store import TableStore
from tests.odd_tables import landing_files
from tests.support import (
    assert_same_rows,
    make_deliveries_table,
    extracts,
    seen,
    format_rows,
    to_tuples,
)


def feed(spark, kind: str, *contents: str):
    """Build one feed's deliveries, one minute apart, from synthetic and possibly malformed contents."""
    rows = [
        (n, 1, kind, "06_2020.csv", n, content) for n, content in enumerate(contents, 1)
    ]
    table = make_deliveries_table(rows)
    return spark.createDataFrame(table, LANDING_SCHEMA)


@pytest.mark.parametrize(
    "load",
    [
        appends.append_listing_files,
        appends.append_suburb_files,
        replacements.replace_feed_tables,
        releases.merge_releases,
        intake.ingest_deliveries,
    ],
)
def test_overlapping_incremental_loads_match_full_load(spark, store, load):
    deliveries_df = spark.createDataFrame(
        landing_files(random.Random(7), 200), LANDING_SCHEMA
    )
    minute = F.minute("arrived_at")
    load(store, deliveries_df.filter(minute < 8))
    load(store, deliveries_df.filter(minute.between(5, 12) & (col("feed_id") == 1)))
    load(store, deliveries_df.filter(minute >= 6))
    assert_same_rows(load(store, deliveries_df), load(TableStore(spark), deliveries_df))


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (releases.merge_releases, releases.LAST_RELEASES),
        (replacements.replace_feed_tables, replacements.FEED_TABLES),
    ],
)
def test_out_of_order_delivery_raises_without_blocking_other_deliveries(
    spark, store, load, table
):
    deliveries_df = feed(
        spark, "lga_codes", *(f"c,n\n{code},Name\n" for code in "1234")
    )
    load(store, deliveries_df.filter("delivery_id IN (1, 3)"))
    with pytest.raises(OutOfOrderError, match="1 deliveries"):
        load(store, deliveries_df)
    assert format_rows(
        progress.get_out_of_order_deliveries(store, table), "delivery_id"
    ) == ["2"]
    assert_same_rows(
        load(store, deliveries_df),
        load(TableStore(spark), deliveries_df.filter("delivery_id != 2")),
    )


def test_batched_ingestion_matches_sequential_ingestion(spark, store):
    rng = random.Random(8)
    deliveries = []
    expected = []
    loaded_files = defaultdict(list)
    raw_rows = defaultdict(list)
    for delivery_id in range(150):
        feed_id, month = rng.choice([1, 1, 1, 2, 3]), min(
            delivery_id // 30 + rng.randint(1, 2), 12
        )
        file_name = rng.choice([f"{month:02}_2020.csv"] * 9 + ["13_2020.csv"])
        days = rng.choices([None, "2020-01-05"], k=rng.randint(0, 2))
        rows = [
            seen(rng.choice([1, 2, None]), day, file_name, scrape_id=month % 3)
            for day in days
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [LISTING_COLUMNS, *([r[c] for c in LISTING_COLUMNS] for r in rows)]
        )
        valid_csv = buffer.getvalue()
        content = rng.choice(
            [valid_csv] * 12 + [None, f'"{valid_csv}', f"{valid_csv}short\n"]
        )
        deliveries.append(
            (delivery_id, feed_id, "listings", file_name, delivery_id // 2, content)
        )
        if file_name.startswith("13"):
            outcome = "ignored"
        elif content != valid_csv:
            outcome = "malformed"
        elif (file_name, content) in loaded_files[feed_id]:
            outcome = "repeat"
        elif any(loaded_name > file_name for loaded_name, _ in loaded_files[feed_id]):
            outcome = "out_of_order"
        else:
            outcome = "loaded"
            loaded_files[feed_id].append((file_name, content))
            raw_rows[feed_id] += rows
        keys = {
            (row["listing_id"], row["scraped_date"])
            for row in raw_rows[feed_id]
            if row["listing_id"]
        }
        added_count = len(rows) * (outcome == "loaded")
        expected.append(
            (
                delivery_id,
                feed_id,
                file_name,
                outcome,
                added_count,
                len(raw_rows[feed_id]),
                len(keys),
            )
        )

    deliveries_df = spark.createDataFrame(
        make_deliveries_table(deliveries), LANDING_SCHEMA
    )
    for cutoff in (50, 110, 150):
        log_df = intake.ingest_deliveries(
            store, deliveries_df.filter(col("delivery_id") < cutoff)
        )
    assert len({row[3] for row in expected}) == 5
    assert sorted(to_tuples(log_df)) == expected
    stored_df = (
        intake.intake_observations(store).read().filter("feed_id = 1").drop("feed_id")
    )
    assert_same_rows(stored_df, clean_listings(extracts(spark, *raw_rows[1])))


def test_ingestion_accepts_new_delivery_with_earlier_timestamp(spark, store):
    header = ",".join(LISTING_COLUMNS)
    deliveries_df = feed(
        spark, "listings", *(f"{header}\n{listing}{',' * 21}\n" for listing in "121")
    )
    intake.ingest_deliveries(store, deliveries_df.filter("delivery_id = 3"))
    log_rows = format_rows(
        intake.ingest_deliveries(store, deliveries_df),
        "delivery_id",
        "outcome",
        "clean_rows",
    )
    assert log_rows == ["1|repeat|1", "2|loaded|2", "3|loaded|1"]


def test_file_is_appended_in_full_or_reported_as_rejected(spark, store):
    deliveries_df = feed(
        spark, "lga_suburbs", "h,h\nA,B,,\n", "h,h\nC,D\nshort\n", None
    )
    assert format_rows(appends.append_suburb_files(store, deliveries_df)) == ["1|1|A|B"]
    rejected_df = appends.get_rejected_files(store, appends.DELIVERED_SUBURBS)
    assert format_rows(rejected_df, "delivery_id", "status") == [
        "2|rejected",
        "3|empty",
    ]


def test_raw_table_is_rebuilt_on_schema_mismatch(spark, store):
    deliveries_df = feed(spark, "lga_suburbs", "h,h\nA,B\n")
    loaded_df = appends.append_suburb_files(store, deliveries_df)
    store.replace(
        appends.DELIVERED_SUBURBS, loaded_df.select(*reversed(loaded_df.columns))
    )
    assert_same_rows(appends.append_suburb_files(store, deliveries_df), loaded_df)


def test_rejected_replacement_preserves_existing_data(spark, store):
    deliveries_df = feed(
        spark, "census", "Code,Age\n1,30\n", 'Area,Years\n2,""\n', 'a,b,c\n"cut off'
    )
    for delivery_id in (1, 2, 3):
        cells_df = replacements.replace_feed_tables(
            store, deliveries_df.filter(col("delivery_id") == delivery_id)
        )
    assert format_rows(cells_df, "delivery_id", "column_name", "value") == [
        "2|age|",
        "2|code|2",
    ]


def test_area_is_closed_when_dropped_and_reopened_with_new_name(spark, store):
    deliveries_df = feed(
        spark, "lga_codes", "c,n\n1,Old\n", "c,n\n1,New\n", "c,n\n", "c,n\n1,New\n1,\n"
    )
    history_df = releases.merge_releases(store, deliveries_df)
    assert format_rows(history_df, "opened_by", "lga_name", "minute(valid_to)") == [
        "1|Old|3",
        "4|New|null",
    ]
