"""Test the persisted warehouse and its jobs across incremental loads, interruptions and reruns."""

import random

import pytest

from staylake.audits.raw_text import CellParseError, quarantine_cells
from staylake.functions.months import OutOfOrderError
from staylake.models import listings
from staylake.models.dimensions import DIMENSIONS, HOST, get_latest_state
from staylake.models.fact import FACT_TABLE, select_published_columns
from staylake.models.marts import MARTS
from staylake.operators.checks import run_checks
from staylake.plans.quality import CHECK_SUITE, QualityError, all_checks_passed
from staylake.plans.snapshots import merge_host_snapshots
from staylake.plans.warehouse import VIEWS, WIDE_FACT, Warehouse
from staylake.sources.store import TableStore
from tests.odd_tables import MONTHLY_FILE_NAMES, generate_listing_rows
from tests.support import (
    make_area_lists,
    assert_same_rows,
    write_reference_files,
    extracts,
    seen,
    format_rows,
    make_star,
)

MAY = "2020-05-10"
DECEMBER = "2020-12-10"
JANUARY = "2021-01-10"


@pytest.fixture
def landing(tmp_path):
    write_reference_files(tmp_path / "landing")
    return tmp_path / "landing"


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the same warehouse to simulate a job restart."""
    return lambda: Warehouse(spark, str(tmp_path / "warehouse"))


def list_pending_files(landing) -> list[str]:
    return sorted(path.name for path in landing.glob("[lr]*/*"))


def assert_matches_full_rebuild(warehouse: Warehouse, rows: list[dict]) -> None:
    star = make_star(warehouse.spark, *rows)
    clean_df = listings.clean_listings(star.extracts)
    assert_same_rows(warehouse.table("listings_clean"), clean_df)
    assert_same_rows(warehouse.table("host_current"), get_latest_state(HOST, clean_df))
    for dimension, versions in star.histories(*DIMENSIONS).items():
        assert_same_rows(warehouse.table(dimension.table), versions)
    assert_same_rows(
        warehouse.table(FACT_TABLE), select_published_columns(star.fact(*DIMENSIONS))
    )
    for mart in MARTS:
        assert_same_rows(warehouse.mart(mart), star.mart(mart))


def test_host_falls_back_to_previous_record_when_latest_is_reassigned(spark, reopen):
    reopen().publish_areas(*make_area_lists(spark))
    rows = [
        seen(1, MAY, host_name="Old"),
        seen(2, DECEMBER),
        seen(3, DECEMBER, host_id=8),
    ]
    reopen().advance(extracts(spark, *rows), marts=())
    corrected_rows = [
        seen(n, DECEMBER, "01_2021.csv", scrape_id="2", host_id=9) for n in (2, 3)
    ]
    reopen().advance(extracts(spark, *corrected_rows), marts=())
    assert format_rows(reopen().table("host_current"), "host_id", "host_name") == [
        "7|Old",
        "9|Ann",
    ]


def test_views_refresh_after_each_load_and_are_available_in_new_session(spark, reopen):
    warehouse = reopen()
    warehouse.publish_areas(*make_area_lists(spark))
    for month_count, day in enumerate((MAY, DECEMBER), 1):
        warehouse.advance(extracts(spark, seen(1, day)))
        assert spark.table("mart_property_type").count() == month_count
    new_session = Warehouse(spark.newSession(), warehouse.store.root).spark
    assert [new_session.table(name).count() for name in VIEWS] == [2] * 8


def test_incremental_load_rebuilds_only_affected_months(spark, reopen):
    warehouse = reopen()
    warehouse.publish_areas(*make_area_lists(spark))
    # December aggregates to a villa that accommodates nine, a combination no source row has yet.
    rows = [
        seen(1, MAY),
        seen(2, DECEMBER, property_type="Villa"),
        seen(2, "2020-12-11", accommodates=9),
    ]
    warehouse.advance(extracts(spark, *rows), marts=())
    original_may_files = warehouse.store.read(WIDE_FACT, ["2020-05-01"]).inputFiles()
    assert format_rows(warehouse.fact(months=1), "property_type") == ["null"]

    late_row = seen(
        3, "2020-08-01", "01_2021.csv", property_type="Villa", accommodates=9
    )
    assert warehouse.advance(extracts(spark, late_row), marts=()) == [
        "2020-08-01",
        "2020-12-01",
    ]
    assert format_rows(warehouse.fact(months=1), "property_type") == ["Villa"]
    warehouse.publish_areas(*make_area_lists(spark))
    assert (
        warehouse.store.read(WIDE_FACT, ["2020-05-01"]).inputFiles()
        == original_may_files
    )


def test_failed_row_count_check_raises_when_fatal(spark, reopen):
    warehouse = reopen()
    raw_df = extracts(spark, seen(1, MAY, host_neighbourhood=None))
    warehouse.publish_areas(*make_area_lists(spark))
    warehouse.advance(raw_df)
    assert all_checks_passed(warehouse.count_rows(raw_df, mart_host_lga=0))
    with pytest.raises(QualityError) as exc_info:
        warehouse.count_rows(raw_df, fatal=True, raw_listings=2)
    assert sorted(row.relation for row in exc_info.value.failed) == [
        "mart_host_lga",
        "raw_listings",
    ]


def test_strict_mode_raises_after_quarantining_invalid_cell(spark, store):
    assert quarantine_cells(store, extracts(spark, seen(1, MAY)), strict=True).isEmpty()
    with pytest.raises(CellParseError):
        quarantine_cells(
            store, extracts(spark, seen(1, MAY, accommodates="16+")), strict=True
        )
    assert format_rows(store.read("cell_quarantine"), "column_name", "raw_value") == [
        "accommodates|16+"
    ]


def test_incremental_host_snapshot_merge_matches_full_merge(spark, store):
    rows = generate_listing_rows(random.Random(6), 150)
    for files in (
        MONTHLY_FILE_NAMES[:1],
        MONTHLY_FILE_NAMES[:1],
        MONTHLY_FILE_NAMES[1:4],
        MONTHLY_FILE_NAMES[3:],
    ):
        merged = merge_host_snapshots(
            store, extracts(spark, *(r for r in rows if r["source_file"] in files))
        )
    assert_same_rows(
        merged, merge_host_snapshots(TableStore(spark), extracts(spark, *rows))
    )


def test_host_snapshots_reject_new_rows_in_already_processed_file(spark, store):
    merge_host_snapshots(store, extracts(spark, seen(1, MAY)))
    with pytest.raises(OutOfOrderError):
        merge_host_snapshots(
            store, extracts(spark, seen(1, MAY), seen(2, MAY, host_id=8))
        )


def test_snapshot_without_hosts_closes_all_versions_at_given_run_time(spark, store):
    merge_host_snapshots(store, extracts(spark, seen(1, MAY)))
    no_hosts_df = extracts(spark, seen(None, DECEMBER))
    merged = merge_host_snapshots(
        store, no_hosts_df, lambda month: (month + 4).cast("timestamp_ntz")
    )
    assert format_rows(merged, "valid_to", "end_reason") == ["2020-12-05|deleted"]
