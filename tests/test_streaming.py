"""Test streams that restart after losing their last checkpoint commit."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from staylake.models.dimensions import HOST
from staylake.plans.star import Star
from staylake.plans.warehouse import Warehouse
from staylake.queries.sql import build_statement
from staylake.streaming import layers, monitors
from staylake.streaming.inbox import Inbox
from tests.odd_tables import MONTHLY_FILE_NAMES, write_edge_case_tables
from tests.support import (
    make_area_lists,
    assert_matches_sql,
    write_to_inbox,
    extracts,
    run_sql,
    seen,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=8)


@pytest.fixture(scope="module")
def rows(tables) -> list[dict]:
    return run_sql("FROM listing_extracts", tables).to_pylist()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feed(tmp_path, warehouse):
    """Return a function that runs a stream over two batches, forcing a replay of the first."""

    def run_with_replay(
        start_stream, first_batch: list[dict], second_batch: list[dict]
    ) -> None:
        inbox = Inbox(str(tmp_path / "inbox"))
        write_to_inbox(tmp_path / "inbox", "first", *first_batch)
        start_stream(inbox).awaitTermination()
        # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
        commit_files = list(Path(warehouse.store.root).glob("streams/**/commits/*0*"))
        assert commit_files
        for file in commit_files:
            file.unlink()
        start_stream(inbox).awaitTermination()
        write_to_inbox(tmp_path / "inbox", "second", *second_batch)
        start_stream(inbox).awaitTermination()

    return run_with_replay


def by_month(rows: list[dict]) -> list[list[dict]]:
    return [
        [r for r in rows if (r["source_file"] in MONTHLY_FILE_NAMES[:3]) == is_early]
        for is_early in (True, False)
    ]


@pytest.mark.parametrize(
    "follow", [layers.start_histories_stream, layers.start_marts_stream]
)
def test_stream_ignores_replayed_file_and_fails_on_modified_file(
    spark, warehouse, tmp_path, follow
):
    def ingest_batch(name: str, *rows: dict) -> None:
        write_to_inbox(tmp_path / "inbox", name, *rows)
        follow(warehouse, Inbox(str(tmp_path / "inbox"))).awaitTermination()

    warehouse.publish_areas(*make_area_lists(spark))
    ingest_batch("first", seen(1, "2020-05-10"), seen(2, "2020-06-10", host_id=8))
    version = warehouse.store.version
    ingest_batch("twice again", seen(1, "2020-05-10"), seen(1, "2020-05-10"))
    with pytest.raises(StreamingQueryException, match="05_2020.csv has changed"):
        ingest_batch("amended", seen(1, "2020-05-10"), seen(2, "2020-05-10", host_id=8))
    assert Warehouse(spark, warehouse.store.root).store.version == version


def test_observations_are_independent_of_arrival_order(warehouse, feed, rows, tables):
    feed(
        lambda inbox: layers.start_observations_stream(warehouse, inbox),
        rows[::2],
        rows[1::2],
    )
    assert_matches_sql(
        warehouse.table("listings_clean"), build_statement("listings_clean"), tables
    )


def test_stream_fails_on_out_of_order_file(warehouse, feed):
    with pytest.raises(StreamingQueryException, match="05_2020.csv is older"):
        feed(
            lambda inbox: layers.start_histories_stream(warehouse, inbox, [HOST]),
            [seen(1, "2020-06-10")],
            [seen(1, "2020-05-10")],
        )
    assert warehouse.table("listings_clean").count() == 1


def test_area_activity_counts_each_listing_once(spark, warehouse, feed, rows, tables):
    store = warehouse.store
    gazetteer = Star.from_raw(spark, str(tables)).gazetteer
    feed(
        lambda inbox: monitors.start_area_activity_stream(store, inbox, gazetteer),
        rows[::2],
        rows[1::2],
    )
    assert_matches_sql(
        store.read(monitors.AREA_ACTIVITY), build_statement("area_activity"), tables
    )


def test_quality_counts_accumulate_across_batches(warehouse, feed, rows, tables):
    feed(
        lambda inbox: monitors.start_file_quality_stream(warehouse.store, inbox),
        rows[::2],
        rows[1::2],
    )
    assert_matches_sql(
        warehouse.table(monitors.FILE_QUALITY), build_statement("file_quality"), tables
    )
