"""Test the persisted outputs and rerun behaviour of entry points that write to a store."""

import shutil

import pyarrow.parquet as pq
import pytest

from staylake.functions.months import OutOfOrderError
from staylake.plans.quality import TEST_RESULTS
from staylake.queries import layers
from staylake.queries.sql import build_statement
from staylake.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    extracts,
    run_sql,
    format_rows,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)


@pytest.fixture
def run(spark, tables, tmp_path):
    return lambda query, **options: query(spark, str(tables), str(tmp_path), **options)


@pytest.fixture
def only(tables, tmp_path_factory):
    """Return a function that copies the tables, filtering listing rows by a SQL condition."""

    def copy_filtered_tables(condition: str):
        output_dir = shutil.copytree(
            tables, tmp_path_factory.mktemp("fewer") / "tables"
        )
        filtered_table = run_sql(f"FROM listing_extracts WHERE {condition}", tables)
        pq.write_table(filtered_table, output_dir / "listing_extracts.parquet")
        return output_dir

    return copy_filtered_tables


def test_rejects_new_rows_in_already_processed_file(spark, run, only, tmp_path):
    layers.dim_host(spark, str(only("host_id IS DISTINCT FROM '1'")), str(tmp_path))
    with pytest.raises(OutOfOrderError, match="has changed"):
        run(layers.dim_host)


def test_publishing_table_writes_check_results_and_quarantined_cells(
    spark, run, tables, tmp_path
):
    run(layers.listings_clean)
    store = TableStore(spark, str(tmp_path))
    results = format_rows(store.read(TEST_RESULTS), "column_name", "passed")
    assert results == ["listing_id|true", "updated_at|false"]
    assert_matches_sql(
        store.read("cell_quarantine"), build_statement("strict_cast_quarantine"), tables
    )
