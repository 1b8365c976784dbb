"""Test the physical plan properties that performance at scale depends on."""

import re

import pyarrow.parquet as pq
import pytest

from staylake.models import listings
from staylake.models.marts import PROPERTY_MART
from staylake.plans.star import Star
from staylake.queries import audits, ingestion, layers
from staylake.sources.raw import read_extracts


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_host_current_partially_deduplicates_before_each_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(layers.host_current(spark, data_dir))
    exchange_children = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(exchange_children) == 2
    assert all(
        re.search("WindowGroupLimit.*Partial", line) for line in exchange_children
    )


def test_revisions_use_one_scan_and_two_shuffles(spark, data_dir, plan_of):
    plan = plan_of(
        listings.revisions(listings.clean_each_file(read_extracts(spark, data_dir)))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_mart_scans_observations_once_and_avoids_expensive_operators(
    spark, data_dir, plan_of
):
    plan = plan_of(Star.from_raw(spark, data_dir).mart(PROPERTY_MART))
    assert len(re.findall(r"FileScan parquet \[listing_id", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition|percentile", plan)


def test_file_validation_parses_each_file_once_without_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        ingestion.csv_file_validation(spark, data_dir).filter("status = 'accepted'")
    )
    assert (plan.count("Exchange"), plan.count("regexp_extract_all")) == (0, 1)


def test_duplicate_audit_uses_one_scan_and_no_joins(spark, data_dir, plan_of):
    plan = plan_of(audits.duplicate_observation_audit(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)


def test_mart_scratch_tables_exclude_host_names(spark, data_dir):
    files = Star.from_raw(spark, data_dir).mart(PROPERTY_MART).inputFiles()
    columns = {name for file in files for name in pq.read_schema(file).names}
    assert "host_id" in columns and "host_name" not in columns


def test_scans_prune_unused_columns(spark, data_dir, plan_of):
    assert "ReadSchema: struct<price:string>" in plan_of(
        audits.price_text_audit(spark, data_dir)
    )
    assert "content" not in plan_of(ingestion.monthly_file_discovery(spark, data_dir))
