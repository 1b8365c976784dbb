"""Test that the shuffle cost of reading a patched month scales with the patch size."""

import pytest

from staylake.models.listings import clean_listings
from staylake.operators.joins import BROADCAST_LIMIT_SETTING
from staylake.operators.membership import split_by_bloom_filter
from staylake.plans.warehouse import Warehouse
from staylake.session import override_settings
from staylake.sources.monthly_table import MonthlyTable
from staylake.sources.scratch import materialize
from tests.shuffles import NO_BROADCAST_SETTINGS, count_shuffled_rows
from tests.support import assert_same_rows, extracts, seen


@pytest.mark.parametrize("words", [1, 1000], ids=["full", "roomy"])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    df = spark.range(300).selectExpr("id", "nullif(id % 150, 0) AS key")
    splits = split_by_bloom_filter(df, df.filter("id < 40"), ["key"], words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(300))
    assert all(row_id % 150 >= 40 for row_id in unmatched_ids)


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["filtered", "broadcast"])
def test_monthly_read_shuffles_only_patched_rows(spark, store, limit):
    def make_prices_df(num_listings: int, price: int):
        columns = "id AS listing_id", "DATE '2020-05-10' AS day", f"{price} AS price"
        return spark.range(num_listings).selectExpr(*columns)

    table = MonthlyTable(store, "prices", "day")
    table.upsert(make_prices_df(1000, 1))
    table.upsert(make_prices_df(5, 2))
    groups = materialize(table.groups_of(make_prices_df(7, 0)), "groups")
    with override_settings(
        spark, NO_BROADCAST_SETTINGS | {BROADCAST_LIMIT_SETTING: limit}
    ):
        for df, expected_count in (
            (table.read(), 1000),
            (table.read(groups=groups), 7),
        ):
            assert count_shuffled_rows(df, "price") < 50
            actual = sorted((row.listing_id, row.price) for row in df.collect())
            assert actual == [(n, 2 if n < 5 else 1) for n in range(expected_count)]


def test_new_listings_in_existing_month_are_read_without_shuffle(spark, tmp_path):
    rows = [seen(n, "2020-05-10") for n in range(300)]
    rows += [
        seen(1, "2020-05-10", scrape_id=2),
        seen(2, "2020-05-11"),
        seen(150, "2020-05-10"),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        for batch in (rows[:100], rows[99:200], rows[200:]):
            warehouse.merge_observations(extracts(spark, *batch))
        clean_df = warehouse.table("listings_clean")
        assert count_shuffled_rows(clean_df, "price") < 20
    assert_same_rows(clean_df, clean_listings(extracts(spark, *rows)))
