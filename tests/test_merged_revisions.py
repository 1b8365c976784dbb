"""Test that merging observations and comparing histories shuffle only rows that can differ."""

import random

from staylake.models import listings
from staylake.operators.history import find_first_changed_month
from staylake.sources.scratch import materialize
from tests.odd_tables import generate_listing_rows
from tests.shuffles import count_shuffled_rows
from tests.support import assert_same_rows, extracts, seen


def test_incremental_merge_matches_full_ranking(spark):
    rows = generate_listing_rows(random.Random(3), 300)
    ranked_df = listings.revisions(listings.clean_each_file(extracts(spark, *rows)))
    stored_df = materialize(
        listings.build_merged_revisions(extracts(spark, *rows[:200])), "stored"
    )
    assert_same_rows(
        listings.build_merged_revisions(extracts(spark, *rows[150:]), stored_df),
        ranked_df,
    )


def test_full_rows_are_shuffled_only_for_duplicate_listing_days(spark):
    rows = [seen(n, "2020-05-10") for n in range(200)] + [
        seen(1, "2020-05-10", scrape_id=2)
    ] * 99
    merged_df = listings.build_merged_revisions(extracts(spark, *rows))
    assert count_shuffled_rows(merged_df, "price") < 10
    assert sorted(row.scrape_id for row in merged_df.collect()) == ["1"] * 199 + ["2"]


def test_first_changed_month_detects_deleted_versions_and_swapped_nulls(spark):
    def make_history(*rows: str):
        return spark.sql(f"VALUES {', '.join(rows)} AS t (name, place, valid_from)")

    may = "('a', 'b', DATE '2020-05-10')"
    july = "('a', 'b', DATE '2020-07-10')"
    june = "('a', null, DATE '2020-06-10')"
    swapped = "(null, 'a', DATE '2020-06-10')"
    before_df = make_history(may, june, july)
    assert find_first_changed_month(before_df, make_history(july, june, may)) is None
    assert find_first_changed_month(before_df, make_history(may, june)) == "2020-07-01"
    assert (
        find_first_changed_month(before_df, make_history(may, swapped)) == "2020-06-01"
    )
