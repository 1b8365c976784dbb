"""Test that building a host history takes a single shuffle of one row per host and file."""

from staylake.models import listings
from staylake.models.dimensions import HOST, build_scd2_history
from staylake.operators import ranking
from staylake.sources.scratch import materialize
from tests.shuffles import collect_shuffles
from tests.support import assert_same_rows, extracts, seen, format_rows


def test_incremental_history_uses_one_shuffle_despite_host_skew(spark, monkeypatch):
    def build_revisions(*months: int):
        rows = (
            seen(n, f"2020-0{m}-10", host_name=f"{m}-{n}")
            for n in range(200)
            for m in months
        )
        return materialize(
            listings.build_merged_revisions(extracts(spark, *rows)), "arrivals"
        )

    existing_df = materialize(build_scd2_history(HOST, build_revisions(5)), "versions")
    updates_df = build_revisions(6, 7)
    history_df = build_scd2_history(HOST, updates_df, existing_df, stored=True)
    (shuffle,) = collect_shuffles(history_df)
    assert shuffle.rows < 20
    expected = ["5-199|2020-06-10", "6-199|2020-07-10", "7-199|null"]
    assert format_rows(history_df, "host_name", "valid_to") == expected
    monkeypatch.setattr(ranking, "BATCHES_PER_ROW", 2)
    assert_same_rows(
        build_scd2_history(HOST, updates_df, existing_df, stored=True), history_df
    )
