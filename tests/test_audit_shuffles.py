"""Test that the duplicate audit shuffles full-width rows only once."""

from staylake.audits.raw_text import find_duplicate_observations
from tests.shuffles import collect_shuffles
from tests.support import extracts, seen, format_rows


def test_variant_count_shuffles_only_required_columns(spark):
    day = "2020-05-10"
    rows = [
        seen(1, day),
        seen(1, day, "06_2020.csv"),
        seen(1, day, scrape_id=9, host_id=8),
    ]
    audit_df = find_duplicate_observations(
        extracts(spark, *rows, *(seen(n, day) for n in range(100)))
    )
    pruned, full_width = collect_shuffles(audit_df)
    assert (
        "price" in full_width.columns
        and "price" not in pruned.columns
        and pruned.rows == 102
    )
    assert format_rows(audit_df) == ["1|2020-05-10|4|2|2|2|9"]
