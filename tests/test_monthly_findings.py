"""Test that passing data quality checks skip the per-month breakdown."""

from staylake.operators.checks import failures_by_scope, not_null, unique
from staylake.plans import quality


def test_only_failed_checks_are_evaluated_per_month(spark, monkeypatch):
    listings_df = spark.sql(
        "VALUES (1, DATE '2020-05-10'), (null, DATE '2020-06-10') AS t (listing_id, scraped_date)"
    )
    checks = [
        unique("listings_clean", "listing_id"),
        not_null("listings_clean", "listing_id"),
    ]
    scoped_checks = []

    def spy_failures_by_scope(checks, tables, scopes):
        scoped_checks.extend(checks if scopes else [])
        return failures_by_scope(checks, tables, scopes)

    monkeypatch.setattr(quality, "failures_by_scope", spy_failures_by_scope)
    findings = quality.findings(checks, {"listings_clean": listings_df})
    assert findings == {
        "2020-06-01": [["'listings_clean', 'listing_id', 'not_null'", 1, []]]
    }
    assert quality.findings(checks, {"listings_clean": listings_df.dropna()}) == {}
    assert scoped_checks == checks[1:]
