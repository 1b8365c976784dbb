"""Data quality audits for the raw text, the reference lists and the derived fact table."""

from pyspark.sql import DataFrame, SparkSession

from staylake.audits import coverage, facts, raw_text
from staylake.models import census, listings
from staylake.models.dimensions import DIMENSIONS
from staylake.plans.star import Star
from staylake.session import run_concurrently
from staylake.sources.raw import read_area_lists, read_extracts, read_raw
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore


def strict_cast_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine raw cells that fail type casting. If `strict`, raise on any failure."""
    extracts = read_extracts(spark, data_dir)
    return raw_text.quarantine_cells(TableStore(spark, output), extracts, strict)


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct raw date string is parsed, to detect format drift."""
    return raw_text.profile_date_parsing(read_extracts(spark, data_dir))


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct raw price string is parsed into an amount."""
    return raw_text.profile_price_parsing(read_extracts(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null markers, whitespace padding and cardinality per raw column and file."""
    return raw_text.profile_columns(read_extracts(spark, data_dir))


def duplicate_observation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing-days, distinguishing exact duplicates from conflicting records."""
    return raw_text.find_duplicate_observations(read_extracts(spark, data_dir))


def monthly_volume_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's data freshness and its volume relative to the previous file."""
    return raw_text.profile_volume_and_freshness(read_extracts(spark, data_dir))


def fact_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing-months in the fact table and their double-counted revenue."""
    return facts.find_grain_violations(Star.from_raw(spark, data_dir).fact())


def fact_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly fact rows and revenue assigned to each dimension's unknown member."""
    return facts.summarize_unresolved_keys(
        Star.from_raw(spark, data_dir).fact(*DIMENSIONS)
    )


def fact_unresolved_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why listing-months match no host, property or neighbourhood version, with revenue."""
    star = Star.from_raw(spark, data_dir)
    listing_months = listings.listing_months(listings.standing(star.revisions))
    materialized_months, histories = run_concurrently(
        spark,
        lambda: materialize(listing_months, "listing-months"),
        lambda: star.histories(*DIMENSIONS),
    )
    return facts.diagnose_unresolved_keys(materialized_months, histories)


def _load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.revisions(listings.clean_each_file(read_extracts(spark, data_dir)))


def observation_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned observations superseded by a later file, and the columns that changed."""
    return facts.find_corrections(_load_revisions(spark, data_dir))


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows and corrections restate each month's initial metrics."""
    return facts.summarize_restatements(_load_revisions(spark, data_dir))


def reference_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps between the listings, area list, suburb mapping and census tables."""
    return coverage.find_coverage_gaps(
        Star.from_raw(spark, data_dir).places(),
        *read_area_lists(spark, data_dir),
        census.build_population_table(read_raw(spark, data_dir, "census_people")),
        census.build_medians_table(read_raw(spark, data_dir, "census_medians")),
    )
