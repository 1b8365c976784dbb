"""Parse raw listings into typed observations and aggregate them into monthly measures."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    lit,
    trunc,
    when,
)

from staylake.functions.columns import evaluate_once, named
from staylake.functions.months import file_month, sort_monthly_files, is_monthly_file
from staylake.functions.parsing import (
    parse_date,
    parse_flag,
    parse_integer,
    parse_price,
    parse_text,
)
from staylake.operators.membership import split_by_bloom_filter
from staylake.operators.partitioning import compression_sort_key, plain_repartition
from staylake.operators.ranking import first_per_key

OBSERVATION_KEY = ("listing_id", "scraped_date")
MEASURES = (
    "active_flag",
    "avg_price",
    "avg_review_rating",
    "total_stays_active",
    "revenue_active",
)
DESCRIPTORS = (
    "host_id",
    "property_type",
    "room_type",
    "accommodates",
    "listing_neighbourhood",
    "host_neighbourhood",
)

# Length of the availability window reported by a scrape. Unavailable nights count as stays.
AVAILABILITY_NIGHTS = 30


@cache
def typed_columns() -> dict[str, Column]:
    """Map each observation column to the expression that parses the raw column of the same name."""
    return {
        "listing_id": parse_integer(col("listing_id"), "bigint"),
        "scrape_id": parse_text(col("scrape_id"), missing=""),
        "scraped_date": parse_date(col("scraped_date")),
        "host_id": parse_integer(col("host_id"), "bigint"),
        "host_name": parse_text(col("host_name")),
        "host_since": parse_date(col("host_since")),
        "host_is_superhost": parse_flag(col("host_is_superhost")),
        "host_neighbourhood": parse_text(col("host_neighbourhood")),
        "listing_neighbourhood": parse_text(col("listing_neighbourhood")),
        "property_type": parse_text(col("property_type")),
        "room_type": parse_text(col("room_type")),
        "accommodates": parse_integer(col("accommodates")),
        "price": parse_price(col("price")),
        "has_availability": parse_flag(col("has_availability")),
        "availability_30": parse_integer(col("availability_30")),
        "number_of_reviews": parse_integer(col("number_of_reviews")),
        "review_scores_rating": parse_integer(col("review_scores_rating")),
    }


@cache
def _dedup_order() -> tuple[Column, ...]:
    """Return the deduplication sort order: scrape id as a string, descending, nulls first.

    The remaining columns break ties, so the result never depends on input order.
    """
    return tuple(
        desc_nulls_first(c) for c in typed_columns() if c not in OBSERVATION_KEY
    )


def filter_monthly_rows(raw_df: DataFrame) -> DataFrame:
    """Keep only the raw rows whose source is a monthly file."""
    return raw_df.filter(is_monthly_file(col("source_file")))


def list_monthly_files(raw_df: DataFrame) -> list[str]:
    """List the monthly file names, oldest first. There is at most one per calendar month."""
    return sort_monthly_files(
        filter_monthly_rows(raw_df).agg(collect_set("source_file")).first()[0]
    )


def parse_raw_rows(raw_df: DataFrame, *kept: str) -> DataFrame:
    """Parse rows with a listing id, keeping duplicates. `loaded_in` is the source file's month."""
    return _cast_columns(_filter_rows_with_listing_id(raw_df), *kept)


def _filter_rows_with_listing_id(raw_df: DataFrame) -> DataFrame:
    df = filter_monthly_rows(raw_df)
    # Parse the key once: nearly every consumer filters on it, and each filter would re-parse it.
    for name in OBSERVATION_KEY:
        df = df.withColumn(name, evaluate_once(typed_columns()[name]))
    return df.filter("listing_id IS NOT NULL")


def _cast_columns(keyed_df: DataFrame, *kept: str) -> DataFrame:
    columns = typed_columns() | {name: col(name) for name in OBSERVATION_KEY}
    loaded_in = file_month(col("source_file"))
    return keyed_df.select(*kept, *named(**columns, loaded_in=loaded_in))


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep only the rows with a non-null scrape date."""
    return df.filter(col("scraped_date").isNotNull())


def deduplicate_observations(typed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the top-ranked typed row per listing, scrape date and any `extra_keys`."""
    return _add_updated_at(
        first_per_key(typed_df, [*OBSERVATION_KEY, *extra_keys], _dedup_order())
    )


def _add_updated_at(typed_df: DataFrame) -> DataFrame:
    return typed_df.withColumn("updated_at", col("scraped_date").cast("timestamp_ntz"))


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Return one typed observation per listing and scrape date, across all monthly files."""
    return deduplicate_observations(parse_raw_rows(raw_df).drop("loaded_in"))


def clean_each_file(raw_df: DataFrame) -> DataFrame:
    """Return one typed observation per listing, scrape date and monthly file."""
    return deduplicate_observations(parse_raw_rows(raw_df), "loaded_in")


def revisions(per_file_df: DataFrame) -> DataFrame:
    """Return every row that was the current observation for its key after some file was loaded.

    A row is current from `loaded_in` until `superseded_in`, the first file with a higher-ranked
    row, or indefinitely if that is null. This captures the cleaned table as of every file, so
    histories can be replayed without a loop. The input is the output of `clean_each_file`,
    optionally with stored revisions added: merging is idempotent and independent of batch order.
    """
    higher_ranked_window = (
        Window.partitionBy(*OBSERVATION_KEY)
        .orderBy(*_dedup_order(), "loaded_in")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A listing has at most one row per day and file. Colocating its rows improves compression.
    ranked_df = per_file_df.repartition("listing_id").withColumn(
        "superseded_in", F.min("loaded_in").over(higher_ranked_window)
    )
    return ranked_df.filter(is_current_as_of(col("loaded_in")))


def build_merged_revisions(
    raw_df: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build `revisions` from raw rows and merge them with any `stored` revisions.

    A row with a unique listing and scrape date is always current. So only the keys are shuffled to
    find duplicates, and only the rows with duplicate keys are shuffled for ranking.
    """
    keyed_df = _filter_rows_with_listing_id(raw_df)
    keys = keyed_df.select(*OBSERVATION_KEY)
    if stored is not None:
        keys = keys.union(stored.select(*OBSERVATION_KEY))
    duplicate_keys = keys.groupBy(*OBSERVATION_KEY).count().filter("count > 1")
    duplicates_df, unique_df = map(
        _cast_columns, split_by_bloom_filter(keyed_df, duplicate_keys, OBSERVATION_KEY)
    )
    duplicates_df = deduplicate_observations(duplicates_df, "loaded_in")
    unique_df = _add_updated_at(unique_df)
    if stored is not None:
        stored_duplicates, stored_unique = split_by_bloom_filter(
            stored.drop("superseded_in"), duplicate_keys, OBSERVATION_KEY
        )
        duplicates_df = duplicates_df.unionByName(stored_duplicates)
        unique_df = unique_df.unionByName(stored_unique)
    merged_df = revisions(duplicates_df).unionByName(
        unique_df, allowMissingColumns=True
    )
    place_cols = "listing_neighbourhood", "host_neighbourhood"
    return merged_df.sortWithinPartitions(
        compression_sort_key(*place_cols, "property_type, room_type", "listing_id")
    )


def is_current_as_of(month: Column) -> Column:
    """Return whether a revision was current after the files up to `month` were loaded."""
    superseded_in = col("superseded_in")
    return (col("loaded_in") <= month) & (
        superseded_in.isNull() | (month < superseded_in)
    )


def standing(all_revisions: DataFrame) -> DataFrame:
    """Return the current (not superseded) revisions, which match the output of `clean_listings`."""
    return all_revisions.filter(col("superseded_in").isNull()).drop(
        "loaded_in", "superseded_in"
    )


@cache
def measure_aggregates() -> list[Column]:
    """Return the aggregate expressions for the five `MEASURES` over a listing's observations."""
    available_nights = coalesce("availability_30", lit(0)).cast("bigint")
    stays = when(
        col("has_availability"), AVAILABILITY_NIGHTS - available_nights
    ).otherwise(0)
    revenue = stays.cast("decimal(11,0)") * coalesce("price", lit(0))
    return named(
        active_flag=bool_or("has_availability"),
        avg_price=avg("price").try_cast("decimal(10,2)"),
        avg_review_rating=avg("review_scores_rating").try_cast("decimal(5,2)"),
        total_stays_active=F.sum(stays),
        revenue_active=F.sum(revenue).try_cast("decimal(12,2)"),
    )


def fact_month() -> Column:
    """Return the month of an observation's scrape date, regardless of its source file."""
    return trunc("scraped_date", "month")


def anchor_time() -> Column:
    """Aggregate the earliest `updated_at` from `scraped_date`, so that only dates are shuffled."""
    return F.min("scraped_date").cast("timestamp_ntz").alias("anchor_ts")


def get_lookback_start(observations: DataFrame, months: int) -> str | None:
    """Return the first day of the `months` calendar months ending with the latest one observed."""
    start = add_months(trunc(F.max("scraped_date"), "month"), 1 - months)
    return observations.agg(start.cast("string")).first()[0]


def group_by_listing_month(
    clean_df: DataFrame, repartition: Callable[..., DataFrame] = plain_repartition
) -> GroupedData:
    """Group the dated observations by `listing_id` and `fact_month`.

    A cleaned listing has at most one row per day, so there are no hot keys and map-side aggregation
    gains little. Partitioning by listing alone also lets later per-listing steps reuse the shuffle.
    """
    partitioned_df = repartition(filter_dated_rows(clean_df), "listing_id")
    return partitioned_df.groupBy("listing_id", fact_month().alias("fact_month"))


def listing_months(
    clean_df: DataFrame,
    *extra_aggs: Column,
    repartition: Callable[..., DataFrame] = plain_repartition
) -> DataFrame:
    """Aggregate to one row per listing and month, with its measures and dimension join keys.

    `anchor_ts`, the time of the month's first observation, is used for point-in-time lookups.
    `extra_aggs` are additional aggregates over the observations.
    """
    return group_by_listing_month(clean_df, repartition).agg(
        *listing_month_aggregates(), *extra_aggs
    )


def listing_month_aggregates(*excluded: str) -> list[Column]:
    """Return the aggregate expressions for `listing_months`, without the `excluded` descriptors."""
    descriptors = (
        F.max(name).alias(name) for name in DESCRIPTORS if name not in excluded
    )
    return [anchor_time(), *measure_aggregates(), *descriptors]
