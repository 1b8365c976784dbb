"""Listing retention, churn and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, count, count_if, lag, when

from staylake.functions.arithmetic import percent_change
from staylake.functions.columns import named
from staylake.models.listings import filter_dated_rows, fact_month


def summarize_listing_lifecycle(observations: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned listings per month.

    Only presence in a month matters, so `observations` may contain duplicates.
    """
    month = col("fact_month")
    previous_month = add_months("fact_month", -1)
    last_seen = col("last_seen")
    monthly_counts = (
        filter_dated_rows(observations)
        .select("listing_id", fact_month().alias("fact_month"))
        .distinct()
        .withColumn(
            "last_seen",
            lag(month).over(Window.partitionBy("listing_id").orderBy(month)),
        )
        .groupBy(month)
        .agg(
            *named(
                listings=count("*"),
                new_listings=count_if(last_seen.isNull()),
                retained_listings=count_if(last_seen == previous_month),
                returned_listings=count_if(last_seen < previous_month),
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy(month)
    is_consecutive = lag(month).over(window) == previous_month
    churned = lag("listings").over(window) - col("retained_listings")
    return monthly_counts.withColumn(
        "lost_listings", when(is_consecutive, churned).otherwise(0)
    )


def find_price_changes(listing_months: DataFrame) -> DataFrame:
    """Return listing-months whose price differs from the listing's previous non-null price."""
    window = Window.partitionBy("listing_id").orderBy("fact_month")
    price = col("avg_price")
    previous_price = col("previous_price")
    return (
        listing_months.filter(price.isNotNull())
        .select(
            "listing_id",
            "fact_month",
            lag("fact_month").over(window).alias("previous_month"),
            lag(price).over(window).alias("previous_price"),
            price,
        )
        .filter(price != previous_price)
        .withColumn("pct_change", percent_change(price, previous_price))
    )
