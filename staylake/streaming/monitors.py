"""Streaming metrics computed directly from incoming rows, upstream of the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, count_if, expr, when
from pyspark.sql.streaming import StreamingQuery

from staylake.audits.raw_text import has_invalid_cell
from staylake.functions.columns import named
from staylake.functions.keys import UNKNOWN_KEY, place_key
from staylake.functions.months import is_monthly_file
from staylake.models import listings
from staylake.operators.joins import lookup_join
from staylake.session import override_settings
from staylake.sources.monthly_table import MonthlyTable, month_label
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore
from staylake.streaming.inbox import Inbox

FILE_QUALITY = "file_quality"
AREA_ACTIVITY = "area_activity"
AREA_LISTINGS = "area_listings"

# Maps each null-count metric to the typed column it checks.
_NULL_COUNT_COLUMNS = {
    "no_listing_rows": "listing_id",
    "no_host_rows": "host_id",
    "undated_rows": "scraped_date",
    "no_price_rows": "price",
}


def file_quality(extracts_df: DataFrame) -> DataFrame:
    """Count total rows and rows with missing or invalid values per file, monthly or not."""
    quality_checks = {
        name: listings.typed_columns()[column].isNull()
        for name, column in _NULL_COUNT_COLUMNS.items()
    }
    quality_checks["bad_cell_rows"] = has_invalid_cell()
    return (
        extracts_df.select("source_file", *named(**quality_checks))
        .groupBy("source_file")
        .agg(
            *named(
                is_monthly=is_monthly_file(col("source_file")), row_count=count("*")
            ),
            *(count_if(name).alias(name) for name in quality_checks),
        )
    )


def start_file_quality_stream(store: TableStore, inbox: Inbox) -> StreamingQuery:
    """Stream `file_quality` metrics to a table. Spark's state holds one row of counts per file."""

    def write_counts(batch_df: DataFrame, _batch_id: int) -> None:
        store.replace(FILE_QUALITY, batch_df)

    counts_df = file_quality(inbox.read(store.spark))
    # The partition count is fixed at stream start, and every batch saves state for each partition.
    with override_settings(store.spark, {"spark.sql.shuffle.partitions": "4"}):
        return inbox.start(FILE_QUALITY, counts_df, store, write_counts, "complete")


def start_area_activity_stream(
    store: TableStore, inbox: Inbox, gazetteer_df: DataFrame
) -> StreamingQuery:
    """Stream exact listing counts and the active-listing price range per area and month to a table.

    A state table holds one row per area, month and listing. Each batch increments the totals only
    for new or newly active listings, so duplicate rows and replayed batches are not double-counted.
    `gazetteer_df` must be a materialized table.
    """
    areas_df = gazetteer_df.filter("is_primary").select("place_key", "lga_code")
    state_table = MonthlyTable(
        store, AREA_LISTINGS, "month", ("lga_code", "listing_id")
    )
    group_cols = ["lga_code", "month"]
    count_cols = ("listings", "active_listings")
    price_aggs = named(min_price=F.min("min_price"), max_price=F.max("max_price"))

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with_area_df = lookup_join(
            batch_df, areas_df, {"place_key": col("place")}, ["listing_id"]
        )
        by_listing = with_area_df.fillna(UNKNOWN_KEY, "lga_code").groupBy(
            *group_cols, "listing_id"
        )
        incoming_df = materialize(
            by_listing.agg(*named(active=bool_or("active")), *price_aggs), "seen"
        )
        months = incoming_df.agg(collect_set(month_label("month"))).first()[0]
        if not state_table.exists:
            state_table.replace(
                incoming_df.select(*group_cols, "listing_id", "active").limit(0), []
            )
        previous_df = state_table.read(
            months, state_table.groups_of(incoming_df)
        ).withColumnRenamed("active", "was_active")
        deltas_df = incoming_df.join(
            previous_df, [*group_cols, "listing_id"], "left"
        ).withColumns(
            {
                "listings": expr("bigint(was_active IS NULL)"),
                "active_listings": expr("bigint(active AND was_active IS NOT true)"),
            }
        )
        metrics_df = deltas_df.select(
            *group_cols, *count_cols, "min_price", "max_price"
        )
        if AREA_ACTIVITY in store:
            metrics_df = metrics_df.unionByName(store.read(AREA_ACTIVITY, months))
        totals_df = metrics_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols), *price_aggs
        )
        store.rewrite(AREA_ACTIVITY, totals_df, col("month"), months)
        changed_df = deltas_df.filter("listings + active_listings > 0")
        state_table.upsert(changed_df.select(*group_cols, "listing_id", "active"))

    active_price = when(col("has_availability"), col("price"))
    observations_df = listings.filter_dated_rows(
        listings.parse_raw_rows(inbox.read(store.spark))
    ).select(
        "listing_id",
        *named(
            place=place_key(col("listing_neighbourhood")),
            month=listings.fact_month(),
            active=col("has_availability"),
            min_price=active_price,
            max_price=active_price,
        ),
    )
    return inbox.start(AREA_ACTIVITY, observations_df, store, merge_batch)
