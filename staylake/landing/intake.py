"""Ingest listing deliveries into cleaned rows and log the outcome of each delivery.

A feed's deliveries apply sequentially, but no loop is needed: only a loaded file can advance a feed
to a later month, and only the first of several duplicate files can be loaded. All outcomes can
therefore be computed at once from two small lookup tables of first arrivals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, sha2, struct, when

from staylake.functions import csv_text
from staylake.functions.columns import named
from staylake.functions.months import file_month, is_monthly_file
from staylake.landing.deliveries import ARRIVAL_ORDER_COLUMNS, data_records, validate
from staylake.models import listings
from staylake.operators.joins import broadcast_if_small, lookup_join
from staylake.operators.sequences import OrderedRows
from staylake.session import run_concurrently
from staylake.sources.monthly_table import MonthlyTable, month_label
from staylake.sources.raw import LISTING_COLUMNS
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore

INTAKE_LOG = "intake_log"
INTAKE_ROWS = "intake_rows"

_REPORT_COLUMNS = (
    "delivery_id",
    "feed_id",
    "file_name",
    "outcome",
    "loaded_rows",
    "raw_rows",
    "clean_rows",
)


def intake_observations(store: TableStore) -> MonthlyTable:
    """Return the table of cleaned observations for all feeds."""
    return MonthlyTable(
        store, "intake_observations", "scraped_date", ("feed_id", "listing_id")
    )


def ingest_deliveries(store: TableStore, files: DataFrame) -> DataFrame:
    """Process listing deliveries that are not yet logged and return the full intake log.

    The `outcome` is 'ignored' for a non-monthly file name, 'malformed' for an invalid file,
    'repeat' if the feed already loaded the same name and content, 'out_of_order' if it already
    loaded a later month, and otherwise 'loaded'. `raw_rows` and `clean_rows` are the feed's running
    totals after the delivery. New deliveries sort after all logged ones, regardless of timestamp.
    """
    files = files.filter(col("kind") == "listings")
    partition = f"load-{store.version + 1}"
    intake_log = store.read(INTAKE_LOG) if INTAKE_LOG in store else None
    if intake_log is not None:
        files = files.join(intake_log, "delivery_id", "anti")
        if files.isEmpty():
            return intake_log.select(*_REPORT_COLUMNS)

    inspected = materialize(_inspect_deliveries(files), "inspected")
    outcomes = materialize(_classify_deliveries(inspected, intake_log), "outcomes")
    with store.transaction():
        store.append(INTAKE_ROWS, _parse_loaded_rows(files, outcomes), partition)
        insert_counts = _merge_observations(
            intake_observations(store), store.read(INTAKE_ROWS, [partition])
        )
        store.append(
            INTAKE_LOG, _with_totals(outcomes, insert_counts, intake_log), partition
        )
    return store.read(INTAKE_LOG).select(*_REPORT_COLUMNS)


def _inspect_deliveries(files: DataFrame) -> DataFrame:
    """Hash and validate each delivery in isolation. `fault` is the outcome of unloadable files."""
    is_malformed = (col("status") != "accepted") | csv_text.has_open_quote(
        col("header")
    )
    skip_reason = when(~is_monthly_file(col("file_name")), "ignored").when(
        is_malformed, "malformed"
    )
    return validate(files.withColumn("digest", sha2("content", 256))).select(
        "feed_id",
        *ARRIVAL_ORDER_COLUMNS,
        "file_name",
        "digest",
        "data_records",
        skip_reason.alias("fault"),
    )


def _classify_deliveries(
    inspected: DataFrame, intake_log: DataFrame | None
) -> DataFrame:
    def with_sort_key(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumn(
            "place", struct(lit(is_new).alias("is_new"), *ARRIVAL_ORDER_COLUMNS)
        )

    file_key = ["feed_id", "file_name"]
    content_key = ["feed_id", "file_name", "digest"]
    df = with_sort_key(inspected, True)
    valid_df = df.filter("fault IS NULL").select(*content_key, "place")
    if intake_log is not None:
        valid_df = valid_df.union(
            with_sort_key(intake_log.filter("outcome = 'loaded'"), False).select(
                valid_df.columns
            )
        )
    first_by_content = materialize(
        valid_df.groupBy(*content_key).agg(F.min("place").alias("first")), "firsts"
    )

    # Window partitions stay small because a feed has at most one file name per calendar month.
    latest_first = Window.partitionBy("feed_id").orderBy(
        file_month(col("file_name")).desc()
    )
    later_month_arrival = F.min("first").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_by_file = first_by_content.groupBy(*file_key).agg(
        F.min("first").alias("first")
    )
    cutoffs = materialize(
        first_by_file.select(*file_key, later_month_arrival.alias("overtaken")),
        "overtaken",
    )

    for lookup_df, keys in ((first_by_content, content_key), (cutoffs, file_key)):
        join_keys = {key: col(key) for key in keys}
        df = lookup_join(
            df, lookup_df, join_keys, ["delivery_id"], key_source=inspected
        )
    outcome = expr("""CASE WHEN fault IS NOT NULL THEN fault
                WHEN overtaken < first THEN 'out_of_order'
                WHEN first < place THEN 'repeat'
                ELSE 'loaded' END""")
    loaded_rows = when(outcome == "loaded", col("data_records")).otherwise(0)
    return df.select(
        *content_key,
        *ARRIVAL_ORDER_COLUMNS,
        *named(outcome=outcome, loaded_rows=loaded_rows),
    )


def _parse_loaded_rows(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    loaded_ids = broadcast_if_small(
        outcomes.filter("outcome = 'loaded'").select("delivery_id")
    )
    keep_columns = ("feed_id", *ARRIVAL_ORDER_COLUMNS)
    records = data_records(
        validate(files.join(loaded_ids, "delivery_id", "semi")),
        *keep_columns,
        "file_name",
    )
    column_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(LISTING_COLUMNS)
    )
    return records.selectExpr(
        *keep_columns, "record_no", *column_exprs, "file_name AS source_file"
    )


def _merge_observations(observations: MonthlyTable, raw_df: DataFrame) -> DataFrame:
    """Parse and upsert the raw rows, and return the number of new observations per delivery."""
    df = materialize(
        listings.parse_raw_rows(raw_df, "feed_id", *ARRIVAL_ORDER_COLUMNS).drop(
            "loaded_in"
        ),
        "typed",
    )
    if observations.months:
        months = df.agg(collect_set(month_label("scraped_date"))).first()[0]
        existing_df = observations.read(
            months, materialize(observations.groups_of(df), "touched")
        )
        df = df.unionByName(existing_df.drop("updated_at"), allowMissingColumns=True)

    # Existing rows have null arrival columns, so they sort before any new delivery.
    first_delivery_id = F.min(struct(*ARRIVAL_ORDER_COLUMNS))["delivery_id"].alias(
        "delivery_id"
    )
    first_deliveries = df.groupBy("feed_id", *listings.OBSERVATION_KEY).agg(
        first_delivery_id
    )
    insert_counts = first_deliveries.groupBy("delivery_id").agg(
        count("*").alias("gained_rows")
    )
    return run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(insert_counts, "gains"),
        lambda: observations.upsert(
            listings.deduplicate_observations(
                df.drop(*ARRIVAL_ORDER_COLUMNS), "feed_id"
            )
        ),
    )[0]


def _with_totals(
    outcomes: DataFrame, insert_counts: DataFrame, intake_log: DataFrame | None
) -> DataFrame:
    delivery_counts = outcomes.join(insert_counts, "delivery_id", "left").fillna(
        0, "gained_rows"
    )
    ordered = OrderedRows.of(delivery_counts, ["feed_id"], ARRIVAL_ORDER_COLUMNS)
    df = ordered.with_running_sums(
        raw_rows="loaded_rows", clean_rows="gained_rows"
    ).rows
    if intake_log is not None:
        total_columns = ("raw_rows", "clean_rows")
        prior_totals = intake_log.groupBy("feed_id").agg(
            *(F.max(c).alias(f"old_{c}") for c in total_columns)
        )
        join_keys = {"feed_id": col("feed_id")}
        df = lookup_join(
            df,
            materialize(prior_totals, "totals"),
            join_keys,
            ["delivery_id"],
            None,
            outcomes,
        )
        df = df.withColumns(
            {c: expr(f"{c} + coalesce(old_{c}, 0)") for c in total_columns}
        )
    return df.select(*_REPORT_COLUMNS, "arrived_at", "digest")
