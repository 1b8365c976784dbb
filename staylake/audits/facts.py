"""Fact table audits: grain violations, unresolved dimension keys and changes from later loads."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from staylake.functions.arithmetic import (
    MONEY_TYPE,
    sum_money,
    sum_money_or_zero,
    percentage,
)
from staylake.functions.columns import named
from staylake.functions.keys import UNKNOWN_KEY
from staylake.models import listings
from staylake.models.dimensions import Dimension
from staylake.models.fact import FACT_KEYS, GRAIN, select_published_columns
from staylake.operators.joins import is_valid_at


def find_grain_violations(fact: DataFrame) -> DataFrame:
    """Return listing-months with multiple fact rows and the revenue overcounted as a result."""
    row_count = count("*").over(Window.partitionBy(*GRAIN))
    duplicates = fact.withColumn("fact_rows", row_count).filter(col("fact_rows") > 1)
    return duplicates.groupBy(*GRAIN, "fact_rows").agg(
        *named(
            listing_lgas=count_distinct("listing_lga_dim_id"),
            host_lgas=count_distinct("host_lga_dim_id"),
            excess_revenue=(F.max("revenue_active") * (col("fact_rows") - 1)).try_cast(
                MONEY_TYPE
            ),
        )
    )


def summarize_unresolved_keys(fact: DataFrame) -> DataFrame:
    """Summarize the rows and revenue mapped to the unknown member, per month and dimension key."""
    row_count = count("*")

    def build_key_metrics(key: str) -> Column:
        is_unknown = col(key) == UNKNOWN_KEY
        return struct(
            *named(
                key_name=lit(key),
                fact_rows=row_count,
                unresolved_rows=count_if(is_unknown),
                unresolved_pct=percentage(count_if(is_unknown), row_count),
                unresolved_revenue=sum_money_or_zero(
                    when(is_unknown, col("revenue_active"))
                ),
            )
        )

    monthly_metrics = fact.groupBy("fact_month").agg(
        array(*map(build_key_metrics, FACT_KEYS)).alias("keys")
    )
    return monthly_metrics.select("fact_month", inline("keys"))


def diagnose_unresolved_keys(
    listing_months: DataFrame, histories: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Classify failed SCD lookups per month and dimension. All inputs must be materialized.

    'missing_value': a join key is null. 'never_recorded': no version has those exact values.
    'too_early': the first matching version starts after the lookup time. 'displaced': the key was
    stored under a different spelling at the lookup time.
    """

    def diagnose_dimension(dimension: Dimension) -> DataFrame:
        join_keys = dimension.matched_on
        versions = histories[dimension]
        # Rows with the same join keys and timestamp resolve identically, so pre-aggregate them.
        lookups = listing_months.groupBy(*join_keys, "fact_month", "anchor_ts").agg(
            *named(listing_months=count("*"), revenue=F.sum("revenue_active"))
        )
        validity_intervals = versions.groupBy(*join_keys).agg(
            F.min("valid_from").alias("first_valid"),
            collect_list(struct("valid_from", "valid_to")).alias("spans"),
        )
        anchor_ts = col("anchor_ts")
        has_valid_version = exists(
            "spans",
            lambda interval: is_valid_at(
                anchor_ts, interval.valid_from, interval.valid_to
            ),
        )
        reason = (
            when(reduce(or_, map(isnull, join_keys)), "missing_value")
            .when(col("spans").isNull(), "never_recorded")
            .when(anchor_ts < col("first_valid"), "too_early")
            .when(~has_valid_version, "displaced")
        )
        return lookups.join(validity_intervals, list(join_keys), "left").select(
            "fact_month",
            *named(key_name=lit(dimension.surrogate), reason=reason),
            "listing_months",
            "revenue",
        )

    return (
        reduce(DataFrame.unionByName, map(diagnose_dimension, histories))
        .filter(col("reason").isNotNull())
        .groupBy("fact_month", "key_name", "reason")
        .agg(
            *named(
                listing_months=F.sum("listing_months"),
                revenue=sum_money_or_zero("revenue"),
            )
        )
    )


def find_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return listing-months that are new in `after`, or whose row values or row counts changed."""
    old_count, new_count = col("old"), col("new")
    columns = select_published_columns(after).columns
    combined = (
        select_published_columns(before)
        .withColumn("is_new", lit(False))
        .unionByName(select_published_columns(after).withColumn("is_new", lit(True)))
    )
    # Both aggregations share one shuffle; rows per listing-month are bounded by the area fan-out.
    distinct_rows = (
        combined.repartition(*GRAIN)
        .groupBy(*columns)
        .agg(*named(old=count_if(~col("is_new")), new=count_if("is_new")))
    )

    def sum_revenue(row_count: Column) -> Column:
        return sum_money(when(row_count > 0, col("revenue_active") * row_count))

    comparison = distinct_rows.groupBy(*GRAIN).agg(
        *named(
            changed=bool_or(old_count != new_count),
            change_type=when(F.sum(old_count) == 0, "inserted").otherwise("updated"),
            rows_before=F.sum(old_count),
            rows_after=F.sum(new_count),
            revenue_before=sum_revenue(old_count),
            revenue_after=sum_revenue(new_count),
        )
    )
    return comparison.filter("changed").drop("changed")


def summarize_restatements(revisions: DataFrame) -> DataFrame:
    """Compare each month's metrics as of that month's own load with their final values."""
    snapshot_labels = array(
        when(listings.is_current_as_of(col("fact_month")), "first"),
        when(col("superseded_in").isNull(), "final"),
    )
    measures = (
        listings.filter_dated_rows(revisions)
        .withColumn("fact_month", listings.fact_month())
        .withColumn("edition", explode(snapshot_labels))
        .filter(col("edition").isNotNull())
        .groupBy(*GRAIN, "edition")
        .agg(*listings.measure_aggregates())
    )
    pivoted = measures.groupBy(*GRAIN).agg(
        *(
            F.max(when(col("edition") == name, struct(*listings.MEASURES))).alias(name)
            for name in ("first", "final")
        )
    )
    return pivoted.groupBy("fact_month").agg(
        *named(
            first_listings=count("first"),
            final_listings=count("final"),
            restated_listings=count_if(col("first") != col("final")),
            first_revenue=sum_money_or_zero("first.revenue_active"),
            final_revenue=sum_money_or_zero("final.revenue_active"),
        )
    )


def find_corrections(revisions: DataFrame) -> DataFrame:
    """Return each observation revision superseded by a later file, with its changed columns."""
    columns = [
        name
        for name in listings.typed_columns()
        if name not in listings.OBSERVATION_KEY
    ]
    window = Window.partitionBy(*listings.OBSERVATION_KEY).orderBy("loaded_in")
    with_successor = revisions.withColumn(
        "successor", lead(struct(*columns)).over(window)
    )
    changed_cols = (
        when(~col(name).eqNullSafe(col("successor")[name]), name) for name in columns
    )
    return with_successor.filter(col("superseded_in").isNotNull()).select(
        *listings.OBSERVATION_KEY,
        *named(
            reported_in=col("loaded_in"),
            corrected_in=col("superseded_in"),
            changed_columns=concat_ws(",", *changed_cols),
        ),
    )
