"""Host portfolio, revenue and change history analytics.

A host gets a new SCD version with nearly every monthly file, so `per_version` affects the results.
If true, each version counts as a separate host, and all unresolved rows count as one more. If
false, rows are grouped by `host_id` and unresolved rows are excluded.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    last,
    row_number,
    trunc,
    when,
)

from staylake.functions.arithmetic import sum_money_or_zero, percentage
from staylake.functions.columns import named
from staylake.functions.keys import coalesce_unknown_key, place_key
from staylake.models.census import cast_numeric_columns, join_census
from staylake.models.fact import HOST_VERSION_KEY
from staylake.models.listings import OBSERVATION_KEY, filter_dated_rows
from staylake.operators.joins import as_of_join
from staylake.operators.ranking import top_per_key
from staylake.sources.scratch import materialize

# Distribution labels for multi-listing hosts.
CONCENTRATED = "Concentrated (Single LGA)"
DISTRIBUTED = "Distributed (Multiple LGAs)"

REPAYMENTS_PER_YEAR = 12


def _group_by_host(fact: DataFrame, per_version: bool) -> GroupedData:
    if per_version:
        return fact.groupBy(*HOST_VERSION_KEY)
    return fact.filter(col("host_id").isNotNull()).groupBy("host_id")


def compute_host_concentration(fact: DataFrame, per_version: bool) -> DataFrame:
    """Count hosts with multiple active listings, split into single-area and multi-area hosts."""
    is_single_area = F.min("listing_lga_code") == F.max("listing_lga_code")
    # Comparing min and max detects multiple values without a distinct count.
    hosts = _group_by_host(
        fact.filter("active_flag AND listing_lga_code IS NOT NULL"), per_version
    ).agg(
        (F.min("listing_id") < F.max("listing_id")).alias("has_several"),
        when(is_single_area, CONCENTRATED)
        .otherwise(DISTRIBUTED)
        .alias("distribution_type"),
    )
    counts = hosts.filter("has_several").agg(
        *(
            count_if(col("distribution_type") == label).alias(label)
            for label in (CONCENTRATED, DISTRIBUTED)
        ),
        count("*").alias("all_hosts"),
    )
    return (
        counts.unpivot("all_hosts", None, "distribution_type", "host_count")
        .filter(col("host_count") > 0)
        .withColumn("percentage", percentage(col("host_count"), col("all_hosts")))
        .drop("all_hosts")
    )


def compute_mortgage_coverage(
    fact: DataFrame, medians: DataFrame, per_version: bool
) -> DataFrame:
    """Count hosts with one active listing per area, and those earning a year's median repayments."""
    active_listing_id = when(col("active_flag"), col("listing_id"))
    in_known_area = col("listing_lga_code").isNotNull()
    hosts = _group_by_host(fact, per_version).agg(
        *named(
            has_one=F.min(active_listing_id) == F.max(active_listing_id),
            revenue=F.sum(when(in_known_area, col("revenue_active"))),
            lga_code=F.max("listing_lga_code"),
            lga_name=F.max("listing_lga_name"),
        )
    )
    repayments = cast_numeric_columns(
        medians, "median_mortgage_repay_monthly", data_type="decimal(34,10)"
    )
    covers_mortgage = (
        col("revenue") >= col("median_mortgage_repay_monthly") * REPAYMENTS_PER_YEAR
    )
    host_count = count("*")
    covering_count = count_if(covers_mortgage)
    return (
        join_census(hosts.filter("has_one"), repayments, keep_unmatched=False)
        .groupBy("lga_name")
        .agg(
            *named(
                total_single_hosts=host_count,
                hosts_covering_mortgage=covering_count,
                pct_covering=percentage(covering_count, host_count),
            )
        )
    )


def get_top_hosts_by_revenue(strict_fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` hosts by revenue per area, with their share of its total host revenue."""
    hosts = materialize(
        strict_fact.dropna(subset=["listing_lga_code", "host_id"])
        .groupBy(col("listing_lga_code").alias("lga_code"), "host_id")
        .agg(
            count_distinct("listing_id").alias("listings"),
            sum_money_or_zero("revenue_active").alias("revenue"),
        ),
        "area-hosts",
    )
    # Computing the total with a window would shuffle all of an area's hosts into one task.
    totals = hosts.groupBy("lga_code").agg(F.sum("revenue").alias("total"))
    top_hosts = top_per_key(
        hosts, ["lga_code"], [desc("revenue"), "host_id"], n, "host_rank"
    )
    share = percentage(col("revenue"), col("total"), "decimal(18,2)")
    return top_hosts.join(totals, "lga_code").select(
        "lga_code",
        "host_rank",
        "host_id",
        "listings",
        "revenue",
        share.alias("revenue_share"),
    )


def with_previous_and_current(versions: DataFrame) -> DataFrame:
    """Add the previous and latest superhost status and neighbourhood to each host version."""
    window = Window.partitionBy("host_id").orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return versions.select(
        "host_dim_id",
        "host_id",
        "valid_from",
        *named(
            version_no=row_number().over(window), is_current=col("valid_to").isNull()
        ),
        "host_is_superhost",
        "host_neighbourhood",
        *named(
            previous_is_superhost=lag("host_is_superhost").over(window),
            previous_neighbourhood=lag("host_neighbourhood").over(window),
            current_is_superhost=last("host_is_superhost").over(unbounded_window),
            current_neighbourhood=last("host_neighbourhood").over(unbounded_window),
        ),
    )


def count_host_transitions(versions: DataFrame) -> DataFrame:
    """Count versions, new hosts, superhost transitions and neighbourhood changes per month."""
    is_superhost = col("host_is_superhost")
    was_superhost = col("previous_is_superhost")
    has_moved = place_key(col("host_neighbourhood")) != place_key(
        col("previous_neighbourhood")
    )
    return (
        with_previous_and_current(versions)
        .groupBy(trunc(col("valid_from").cast("date"), "month").alias("month"))
        .agg(
            *named(
                versions=count("*"),
                new_hosts=count_if(col("version_no") == 1),
                gained=count_if(is_superhost & ~was_superhost),
                lost=count_if(was_superhost & ~is_superhost),
                kept=count_if(was_superhost & is_superhost),
                moved=count_if(has_moved),
            )
        )
    )


def join_host_version_as_of(
    clean_listings: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Join each dated observation to the host version valid on its observation date."""
    version_cols = ["valid_from", "host_is_superhost", "host_neighbourhood"]
    observations = filter_dated_rows(clean_listings).select(
        *OBSERVATION_KEY, "host_id", "updated_at"
    )
    versions = stored_versions.select(
        "host_id", "host_dim_id", "valid_to", *version_cols
    )
    return as_of_join(
        observations, versions, ["host_id"], "updated_at", OBSERVATION_KEY
    ).select(
        *OBSERVATION_KEY,
        "host_id",
        coalesce_unknown_key("host_dim_id").alias("host_dim_id"),
        *version_cols,
    )
