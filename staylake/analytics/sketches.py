"""Approximate aggregates from fixed-size sketches, for queries too costly to recompute exactly."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    upper,
    xxhash64,
)

from staylake.functions.columns import named
from staylake.models.listings import filter_monthly_rows, typed_columns

# 2^14 HyperLogLog registers give a 0.8% standard error on distinct counts, using at most 16 KB.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Hash hosts into buckets so that no single task merges all partial sketches.
_HOST_BUCKETS = 16

QUANTILES = {"p25": 0.25, "median_price": 0.5, "p75": 0.75, "p95": 0.95}


def supply_summaries(listing_months: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of active listings and their hosts per neighbourhood and month."""
    return (
        listing_months.filter(
            col("active_flag") & col("listing_neighbourhood").isNotNull()
        )
        .groupBy(upper("listing_neighbourhood").alias("neighbourhood"), "fact_month")
        .agg(
            *named(
                listing_months=count("*"),
                listing_sketch=hll_sketch_agg("listing_id", _REGISTER_BITS),
                host_sketch=hll_sketch_agg("host_id", _REGISTER_BITS),
            )
        )
    )


def estimate_supply(
    sketches: DataFrame, start_month: date = date.min, end_month: date = date.max
) -> DataFrame:
    """Estimate distinct listings and hosts from `start_month` to `end_month`, inclusive.

    Results are cubed by neighbourhood and month; a null in either marks a roll-up over that column.
    """
    return (
        sketches.filter(
            col("fact_month").between(start_month.isoformat(), end_month.isoformat())
        )
        .cube("neighbourhood", "fact_month")
        .agg(
            *named(
                listing_months=F.sum("listing_months"),
                active_listings=hll_sketch_estimate(hll_union_agg("listing_sketch")),
                active_hosts=hll_sketch_estimate(hll_union_agg("host_sketch")),
            )
        )
    )


def price_quantiles(listing_months: DataFrame) -> DataFrame:
    """Estimate active listing price `QUANTILES` per room type and month, without interpolation."""
    estimates = percentile_approx(
        "avg_price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        listing_months.filter(col("active_flag") & col("avg_price").isNotNull())
        .groupBy("room_type", "fact_month")
        .agg(
            count("*").alias("listings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_hosts(extracts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return hosts that account for at least `min_share` of the raw rows, with their row counts.

    The first pass finds candidates using frequent-items sketches, whose error is too small to miss
    a heavy hitter. The second counts only those candidates, at most about `2 / min_share` hosts.
    Neither pass shuffles a row per host.
    """
    hosts = (
        filter_monthly_rows(extracts)
        .select(typed_columns()["host_id"].alias("host_id"))
        .dropna()
    )
    k = math.ceil(2 / min_share)
    buckets = hosts.groupBy(pmod(xxhash64("host_id"), _HOST_BUCKETS)).agg(
        expr(f"approx_top_k(host_id, {k}, {4 * k})").alias("leaders"),
        count("*").alias("rows"),
    )
    merged = buckets.agg(
        *named(leaders=flatten(collect_list("leaders")), rows=F.sum("rows"))
    )
    frequent_items = F.filter(
        "leaders", lambda entry: entry["count"] * k >= col("rows")
    )
    candidates, total_rows = merged.select(frequent_items["item"], "rows").first()
    return (
        hosts.filter(col("host_id").isin(candidates))
        .groupBy("host_id")
        .agg(
            *named(estimated_rows=count("*"), total_rows=lit(total_rows).cast("bigint"))
        )
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
