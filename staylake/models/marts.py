"""The three marts: monthly metrics by neighbourhood, property configuration and host area."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lag, when

from staylake.functions.arithmetic import (
    sum_money,
    sum_money_or_zero,
    percent_change,
    percentage,
    ratio,
)
from staylake.functions.columns import named
from staylake.models.dimensions import HOST, NEIGHBOURHOOD, PROPERTY, Dimension
from staylake.models.fact import HOST_VERSION_KEY
from staylake.models.listings import MEASURES
from staylake.operators.median import mark_median_values
from staylake.operators.partitioning import compression_sort_key

SEGMENT_METRICS = (
    "active_listings_rate",
    "min_price",
    "max_price",
    "median_price",
    "avg_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_review_scores_rating",
    "pct_change_active",
    "pct_change_inactive",
    "total_stays",
    "avg_estimated_revenue_per_active_listing",
)


@dataclass(frozen=True)
class Mart:
    """A mart definition, split into two steps to support incremental refresh by month.

    `monthly` aggregates each month of the wide fact independently, and requires `dimensions` to be
    resolved. `compare` then adds the metrics that span months.
    """

    name: str
    segment: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    monthly: Callable[[DataFrame, Sequence[str]], DataFrame]
    compare: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    def monthly_figures(self, fact_df: DataFrame) -> DataFrame:
        """Run the monthly aggregation for every month in `fact_df`."""
        return self.monthly(
            fact_df.withColumnRenamed("fact_month", "month_year"), self.segment
        )

    def finish(self, figures: DataFrame, ordered: bool = False) -> DataFrame:
        """Build the mart from the metrics of all months, sorted by its key if `ordered`."""
        mart_df = self.compare(figures, self.segment) if self.compare else figures
        return mart_df.orderBy(*self.segment, "month_year") if ordered else mart_df

    def of(self, fact_df: DataFrame, ordered: bool = False) -> DataFrame:
        """Build the mart from a full fact table."""
        return self.finish(self.monthly_figures(fact_df), ordered)


def select_headline_metrics(mart: Mart, df: DataFrame) -> DataFrame:
    """Select a mart's key and headline metrics in a schema shared by all three marts."""
    labels = [*mart.segment, "''", "''"][:3]
    optional_cols = {"total_stays": "bigint", "pct_change_active": "decimal(18, 2)"}
    return df.selectExpr(
        f"'{mart.name}' AS mart",
        *(f"string({label}) AS label_{index}" for index, label in enumerate(labels, 1)),
        "month_year",
        "distinct_hosts",
        *(
            f"cast({name if name in df.columns else 'null'} AS {data_type}) AS {name}"
            for name, data_type in optional_cols.items()
        ),
        f"cast({df.columns[-1]} AS decimal(20, 2)) AS unit_revenue",
    )


@cache
def _additive_aggregates() -> dict[str, Column]:
    """Return aggregates over fact rows that can be summed across any partitioning of those rows."""
    is_active = col("active_flag")
    is_primary = col("is_primary")
    rating = when(is_active, col("avg_review_rating"))
    # Duplicates of a listing-month share a segment, so counting primary rows gives distinct listings.
    return {
        "listings": count_if(is_primary),
        "active_listings": count_if(is_primary & is_active),
        "priced": count("price"),
        "rated": count(rating),
        "rating_sum": F.sum(rating),
        "stays": F.sum(when(is_active, col("total_stays_active"))),
        "revenue": F.sum(when(is_active, col("revenue_active"))),
    }


def _build_price_histogram(fact_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per group and active price as `priced`. The null-price row has the other metrics.

    A single pass sums the measures and groups the fact both by price and by host version. A skewed
    segment is spread over many tasks, and only its distinct prices end up in a single task.
    """
    host_cols = [*HOST_VERSION_KEY, "host_is_superhost"]
    by_price = {"price": "if(active_flag, avg_price, null)"}
    totals = {name: name for name in (*MEASURES, "is_primary")}
    by_host = {name: name for name in host_cols}

    def build_projection(exprs: dict[str, str]) -> str:
        fields = (
            f"{exprs.get(name, 'null')} AS {name}"
            for name in totals | by_price | by_host
        )
        return f"struct({', '.join(fields)})"

    # Hosts and prices yield nearly as many groups as rows, so their projections omit the measures.
    projections = ", ".join(map(build_projection, (totals, by_price, by_host)))
    # Tasks emit partial aggregates in first-seen order. Few from one group share a shuffle
    # partition, so they compress best when a segment's months, and similar segments, are adjacent.
    aggregated_df = (
        fact_df.sortWithinPartitions(compression_sort_key(*group_cols))
        .selectExpr(*group_cols, f"inline(array({projections}))")
        .groupBy(*group_cols, "price", *host_cols)
        .agg(*named(**_additive_aggregates()))
    )
    return aggregated_df.groupBy(*group_cols, "price").agg(
        *named(hosts=count("host_id"), superhosts=count_if("host_is_superhost")),
        *(
            expr(f"sum({name}) FILTER (WHERE host_id IS NULL) AS {name}")
            for name in _additive_aggregates()
        ),
    )


@cache
def _histogram_aggregates() -> list[Column]:
    """Return the aggregate expressions over a group's price histogram."""
    listings = F.sum("listings")
    active = F.sum("active_listings")
    hosts = F.sum("hosts")
    avg_revenue = when(active > 0, ratio(F.sum("revenue"), active)).otherwise(0)
    price_sum = F.sum(col("price") * col("priced"))
    return named(
        active_listings=active,
        inactive_listings=listings - active,
        revenue=sum_money_or_zero("revenue"),
        active_listings_rate=percentage(active, listings),
        min_price=F.min("price"),
        max_price=F.max("price"),
        median_price=avg("middle_price").cast("decimal(10,2)"),
        avg_price=ratio(price_sum, F.sum("priced"), "decimal(10,2)"),
        distinct_hosts=hosts,
        superhost_rate=percentage(F.sum("superhosts"), hosts),
        avg_review_scores_rating=ratio(
            F.sum("rating_sum"), F.sum("rated"), "decimal(5,2)"
        ),
        total_stays=F.sum("stays"),
        avg_estimated_revenue_per_active_listing=avg_revenue.try_cast("decimal(14,2)"),
    )


def _compute_segment_metrics(fact_df: DataFrame, segment: Sequence[str]) -> DataFrame:
    group_cols = [*segment, "month_year"]
    histogram = _build_price_histogram(
        fact_df.dropna(subset=[*segment, "host_id"]), group_cols
    )
    marked_df = mark_median_values(
        histogram, group_cols, "price", "priced", "middle_price"
    )
    return marked_df.groupBy(*group_cols).agg(*_histogram_aggregates())


def _add_supply_changes(figures: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Add the percent change in listing counts from the segment's previous month, skipping gaps."""
    segment_window = Window.partitionBy(*segment).orderBy("month_year")
    changes = {
        f"pct_change_{state}": percent_change(
            col(f"{state}_listings"), lag(f"{state}_listings").over(segment_window)
        )
        for state in ("active", "inactive")
    }
    return figures.withColumns(changes).select(*segment, "month_year", *SEGMENT_METRICS)


def _compute_host_area_metrics(fact_df: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Compute host area metrics, counting each host version as a host and all unknown hosts as one."""
    hosts = count("*")
    revenue = sum_money("revenue")
    return (
        fact_df.filter(col("host_lga_name").isNotNull())
        .groupBy(col("host_lga_name").alias(*segment), "month_year", *HOST_VERSION_KEY)
        .agg(F.sum("revenue_active").alias("revenue"))
        .groupBy(*segment, "month_year")
        .agg(
            *named(
                distinct_hosts=hosts,
                estimated_revenue=revenue,
                estimated_revenue_per_host=ratio(revenue, hosts),
            )
        )
    )


NEIGHBOURHOOD_MART = Mart(
    name="mart_listing_neighbourhood",
    segment=NEIGHBOURHOOD.attributes,
    dimensions=(HOST, NEIGHBOURHOOD),
    monthly=_compute_segment_metrics,
    compare=_add_supply_changes,
)
PROPERTY_MART = Mart(
    name="mart_property_type",
    segment=PROPERTY.attributes,
    dimensions=(HOST, PROPERTY),
    monthly=_compute_segment_metrics,
    compare=_add_supply_changes,
)
HOST_AREA_MART = Mart(
    name="mart_host_lga",
    segment=("host_neighbourhood_lga",),
    dimensions=(HOST,),
    monthly=_compute_host_area_metrics,
)
MARTS = (NEIGHBOURHOOD_MART, PROPERTY_MART, HOST_AREA_MART)
