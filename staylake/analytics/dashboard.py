"""Dashboard queries: nine summary cards, a table of fact rows, and six filters."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from staylake.analytics.areas import active_listings
from staylake.functions.arithmetic import sum_money
from staylake.functions.columns import named
from staylake.models.fact import FACT_TABLE, select_published_columns
from staylake.models.marts import (
    HOST_AREA_MART,
    MARTS,
    NEIGHBOURHOOD_MART,
    PROPERTY_MART,
)
from staylake.plans.warehouse import Warehouse

# Filter name -> (fact column, mart column), for filters whose column names differ from their own.
_FILTER_COLUMNS = {
    "month": ("fact_month", "month_year"),
    "host_neighbourhood_lga": ("host_lga_name", "host_neighbourhood_lga"),
}


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. When set, a filter applies to cards whose source has a matching column."""

    month: date | None = None
    listing_neighbourhood: str | None = None
    host_neighbourhood_lga: str | None = None
    property_type: str | None = None
    room_type: str | None = None
    accommodates: int | None = None

    def chosen(self) -> dict[str, object]:
        """Return the names and values of the filters that are set."""
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }

    def apply(self, source: DataFrame) -> DataFrame:
        """Apply every filter that is set and has a matching column in `source`."""
        for name, value in self.chosen().items():
            for column in _FILTER_COLUMNS.get(name, [name]):
                if column in source.columns:
                    source = source.filter(col(column) == value)
        return source


NO_FILTERS = Filters()


@dataclass(frozen=True)
class Card:
    """A SQL aggregate `value`, grouped by `labels`, over the fact or mart rows matching `where`.

    A `monthly` card shows one month: the source's latest, unless the filter selects another.
    """

    name: str
    source: str
    labels: tuple[str, ...]
    value: str
    where: str = "true"
    monthly: bool = False

    def show(self, source: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
        """Filter and aggregate the card's source table."""
        filtered = filters.apply(source).filter(self.where)
        if self.monthly and filters.month is None:
            filtered = filtered.filter(
                col("month_year") == source.agg(F.max("month_year")).scalar()
            )
        return filtered.groupBy(*self.labels).agg(expr(self.value))


_REVENUE_PER_LISTING = "avg(double(avg_estimated_revenue_per_active_listing)) AS revenue_per_active_listing"

ACTIVE_LISTINGS = Card(
    "card_active_listings",
    FACT_TABLE,
    (),
    "count(DISTINCT listing_id) AS active_listings",
    "active_flag",
)
ESTIMATED_REVENUE = Card(
    "card_estimated_revenue",
    FACT_TABLE,
    (),
    "try_cast(sum(revenue_active) AS decimal(20,2)) AS estimated_revenue",
)
ACTIVE_TREND = Card(
    "card_active_trend",
    FACT_TABLE,
    ("fact_month",),
    ACTIVE_LISTINGS.value,
    "active_flag",
)
NEIGHBOURHOOD_REVENUE = Card(
    "card_neighbourhood_revenue",
    NEIGHBOURHOOD_MART.name,
    NEIGHBOURHOOD_MART.segment,
    _REVENUE_PER_LISTING,
    monthly=True,
)
NEIGHBOURHOOD_MEDIAN_PRICE = Card(
    "card_neighbourhood_median_price",
    NEIGHBOURHOOD_MART.name,
    NEIGHBOURHOOD_MART.segment,
    "avg(double(median_price)) AS median_price",
    monthly=True,
)
SUPERHOST_RATE = Card(
    "card_superhost_rate",
    NEIGHBOURHOOD_MART.name,
    NEIGHBOURHOOD_MART.segment,
    "avg(double(superhost_rate)) AS superhost_rate",
    monthly=True,
)
HOST_AREA_REVENUE = Card(
    "card_host_lga_revenue",
    HOST_AREA_MART.name,
    HOST_AREA_MART.segment,
    "avg(double(estimated_revenue_per_host)) AS revenue_per_host",
)
PROPERTY_PERFORMANCE = Card(
    "card_property_performance",
    PROPERTY_MART.name,
    ("property_type", "room_type"),
    _REVENUE_PER_LISTING,
)
PROPERTY_OCCUPANCY = Card(
    "card_property_occupancy",
    PROPERTY_MART.name,
    PROPERTY_MART.segment,
    "sum(total_stays) AS total_stays",
)
CARDS = (
    ACTIVE_LISTINGS,
    ESTIMATED_REVENUE,
    ACTIVE_TREND,
    NEIGHBOURHOOD_REVENUE,
    NEIGHBOURHOOD_MEDIAN_PRICE,
    SUPERHOST_RATE,
    HOST_AREA_REVENUE,
    PROPERTY_PERFORMANCE,
    PROPERTY_OCCUPANCY,
)


def fact_rows(
    fact: DataFrame, filters: Filters = NO_FILTERS, active: bool | None = True
) -> DataFrame:
    """Return table card rows matching `filters` and `active`; `None` skips the activity filter."""
    filtered = filters.apply(fact)
    return select_published_columns(
        filtered if active is None else filtered.filter(col("active_flag") == active)
    )


def refresh(
    warehouse: Warehouse, filters: Filters = NO_FILTERS
) -> dict[str, DataFrame]:
    """Return all ten cards by name, as of one commit. The table shows the selected or latest month."""
    sources = {FACT_TABLE: warehouse.fact()} | warehouse.tables(
        mart.name for mart in MARTS
    )
    cards = {card.name: card.show(sources[card.source], filters) for card in CARDS}
    table_source = warehouse.fact(months=None if filters.month else 1)
    return cards | {"card_fact_rows": fact_rows(table_source, filters)}


def union_cards(cards: Mapping[str, DataFrame]) -> DataFrame:
    """Union the nine summary cards into one schema: card name, three string labels and a value."""

    def to_common_schema(card: Card) -> DataFrame:
        card_df = cards[card.name]
        labels = [*card.labels, "''", "''", "''"]
        return card_df.selectExpr(
            f"'{card.name}' AS card",
            *(f"string({labels[index]}) AS label_{index + 1}" for index in range(3)),
            f"double({card_df.columns[-1]}) AS value",
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, CARDS))


def compute_totals_by_filter(fact: DataFrame) -> DataFrame:
    """Compute active listings and revenue for each individual filter value, plus grand totals."""
    filter_cols = {
        name: col(_FILTER_COLUMNS.get(name, [name])[0]).cast("string")
        for name in asdict(NO_FILTERS)
    }
    measures = ["listing_id", "active_flag", "revenue_active"]
    unpivoted = fact.select(*measures, *named(**filter_cols, all=lit(""))).unpivot(
        measures, None, "filter_name", "filter_value"
    )
    # Emit the grand total row even when the fact table is empty.
    unfiltered = fact.sparkSession.sql(
        "SELECT 'all' AS filter_name, '' AS filter_value"
    )
    return (
        unpivoted.filter(col("filter_value").isNotNull())
        .unionByName(unfiltered, allowMissingColumns=True)
        .groupBy("filter_name", "filter_value")
        .agg(
            active_listings().alias("active_listings"),
            sum_money("revenue_active").alias("estimated_revenue"),
        )
    )
