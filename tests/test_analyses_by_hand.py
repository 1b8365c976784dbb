"""Tests of analysis and audit queries on small synthetic inputs with hand-computed results.

The default row has 10 stays at 100 per night, is in Northby (code 10) and belongs to host 7.
"""

import random

import pyarrow.parquet as pq
import pytest

from staylake.models.census import MEDIAN_COLUMN_MAP
from staylake.queries import audits, cards, host_history, market
from staylake.sources.raw import AREA_COLUMNS, EXTRACT_COLUMNS, SUBURB_COLUMNS
from tests.support import (
    AREAS,
    PEOPLE_COLUMNS,
    SUBURBS,
    seen,
    format_rows,
    make_text_table,
)

LAST_YEAR, MAY, JUNE, JULY, AUGUST = "2019-06-10", *(
    f"2020-0{month}-10" for month in range(5, 9)
)

PEOPLE = [
    {"lga_code_2016": "LGA10", "tot_p_p": "4000"},
    {"lga_code_2016": "LGA20", "tot_p_p": "0"},
]
MEDIANS = [
    {
        "lga_code_2016": "LGA010",
        "median_mortgage_repay_monthly": " 100 ",
        "median_age_persons": "35",
        "median_tot_hhd_inc_weekly": "1500",
        "median_rent_weekly": "400",
    },
    {
        "lga_code_2016": "LGA20",
        "median_mortgage_repay_monthly": "..",
        "median_age_persons": "..",
    },
    {"lga_code_2016": "LGA99"},
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, *rows: dict) -> list[str]:
        for name, columns, table_rows in (
            ("listing_extracts", EXTRACT_COLUMNS, rows),
            ("lga_codes", AREA_COLUMNS, AREAS),
            ("lga_suburbs", SUBURB_COLUMNS, [*SUBURBS, ("Lostby", "Far End")]),
            ("census_people", PEOPLE_COLUMNS, PEOPLE),
            ("census_medians", MEDIAN_COLUMN_MAP, MEDIANS),
        ):
            pq.write_table(
                make_text_table(columns, table_rows), tmp_path / f"{name}.parquet"
            )
        return format_rows(query(spark, str(tmp_path)))

    return run_query


MORTGAGE_ROWS = [
    # Northby's annual repayment is 1200: host 1 earns exactly that, host 2 ten cents less.
    seen(1, JUNE, host_id=1, price="120"),
    seen(2, JUNE, host_id=2, price="119.99"),
    # Host 3 needs two months of revenue to cover it, and host 4 has two listings.
    seen(3, MAY, host_id=3, price="60"),
    seen(3, JUNE, host_id=3, price="60"),
    seen(4, JUNE, host_id=4),
    seen(5, JUNE, host_id=4),
    # An inactive listing or one outside the 12-month window does not make host 1 multi-listing.
    seen(6, JUNE, host_id=1, has_availability="f"),
    seen(7, LAST_YEAR, host_id=1),
    # Southby's repayment cannot be parsed, so it never counts as covered.
    seen(8, JUNE, host_id=5, price="9000", listing_neighbourhood="Southby"),
]


def test_mortgage_cover_counts_each_host_version(ask):
    assert ask(market.mortgage_cover, *MORTGAGE_ROWS) == [
        "Northby|4|1|25.00",
        "Southby|1|0|0.00",
    ]


def test_mortgage_cover_by_host_sums_revenue_across_months(ask):
    result = ask(market.mortgage_cover_by_host, *MORTGAGE_ROWS)
    assert result == ["Northby|3|2|66.67", "Southby|1|0|0.00"]


def test_best_configurations_break_ties_by_name_and_rank_inactive_neighbourhoods_last(
    ask,
):
    prices = {"A": 500, "B": 400, "C": 300, "D": 200, "F": 100, "E": 100}
    rows = [
        seen(n, JUNE, listing_neighbourhood=p, price=prices[p])
        for n, p in enumerate(prices)
    ]
    higher_occupancy_villa = {"property_type": "Villa", "availability_30": 19}
    rows += [
        seen(10, JUNE, listing_neighbourhood="A", price=500, **higher_occupancy_villa),
        seen(11, JUNE, listing_neighbourhood="B", price=400, property_type="Barn"),
        seen(
            12,
            JUNE,
            listing_neighbourhood="C",
            price=300,
            accommodates=None,
            availability_30=0,
        ),
        seen(13, JUNE, listing_neighbourhood="D", price=200, accommodates=10),
        seen(14, JUNE, listing_neighbourhood="0", price=900, has_availability="f"),
    ]
    assert ask(market.best_config_top_neighbourhoods, *rows) == [
        "A|Villa|Whole home|2|11",
        "B|Barn|Whole home|2|10",
        *(f"{neighbourhood}|Flat|Whole home|2|10" for neighbourhood in "CDE"),
    ]


def test_supply_uses_latest_month_and_counts_shared_suburb_in_both_areas(ask):
    rows = seen(1, JUNE), seen(
        2, JUNE, listing_neighbourhood="Border", host_neighbourhood="Border"
    )
    result = ask(
        market.supply_versus_census,
        *rows,
        seen(3, MAY),
        seen(4, JUNE, has_availability="f"),
    )
    assert result == [
        "10|Northby|2|4000.0|0.5|35.0|1500.0|400.0",
        "20|Southby|1|0.0|null|null|null|null",
    ]


def test_market_share_is_relative_to_all_hosts_and_null_without_revenue(ask):
    rows = [seen(host_id, JUNE, host_id=host_id) for host_id in range(1, 7)]
    rows += [
        seen(7, MAY, host_id=6),
        seen(8, JUNE, host_id=None),
        seen(9, LAST_YEAR, host_id=5),
    ]
    rows.append(
        seen(10, JUNE, host_id=1, listing_neighbourhood="Southby", has_availability="f")
    )
    assert ask(market.host_market_share, *rows) == [
        "10|1|6|2|2000.00|28.57",
        *(f"10|{host_id + 1}|{host_id}|1|1000.00|14.29" for host_id in range(1, 5)),
        "20|1|1|1|0.00|null",
    ]


def test_flows_include_unknown_host_lga_and_count_shared_suburb_once(ask):
    assert ask(
        market.host_to_listing_lga_flows,
        seen(1, MAY, host_neighbourhood="Border"),
        seen(1, JUNE, host_neighbourhood="Border"),
        seen(2, JUNE, host_neighbourhood="Abroad"),
        seen(3, JUNE, host_neighbourhood="Southby", has_availability="f"),
        seen(4, JUNE, listing_neighbourhood="Sea Side", price=None),
        seen(5, JUNE, listing_neighbourhood="Nowhere"),
    ) == ["10|-1|1|1000.00|33.33", "10|10|1|2000.00|66.67", "20|10|1|0.00|null"]


def test_transitions_ignore_spelling_variants_and_null_neighbourhoods(ask):
    def make_row(
        host_id: int, day: str, is_superhost: str, neighbourhood: str | None
    ) -> dict:
        return seen(
            host_id,
            day,
            host_id=host_id,
            host_is_superhost=is_superhost,
            host_neighbourhood=neighbourhood,
        )

    assert ask(
        host_history.superhost_transitions,
        *(make_row(1, MAY, "f", "Sea Side"), make_row(1, JUNE, "t", "SEA  SIDE")),
        make_row(1, JULY, "t", "Hilltop"),
        *(
            make_row(2, MAY, "t", "Hilltop"),
            make_row(2, JULY, "f", None),
            make_row(3, JULY, "t", None),
        ),
    ) == ["2020-05-01|2|2|0|0|0|0", "2020-06-01|1|0|1|0|0|0", "2020-07-01|3|1|0|1|1|1"]


def test_lifecycle_reports_returning_listings_and_no_churn_after_empty_month(ask):
    listings_by_day = {MAY: [1, 2], JUNE: [1, 3], AUGUST: [1, 2, 4]}
    rows = [
        seen(listing, day)
        for day, listings in listings_by_day.items()
        for listing in listings
    ]
    result = ask(market.listing_lifecycle, *rows, seen(5, None, "08_2020.csv"))
    assert result == [
        "2020-05-01|2|2|0|0|0",
        "2020-06-01|2|1|1|0|1",
        "2020-08-01|3|1|0|2|0",
    ]


def test_price_changes_skip_null_prices_and_round_away_from_zero(ask):
    prices = {1: ["200", None, "199.99", "199.99"], 2: ["0", "50"]}
    days = MAY, JUNE, JULY, AUGUST
    rows = [
        seen(n, day, price=price) for n in prices for day, price in zip(days, prices[n])
    ]
    assert ask(market.listing_price_changes, *rows) == [
        "1|2020-07-01|2020-05-01|200.00|199.99|-0.01",
        "2|2020-06-01|2020-05-01|0.00|50.00|null",
    ]


RESTATED_ROWS = [
    *(seen(listing, MAY) for listing in (1, 2, 3)),
    seen(1, MAY, "06_2020.csv"),
    seen(2, MAY, "06_2020.csv", scrape_id="2", price="150"),
    seen(3, MAY, "06_2020.csv", scrape_id="0", price="1"),
    seen(4, MAY, "06_2020.csv"),
    seen(5, "2020-04-10", "06_2020.csv"),
]


def test_only_superseding_corrections_and_late_rows_restate_a_month(ask):
    result = ask(audits.late_row_restatement, *RESTATED_ROWS)
    assert result == [
        "2020-04-01|0|1|0|0.00|1000.00",
        "2020-05-01|3|4|1|3000.00|4500.00",
    ]


def test_corrections_list_changed_columns(ask):
    second_correction = seen(
        2, MAY, "07_2020.csv", scrape_id="2", price="150", host_name=None
    )
    assert ask(audits.observation_corrections, *RESTATED_ROWS, second_correction) == [
        "2|2020-05-10|2020-05-01|2020-06-01|scrape_id,price",
        "2|2020-05-10|2020-06-01|2020-07-01|host_name",
    ]


def test_coverage_gaps_count_an_observation_once(ask):
    assert ask(
        audits.reference_coverage_check,
        seen(1, MAY, listing_neighbourhood="Far End", host_neighbourhood="Far End"),
        seen(2, MAY, listing_neighbourhood="border", host_neighbourhood="Far End"),
        seen(3, MAY, host_neighbourhood=None),
    ) == [
        "ambiguous_place|border|1",
        "area_without_census|30|null",
        "area_without_suburb|30|null",
        "census_without_area|LGA99|null",
        "unknown_area_name|Lostby|null",
        "unmapped_place|Far End|2",
    ]


def test_distinguishes_duplicates_from_conflicts_after_casting(ask):
    assert ask(
        audits.duplicate_observation_audit,
        *(seen(1, MAY), seen(1, MAY), seen(1, "10/5/2020", "06_2020.csv", price="100")),
        *(seen(2, MAY, scrape_id="9"), seen(2, MAY, scrape_id="10", host_id=8)),
        seen(3, None, "05_2020.csv"),
        seen(3, "never", "05_2020.csv", scrape_id="", host_id=None),
        *(
            seen(4, MAY),
            seen(4, MAY, "05_2020 (1).csv"),
            seen(None, MAY),
            seen(None, MAY),
        ),
    ) == ["1|2020-05-10|3|1|2|1|1", "2|2020-05-10|2|2|1|2|9", "3|null|2|2|1|1|null"]


def test_filter_totals_fan_out_revenue_but_count_distinct_listings(ask):
    assert ask(
        cards.dashboard_filter_totals,
        seen(1, MAY, host_neighbourhood="Border"),
        seen(2, MAY, host_neighbourhood=None, accommodates=None),
        seen(3, JUNE, has_availability="f"),
    ) == [
        "accommodates|2|1|2000.00",
        "all||2|3000.00",
        "host_neighbourhood_lga|Northby|1|1000.00",
        "host_neighbourhood_lga|Southby|1|1000.00",
        "listing_neighbourhood|Northby|2|3000.00",
        "month|2020-05-01|2|3000.00",
        "month|2020-06-01|0|0.00",
        "property_type|Flat|1|2000.00",
        "room_type|Whole home|1|2000.00",
    ]


def test_classifies_unresolved_dimension_keys_by_reason(ask):
    assert ask(
        audits.fact_unresolved_reasons,
        seen(1, MAY, host_id=None),
        seen(2, JUNE),
        seen(3, JUNE, listing_neighbourhood="northby"),
        seen(4, JUNE, listing_neighbourhood="NORTHBY"),
        seen(5, "2020-06-01"),
    ) == [
        "2020-05-01|host_dim_id|missing_value|1|1000.00",
        "2020-06-01|host_dim_id|too_early|1|1000.00",
        "2020-06-01|neighbourhood_dim_id|displaced|1|1000.00",
        "2020-06-01|neighbourhood_dim_id|never_recorded|1|1000.00",
    ]


def test_long_transfer_chain_forms_one_connected_component(ask):
    hosts = random.Random(12).sample(range(100, 1000), 300)
    rows = [seen(n, MAY, host_id=host) for n, host in enumerate(hosts[:-1])]
    rows += [seen(n, JUNE, host_id=host) for n, host in enumerate(hosts[1:])]
    result = ask(market.host_transfer_groups, *rows, seen(1000, MAY, host_id=5))
    assert result == sorted(
        ["5|5|1|1", *(f"{host}|{min(hosts)}|300|299" for host in hosts)]
    )
