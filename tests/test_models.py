"""Test the warehouse's less obvious rules on small inputs with hand-computed results."""

from datetime import date

from staylake.analytics import areas, dashboard, hosts
from staylake.models import census, listings
from staylake.models.dimensions import HOST, NEIGHBOURHOOD, PROPERTY, get_latest_state
from staylake.models.fact import enforce_strict_grain
from staylake.models.marts import NEIGHBOURHOOD_MART
from staylake.plans.warehouse import Warehouse
from tests.support import (
    PEOPLE_COLUMNS,
    make_area_lists,
    extracts,
    seen,
    format_rows,
    make_star,
    make_text_table,
)

MAY = "2020-05-10"
JUNE = "2020-06-10"
AUGUST = "2020-08-10"


def test_deduplication_prefers_null_then_lexicographically_greatest_scrape_id(spark):
    rows = [seen(1, MAY, scrape_id=s) for s in ("10", "9")]
    rows += [seen(2, MAY, scrape_id=s) for s in ("9", " ")]
    rows += [seen(3, MAY, "05_2020 (1).csv"), seen("NaN", MAY)]
    clean_df = listings.clean_listings(extracts(spark, *rows))
    assert format_rows(clean_df, "listing_id", "scrape_id") == ["1|9", "2|null"]


def test_undated_row_sets_latest_state_but_is_excluded_from_history(spark):
    star = make_star(
        spark, seen(1, JUNE), seen(2, "soon", "05_2020.csv", host_name="Undated")
    )
    assert format_rows(
        get_latest_state(HOST, listings.standing(star.revisions)), "host_name"
    ) == ["Undated"]
    assert format_rows(star.histories(HOST)[HOST], "host_name") == ["Ann"]


def test_newer_observations_create_versions_but_late_arriving_rows_do_not(spark):
    late_row = seen(2, "2020-05-20", "07_2020.csv", host_name="Late")
    history_df = make_star(spark, seen(1, MAY), seen(1, JUNE), late_row).histories(
        HOST
    )[HOST]
    assert format_rows(history_df, "host_name", "valid_from", "valid_to") == [
        f"Ann|{MAY}|{JUNE}",
        f"Ann|{JUNE}|null",
    ]


def test_history_includes_only_rows_ranked_first_on_arrival(spark):
    star = make_star(
        spark,
        seen(1, MAY, host_id=1, scrape_id="2"),
        seen(1, MAY, "06_2020.csv", host_id=2, scrape_id="1"),
        seen(1, MAY, "07_2020.csv", host_id=3, scrape_id="3"),
    )
    assert format_rows(star.histories(HOST)[HOST], "host_id", "valid_to") == [
        "1|null",
        "3|null",
    ]
    assert format_rows(star.fact(HOST), "host_id") == ["3"]


def test_monthly_rollup_aggregates_measures_and_may_mix_attributes_across_days(spark):
    extracts_df = extracts(
        spark,
        seen(1, "2020-05-03", price="10.01", availability_30=None, accommodates=9),
        seen(
            1, "2020-05-04", price="10.02", has_availability="f", property_type="Villa"
        ),
        seen(1, "2020-05-05", price=None, availability_30=35),
    )
    monthly_df = listings.listing_months(listings.clean_listings(extracts_df))
    columns = ["anchor_ts", *listings.MEASURES, "property_type", "accommodates"]
    assert format_rows(monthly_df, *columns) == [
        "2020-05-03|true|10.02|90.00|25|300.30|Villa|9"
    ]


def test_listing_observed_before_first_host_version_gets_unknown_host_key(spark):
    fact_df = make_star(spark, seen(1, "2020-05-09"), seen(2, MAY)).fact(HOST)
    assert format_rows(fact_df, "listing_id", "host_dim_id = '-1'", "host_id") == [
        "1|true|null",
        "2|false|7",
    ]


def test_null_join_key_does_not_match_existing_property_dimension_row(spark):
    star = make_star(spark, seen(1, MAY, room_type=None))
    assert star.histories(PROPERTY)[PROPERTY].count() == 1
    assert format_rows(star.fact(PROPERTY), "property_dim_id", "property_type") == [
        "-1|null"
    ]


def test_neighbourhood_join_matches_only_stored_spelling(spark):
    star = make_star(spark, seen(1, MAY), seen(2, MAY, listing_neighbourhood="NORTHBY"))
    fact_df = star.fact(NEIGHBOURHOOD)
    assert format_rows(
        fact_df, "listing_id", "listing_neighbourhood", "listing_lga_code"
    ) == ["1|null|10", "2|NORTHBY|10"]


def test_suburb_in_two_areas_fans_out_fact_rows_unless_grain_is_strict(spark):
    row = seen(1, MAY, listing_neighbourhood="border", host_neighbourhood="Border")
    fact_df = make_star(spark, row).fact()
    code_columns = ["listing_lga_code", "host_lga_code"]
    assert format_rows(fact_df, *code_columns) == ["10|10", "10|20", "20|10", "20|20"]
    assert format_rows(enforce_strict_grain(fact_df), *code_columns) == ["10|10"]


def test_marts_interpolate_medians_and_compare_with_previous_available_month(spark):
    rows = [
        seen(1, MAY, price="1.10"),
        seen(2, MAY, price="2.25"),
        seen(3, MAY, price=None),
    ]
    rows += [seen(1, JUNE, has_availability="f")]
    rows += [
        seen(1, AUGUST),
        seen(2, AUGUST, has_availability="f"),
        seen(3, AUGUST, has_availability="f"),
    ]
    mart_df = make_star(spark, *rows).mart(NEIGHBOURHOOD_MART, ordered=True)
    assert [row.month_year.month for row in mart_df.collect()] == [5, 6, 8]
    columns = [
        "month(month_year)",
        "median_price",
        "pct_change_active",
        "pct_change_inactive",
    ]
    assert format_rows(
        mart_df, *columns, "avg_estimated_revenue_per_active_listing"
    ) == [
        "5|1.68|null|null|11.17",
        "6|null|-100.00|null|0.00",
        "8|100.00|null|100.00|1000.00",
    ]


def test_host_switching_listings_is_multi_listing_per_account_but_not_per_version(
    spark,
):
    fact_df = make_star(
        spark, seen(1, MAY), seen(2, JUNE, listing_neighbourhood="Southby")
    ).fact(HOST)
    assert (
        format_rows(hosts.compute_host_concentration(fact_df, per_version=True)) == []
    )
    assert format_rows(
        hosts.compute_host_concentration(fact_df, per_version=False)
    ) == [f"{hosts.DISTRIBUTED}|1|100.00"]


def test_areas_appear_twice_when_top_and_bottom_rankings_overlap(spark):
    low_price_row = seen(2, MAY, listing_neighbourhood="Southby", price="1")
    fact_df = make_star(spark, seen(1, MAY), low_price_row).fact()
    population_df = census.build_population_table(
        spark.createDataFrame(make_text_table(PEOPLE_COLUMNS, []))
    )
    medians_df = census.build_medians_table(
        spark.createDataFrame(
            make_text_table(census.MEDIAN_COLUMN_MAP, [("LGA010", " 41 ")])
        )
    )
    ranking_df = areas.rank_areas(fact_df, more_than=0)

    def get_top_and_bottom(count: int) -> list[str]:
        comparison_df = areas.compare_top_and_bottom_areas(
            ranking_df, population_df, medians_df, count
        )
        return format_rows(comparison_df, "category", "lga_code", "median_age")

    assert get_top_and_bottom(1) == ["Bottom 1|20|null", "Top 1|10|41.0"]
    assert get_top_and_bottom(3) == ["Top 3|10|41.0"] * 2 + ["Top 3|20|null"] * 2


def test_dashboard_filters_apply_only_to_cards_with_matching_source_columns(spark):
    warehouse = Warehouse(spark)
    warehouse.publish_areas(*make_area_lists(spark))
    rows = [
        seen(1, MAY),
        seen(2, MAY, room_type="Room", price="50"),
        seen(3, JUNE, price="7"),
    ]
    warehouse.advance(extracts(spark, *rows))
    card_names = [
        "card_estimated_revenue",
        "card_neighbourhood_median_price",
        "card_property_occupancy",
    ]

    def get_card_values(filters: dashboard.Filters) -> list[list[str]]:
        cards = dashboard.refresh(warehouse, filters)
        assert len(cards) == 10
        values = [
            format_rows(cards[name], cards[name].columns[-1]) for name in card_names
        ]
        return [*values, format_rows(cards["card_fact_rows"], "listing_id")]

    assert get_card_values(dashboard.NO_FILTERS) == [
        ["1570.00"],
        ["7.0"],
        ["10", "20"],
        ["3"],
    ]
    rooms_in_may = dashboard.Filters(month=date(2020, 5, 1), room_type="Room")
    assert get_card_values(rooms_in_may) == [["500.00"], ["75.0"], ["10"], ["2"]]
    assert get_card_values(dashboard.Filters(host_neighbourhood_lga="Southby")) == [
        ["null"],
        ["7.0"],
        ["10", "20"],
        [],
    ]
