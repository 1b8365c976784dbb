"""Test approximate aggregations against exact results and evaluate models on held-out data."""

import math
import random
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from staylake.analytics import sketches
from staylake.learning import exits, forecasts, prices
from staylake.learning.segments import Z_SCORE_COLUMNS
from staylake.models.listings import clean_listings, list_monthly_files
from staylake.models.marts import NEIGHBOURHOOD_MART
from staylake.plans.star import Star
from staylake.queries import estimates, layers
from staylake.queries.sql import build_statement
from staylake.sources.raw import EXTRACT_COLUMNS
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    extracts,
    run_sql,
    seen,
    format_rows,
    make_text_table,
    to_tuples,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_exact_monthly_measures(data_dir):
    return run_sql(build_statement("listing_month_measures"), data_dir).to_pandas()


def write_raw_test_tables(data_dir, rows: list[dict]) -> str:
    data_dir.mkdir()
    pq.write_table(
        make_text_table(EXTRACT_COLUMNS, rows), data_dir / "listing_extracts.parquet"
    )
    return str(data_dir)


def test_approx_distinct_counts_are_accurate_across_rollups_and_ranges(
    spark, tables, tmp_path
):
    monthly_pdf = (
        compute_exact_monthly_measures(tables)
        .dropna(subset="listing_neighbourhood")
        .query("active_flag")
    )
    monthly_pdf["place"] = monthly_pdf.listing_neighbourhood.str.upper()
    groups = {
        (None, None): monthly_pdf,
        **dict(list(monthly_pdf.groupby(["place", "fact_month"]))),
    }
    groups |= {(place, None): rows for place, rows in monthly_pdf.groupby("place")}
    groups |= {(None, month): rows for month, rows in monthly_pdf.groupby("fact_month")}

    estimated = to_tuples(
        estimates.approx_distinct_supply(spark, str(tables), str(tmp_path))
    )
    assert len(estimated) == len(groups)
    for place, month, count, *distinct_counts in estimated:
        rows = groups[place, month]
        assert count == len(rows)
        assert distinct_counts == pytest.approx(
            [rows.listing_id.nunique(), rows.host_id.nunique()], 0.05, 2
        )

    month_range = date(2020, 6, 1), date(2020, 8, 1)
    summaries_df = TableStore(spark, str(tmp_path)).read(estimates.SUPPLY_SUMMARIES)
    total_df = sketches.estimate_supply(summaries_df, *month_range).where(
        "neighbourhood IS NULL AND fact_month IS NULL"
    )
    exact_count = monthly_pdf[
        monthly_pdf.fact_month.between(*month_range)
    ].listing_id.nunique()
    assert total_df.first().active_listings == pytest.approx(exact_count, 0.05)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, tables):
    monthly_pdf = (
        compute_exact_monthly_measures(tables)
        .dropna(subset="avg_price")
        .query("active_flag")
    )
    groups = dict(
        list(
            monthly_pdf.fillna({"room_type": "?"})
            .groupby(["room_type", "fact_month"])
            .avg_price
        )
    )
    estimated = to_tuples(
        estimates.approx_price_quantiles(spark, str(tables)).fillna("?")
    )
    assert len(estimated) == len(groups)
    for room_type, month, count, *quantiles in estimated:
        values = groups[room_type, month]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, price in zip(sketches.QUANTILES.values(), quantiles):
            assert price in set(values)
            assert (
                (values < price).mean() - 0.01
                <= probability
                <= (values <= price).mean() + 0.01
            )


def test_finds_all_heavy_hitter_hosts(spark, tables):
    host_ids = run_sql(
        f"SELECT host_id FROM ({build_statement('read_cells')}) WHERE is_monthly",
        tables,
    )
    counts = host_ids.drop_null().to_pandas().host_id.value_counts()
    expected = {
        (host_id, row_count, counts.sum())
        for host_id, row_count in counts[counts * 200 >= counts.sum()].items()
    }
    assert set(to_tuples(estimates.approx_heavy_hosts(spark, str(tables)))) == expected


def test_finds_heavy_hitter_at_exact_threshold(spark):
    host_ids = [" 5" if i % 200 == 0 else i + 1000 for i in range(4000)]
    extracts_df = extracts(
        spark,
        *(
            seen(1, "2020-05-10", host_id=host_id)
            for host_id in [*host_ids, "NaN", None]
        ),
    )
    assert format_rows(sketches.find_heavy_hitter_hosts(extracts_df)) == ["5|20|4000"]


def test_price_model_beats_median_baseline_on_held_out_listings(
    spark, sample, tmp_path
):
    scored_pdf = estimates.price_model(spark, str(sample), str(tmp_path)).toPandas()
    monthly_pdf = compute_exact_monthly_measures(sample).astype({"avg_price": float})
    latest_pdf = monthly_pdf[
        (monthly_pdf.fact_month == monthly_pdf.fact_month.max())
        & (monthly_pdf.avg_price > 0)
    ]
    assert sorted(scored_pdf.listing_id) == sorted(
        latest_pdf.listing_id[latest_pdf.listing_id % 5 == 0]
    )

    log_actual = np.log(scored_pdf.actual_price.astype(float))
    model_mae = (log_actual - np.log(scored_pdf.predicted_price)).abs().mean()
    baseline_mae = (
        (
            log_actual
            - np.log(latest_pdf.avg_price[latest_pdf.listing_id % 5 != 0].median())
        )
        .abs()
        .mean()
    )
    assert model_mae <= 0.65 * baseline_mae

    store = TableStore(spark, str(tmp_path))
    assert to_tuples(store.read("price_model_report")) == [
        pytest.approx((len(scored_pdf), model_mae, baseline_mae), 0.01)
    ]
    model = estimates.load_model(store, "price_model")
    rescored_df = prices.predict_prices(
        model, layers.listing_month_measures(spark, str(sample))
    )
    assert set(scored_pdf.predicted_price) <= set(
        rescored_df.toPandas().predicted_price
    )


def test_held_out_prices_do_not_leak_into_price_model(spark, tmp_path):
    def fit_and_predict(held_out_price: int) -> dict:
        rows = [
            seen(
                n,
                day,
                accommodates=1 + n % 2,
                price=100 + n % 2 * 100 if n % 5 else held_out_price,
            )
            for n in range(1, 200)
            for day in ("2020-05-10", "2020-06-10")
        ]
        edge_case_features = {
            "listing_neighbourhood": "Unseen",
            "accommodates": -3,
            "room_type": None,
        }
        rows.append(seen(500, "2020-06-10", price=held_out_price, **edge_case_features))
        scored_df = estimates.price_model(
            spark, write_raw_test_tables(tmp_path / str(held_out_price), rows)
        )
        return dict(to_tuples(scored_df.select("listing_id", "predicted_price")))

    predicted = fit_and_predict(1)
    assert predicted == pytest.approx(fit_and_predict(90_000))
    assert [predicted[10], predicted[5]] == pytest.approx([100, 200], 0.05)
    assert 50 < predicted[500] < 400


def test_exit_model_meets_auc_and_calibration_targets_on_held_out_month(
    spark, sample, tmp_path
):
    scored_pdf = estimates.listing_exit_model(
        spark, str(sample), str(tmp_path)
    ).toPandas()
    *_, test_ids, latest_ids = (
        compute_exact_monthly_measures(sample)
        .groupby("fact_month")
        .listing_id.apply(set)
    )
    assert sorted(scored_pdf.listing_id) == sorted(test_ids)
    assert set(scored_pdf.listing_id[scored_pdf.exited]) == test_ids - latest_ids

    scores = scored_pdf.exit_probability.to_numpy()
    auc = (
        np.sign(
            np.subtract.outer(scores[scored_pdf.exited], scores[~scored_pdf.exited])
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.65
    assert scores.mean() == pytest.approx(scored_pdf.exited.mean(), abs=0.03)
    report_df = TableStore(spark, str(tmp_path)).read("listing_exit_model_report")
    assert report_df.first().auc == pytest.approx(auc, abs=0.001)


def test_latest_month_does_not_leak_into_exit_scores(spark, tmp_path):
    earlier_rows = [
        seen(n, f"2020-0{month}-10", has_availability="f" if n % 6 == month else "t")
        for month in (1, 2, 3)
        for n in range(60)
        if not 0 < n % 6 < month
    ]

    def fit_and_predict(scenario: str, latest_rows: list[dict]) -> dict:
        scored_df = estimates.listing_exit_model(
            spark,
            write_raw_test_tables(tmp_path / scenario, earlier_rows + latest_rows),
        )
        return dict(to_tuples(scored_df.select("listing_id", "exit_probability")))

    high_churn_scores = fit_and_predict("leave", [seen(0, "2020-04-10")])
    no_churn_rows = [
        seen(n, "2020-04-10", has_availability="f", number_of_reviews=n)
        for n in range(60)
    ]
    assert high_churn_scores == pytest.approx(fit_and_predict("stay", no_churn_rows))
    assert high_churn_scores[3] > 0.5 > high_churn_scores[4]


def test_missing_delivery_does_not_produce_exit_labels(spark):
    extracts_df = extracts(
        spark, *(seen(1, f"2020-0{month}-10") for month in (1, 2, 4, 5, 6))
    )
    train_df, test_df = exits.split_train_test_by_time(
        exits.exit_examples(clean_listings(extracts_df))
    )
    assert [format_rows(df, "month(fact_month)") for df in (train_df, test_df)] == [
        ["1", "4"],
        ["5"],
    ]


def test_segments_are_compact_and_assign_listings_to_nearest_centroid(
    spark, sample, tmp_path
):
    segments_pdf = estimates.listing_market_segments(
        spark, str(sample), str(tmp_path)
    ).toPandas()
    segments_pdf = segments_pdf.sort_values("listing_id")
    monthly_pdf = (
        compute_exact_monthly_measures(sample)
        .astype({"avg_price": float})
        .sort_values("listing_id")
    )
    latest_pdf = monthly_pdf[
        monthly_pdf.fact_month == monthly_pdf.fact_month.max()
    ].dropna(subset="accommodates")
    latest_pdf = latest_pdf.query("active_flag and avg_price > 0")
    features = np.column_stack(
        [
            np.log(latest_pdf.avg_price),
            latest_pdf.accommodates,
            latest_pdf.total_stays_active,
        ]
    )
    z_scores = segments_pdf[list(Z_SCORE_COLUMNS)].to_numpy()
    assert z_scores == pytest.approx((features - features.mean(0)) / features.std(0))

    centroids = segments_pdf.groupby("segment")[list(Z_SCORE_COLUMNS)].mean().to_numpy()
    sq_distances = ((z_scores[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(z_scores)), segments_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.35 * (z_scores**2).sum()
    report_df = TableStore(spark, str(tmp_path)).read("market_segments_report")
    assert dict(to_tuples(report_df.select("segment", "listings"))) == dict(
        segments_pdf.segment.value_counts()
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_listings_form_one_segment_at_the_origin(spark, tmp_path, count):
    rows = [seen(n, "2020-05-10", price="0.07") for n in range(count)]
    data_dir = write_raw_test_tables(
        tmp_path / "raw", [*rows, seen(9, "2020-05-10", price="0")]
    )
    segments_df = estimates.listing_market_segments(spark, data_dir)
    assert format_rows(segments_df.drop("listing_id")) == ["0.0|0.0|0.0|0"] * count


def test_models_return_valid_predictions_for_edge_case_rows(spark, odd):
    predicted = [
        row.predicted_price for row in estimates.price_model(spark, str(odd)).collect()
    ]
    assert predicted and all(0 < price < math.inf for price in predicted)
    forecast_rows = estimates.neighbourhood_revenue_forecast(spark, str(odd)).collect()
    assert {row.month_year for row in forecast_rows} == {
        date(2021, month, 1) for month in (7, 8, 9)
    }
    assert all(
        0 <= row.revenue < math.inf and 0 <= row.active_listings < 100
        for row in forecast_rows
    )


def test_forecasts_follow_trends_skip_gaps_and_stay_non_negative(spark):
    series = {
        "flat": {month: 40 for month in (1, 2, 5, 9)},
        "rising": {month: 10 * month for month in range(1, 13)},
        "falling": {month: 120 - 10 * month for month in range(1, 13)},
        "single": {3: 7, 4: None},
    }
    rows = [
        (key, date(2020, m, 1), v)
        for key, points in series.items()
        for m, v in points.items()
    ]
    monthly_df = spark.createDataFrame(rows, "key string, month date, level int")
    forecast_by_key = {
        row.key: row
        for row in forecasts.forecast(
            monthly_df, ["key"], "month", ["level"], 1
        ).collect()
    }
    assert {row.month for row in forecast_by_key.values()} == {date(2021, 1, 1)}
    assert [forecast_by_key[key].level for key in series] == pytest.approx(
        [40, 130, 0, 7], abs=3
    )
    assert (
        forecast_by_key["flat"].level_error,
        forecast_by_key["single"].level_error,
    ) == (0, None)


def test_series_merge_spelling_variants_and_zero_fill_delivered_months(spark):
    rows = [
        ("Sea Side", 5, 9),
        ("SEA  SIDE", 5, 1),
        ("Sea Side", 8, 7),
        ("Gone", 5, 1),
        ("New", 8, 2),
    ]
    metrics_df = spark.createDataFrame(
        [
            (name, date(2020, month, 1), active)
            for name, month, active in [*rows, ("New", 9, 1)]
        ],
        "listing_neighbourhood string, month_year date, active_listings long",
    )
    files = ["05_2020.csv", "06_2020.csv", "08_2020.csv"]
    measures = ["active_listings"]
    series_df = forecasts.build_neighbourhood_series(metrics_df, measures, files)
    assert format_rows(
        series_df, "listing_neighbourhood", "month(month_year)", *measures
    ) == [
        *("Gone|5|1", "Gone|6|0", "Gone|8|0", "New|8|2"),
        *("Sea Side|5|10", "Sea Side|6|0", "Sea Side|8|7"),
    ]
    forecast_df = forecasts.forecast_with_market(
        series_df, series_df.columns[:1], "month_year", measures, 1
    )
    assert format_rows(
        forecast_df.where("listing_neighbourhood = 'Gone'"), *measures
    ) == ["0.0"]


def test_backtest_on_sample_mart_beats_naive_forecast(spark, sample):
    star = Star.from_raw(spark, str(sample))
    mart = NEIGHBOURHOOD_MART
    metrics_df = mart.monthly_figures(star.fact(*mart.dimensions))
    measures = ["active_listings", "revenue"]
    series_df = forecasts.build_neighbourhood_series(
        metrics_df, measures, list_monthly_files(star.extracts)
    )
    series_df = materialize(series_df, "series")
    actuals = {row[:2]: np.array(row[2:], float) for row in series_df.collect()}
    model_error = naive_error = np.zeros(2)
    for cutoff in sorted({month for _, month in actuals})[5:-1]:
        train_df = series_df.where(col("month_year") <= cutoff)
        forecast_df = forecasts.forecast_with_market(
            train_df, mart.segment, "month_year", measures, 1
        )
        for row in forecast_df.collect():
            model_error = model_error + abs(
                actuals[row[:2]] - [row[name] for name in measures]
            )
            naive_error = naive_error + abs(actuals[row[:2]] - actuals[row[0], cutoff])
    assert (model_error < naive_error).all(), (model_error, naive_error)


def test_forecasts_beat_naive_forecast_on_held_out_months(spark):
    rng = random.Random(10)
    actuals = {
        (key, date(2020, month, 1)): 500.0 + key % 5 * 3 * month + rng.gauss(0, 12)
        for key in range(200)
        for month in range(1, 13)
    }
    train_rows = [
        (key, month, value)
        for (key, month), value in actuals.items()
        if month.month <= 10
    ]
    train_df = spark.createDataFrame(train_rows, "key int, month date, level double")
    forecast_rows = forecasts.forecast(
        train_df, ["key"], "month", ["level"], 2
    ).collect()
    model_error = sum(
        abs(row.level - actuals[row.key, row.month]) for row in forecast_rows
    )
    naive_error = sum(
        abs(actuals[row.key, date(2020, 10, 1)] - actuals[row.key, row.month])
        for row in forecast_rows
    )
    assert model_error < naive_error
