"""Monthly forecasts using damped-trend exponential smoothing (Gardner and McKenzie, 1985).

About a year of history is too short to estimate seasonality, so only level and trend are modelled.
A small grid search picks the parameters with the lowest one-step-ahead error for each series.

Individual neighbourhoods are too noisy to fit: one mistyped price can triple a month's revenue.
They are correlated, though, so the trend is estimated for the whole market and applied to each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_contains,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    greatest,
    lag,
    lit,
    ln,
    max_by,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from staylake.functions.columns import named
from staylake.functions.keys import place_key
from staylake.functions.months import file_months
from staylake.sources.scratch import materialize

# Candidate (alpha, beta) pairs: the fraction of each residual added to the level and the trend.
SMOOTHING_GRID = (
    (0.1, 0.0),
    (0.3, 0.0),
    (0.6, 0.0),
    (1.0, 0.0),
    (0.3, 0.1),
    (0.6, 0.2),
    (0.9, 0.5),
)

# Fraction of the trend that carries over from one month to the next.
DAMPING = 0.9


def build_neighbourhood_series(
    metrics_df: DataFrame, measures: Sequence[str], files: Sequence[str]
) -> DataFrame:
    """Build a monthly series of `measures` per neighbourhood, starting from its first appearance.

    Names that differ only in case or spacing are merged under the spelling with the most active
    listings. Missing months covered by `files` are zero-filled; undelivered months remain gaps.
    """
    name = col("listing_neighbourhood")
    month = col("month_year")
    delivered_months = array(*file_months(files)).cast("array<date>")
    observed = metrics_df.filter(array_contains(delivered_months, month)).withColumn(
        "place", place_key(name)
    )
    neighbourhoods = observed.groupBy("place").agg(
        max_by(name, struct("active_listings", name)).alias("listing_neighbourhood"),
        F.min(month).alias("first_month"),
    )
    date_spine = neighbourhoods.withColumn("month_year", explode(delivered_months))
    totals = observed.groupBy("place", month).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    filled = date_spine.join(totals, ["place", "month_year"], "left").fillna(
        0, list(measures)
    )
    return filled.filter("month_year >= first_month").select(name, month, *measures)


def forecast_with_market(
    monthly_df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    measures: Sequence[str],
    horizon: int = 3,
) -> DataFrame:
    """Forecast like `forecast`, for series that share one market and have a value in all its months.

    The market index compounds the median growth of the series and is forecast by exponential
    smoothing. Each series keeps its ratio to the index, taken as the median of its last three months.
    `<measure>_error` is that estimate's one-step-ahead mean absolute error, assuming a flat market.
    """
    series_window = Window.partitionBy(*keys).orderBy(month_col)
    log_growth = {
        name: ln(name) - ln(lag(name).over(series_window)) for name in measures
    }
    by_month = monthly_df.withColumns(log_growth).groupBy(month_col)
    median_growth = by_month.agg(
        *(percentile_approx(name, 0.5).alias(name) for name in measures)
    )
    # A single window partition is safe: there is at most one row per calendar month.
    market_window = Window.partitionBy("market").orderBy(month_col)
    index = median_growth.fillna(0).withColumn("market", lit("all"))
    index = index.withColumns(
        {name: exp(F.sum(name).over(market_window)) for name in measures}
    )
    index = materialize(index, "market-index")

    df = monthly_df.join(
        broadcast(index.select(month_col, struct(*measures).alias("index"))), month_col
    )
    agg_exprs = named(months_seen=count("*"))
    for name in measures:
        ratio = col(name) / col("index")[name]
        recent_ratios = [
            ratio,
            *(lag(ratio, offset).over(series_window) for offset in (1, 2)),
        ]
        median_ratio = when(recent_ratios[2].isNull(), ratio).otherwise(
            sort_array(array(*recent_ratios))[1]
        )
        df = df.withColumn(f"{name}_size", median_ratio)
        predicted = lag(col(f"{name}_size") * col("index")[name]).over(series_window)
        df = df.withColumn(f"{name}_error", F.abs(col(name) - predicted))
        agg_exprs.append(max_by(f"{name}_size", month_col).alias(name))
        agg_exprs.append(avg(f"{name}_error").alias(f"{name}_error"))

    index_forecast = forecast(index, ["market"], month_col, measures, horizon)
    forecast_array = index_forecast.agg(
        collect_list(struct(month_col, "months_ahead", *measures))
    ).scalar()
    forecast_df = (
        df.groupBy(*keys).agg(*agg_exprs).withColumn("outlook", forecast_array)
    )
    output_cols = {}
    for name in measures:
        output_cols[name] = greatest(col(name) * col("market")[name], lit(0.0))
        output_cols[f"{name}_error"] = col(f"{name}_error")
    return forecast_df.withColumn("market", explode("outlook")).select(
        *keys,
        f"market.{month_col}",
        "market.months_ahead",
        *named(**output_cols),
        "months_seen",
    )


def forecast(
    monthly_df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    measures: Sequence[str],
    horizon: int = 3,
) -> DataFrame:
    """Forecast each key's `measures` for the `horizon` months after the latest in `monthly_df`.

    `monthly_df` should be materialized. `<measure>_error` is the in-sample one-step-ahead mean
    absolute error, or null for a single-month series. Missing months are skipped, not zero-filled.
    """
    month_index = year(month_col) * 12 + F.month(month_col)

    def collect_points(measure: str) -> Column:
        point = struct(
            month_index.alias("month"), col(measure).cast("double").alias("value")
        )
        # The collected list stays small: one point per month.
        return sort_array(collect_list(when(col(measure).isNotNull(), point)))

    series = monthly_df.groupBy(*keys).agg(
        *named(months_seen=count("*"), last_seen=F.max(month_col)),
        *(collect_points(name).alias(name) for name in measures),
    )
    fitted = series.withColumns({name: _best_fit(col(name)) for name in measures})
    forecast_df = fitted.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(horizon)))
    )
    forecast_df = forecast_df.withColumn(
        month_col, add_months(monthly_df.agg(F.max(month_col)).scalar(), "months_ahead")
    )

    output_cols = {}
    for name in measures:
        state = col(name)
        output_cols[name] = greatest(_extrapolate(state, month_index), lit(0.0))
        output_cols[f"{name}_error"] = try_divide(state["error"], state["steps"])
    return forecast_df.select(
        *keys,
        month_col,
        "months_ahead",
        *named(**output_cols),
        "months_seen",
        "last_seen",
    )


def _extrapolate(state: Column, month_index: Column) -> Column:
    trend_factor = (
        DAMPING
        * (1 - F.pow(lit(DAMPING), month_index - state["month"]))
        / (1 - DAMPING)
    )
    return state["level"] + state["trend"] * trend_factor


def _best_fit(points: Column) -> Column:
    """Return the final smoothing state for the parameters with the lowest total absolute error."""
    first, zero = get(points, 0), lit(0.0)
    initial_state = struct(
        *named(
            error=zero,
            steps=zero,
            month=first["month"],
            level=first["value"],
            trend=zero,
        )
    )

    def smooth_series(params: Column) -> Column:
        def update_state(state: Column, point: Column) -> Column:
            predicted = _extrapolate(state, point["month"])
            residual = point["value"] - predicted
            damped_trend = state["trend"] * F.pow(
                lit(DAMPING), point["month"] - state["month"]
            )
            # Use a running mean for the early steps, so the first month is not overweighted.
            alpha = greatest(params[0], 1 / (state["steps"] + 2))
            return struct(
                *named(
                    error=state["error"] + F.abs(residual),
                    steps=state["steps"] + 1,
                    month=point["month"],
                    level=predicted + alpha * residual,
                    trend=damped_trend + params[1] * residual,
                )
            )

        return aggregate(F.slice(points, 2, size(points)), initial_state, update_state)

    return array_min(
        transform(lit([list(params) for params in SMOOTHING_GRID]), smooth_series)
    )
