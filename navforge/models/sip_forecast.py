"""Forecast each fund's monthly SIP inflows."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from navforge.functions.classes import SIP
from navforge.functions.money import exact_sum
from navforge.operators.investors import get_latest_month
from navforge.runtime import materialize

HORIZON = 3
BASELINE_MONTHS = 12

# Hyperparameters: the exponential smoothing decay factor, the weight of the three-month median (which is robust
# to a single outlier) in the level, and the monthly growth rate.
PARAM_GRID = {
    "fading": (0.0, 0.3, 0.5, 0.7),
    "median_share": (0.0, 0.5, 1.0),
    "growth": (0.0, 0.01, -0.01, 0.02, 0.04),
}

# Beyond this lag, a month's weight is below double precision even with the slowest decay.
_DECAY_CUTOFF_MONTHS = 120


def forecast_inflows(transactions: DataFrame) -> DataFrame:
    """Return out-of-sample forecasts for the latest ``HORIZON`` months, with the actual inflow and a baseline.

    The baseline is the mean of the preceding twelve months. The forecast is a recent level times a growth factor.
    Its hyperparameters minimise the total absolute error across all funds in a rolling-origin backtest.
    """
    histories = _build_inflow_histories(transactions)
    best_params = _grid_search(histories)
    baseline_total = expr(
        f"aggregate(slice(known, 1, {BASELINE_MONTHS}), 0D, (total, each) -> total + each)"
    )
    return (
        _build_forecasts(
            histories.withColumn("origin", lit(HORIZON)),
            {name: (value,) for name, value in best_params.items()},
        )
        .withColumn("baseline_inr", baseline_total / BASELINE_MONTHS)
        .filter("baseline_inr > 0")
        .select(
            "amfi_code",
            add_months("latest_month", col("step") - HORIZON).alias("month_date"),
            "actual_inr",
            "baseline_inr",
            "forecast_inr",
        )
    )


def forecast_errors(forecasts: DataFrame) -> Row:
    """Return the total absolute errors of the forecast and the baseline."""
    return forecasts.selectExpr(
        "sum(abs(forecast_inr - actual_inr)) AS forecast_error",
        "sum(abs(baseline_inr - actual_inr)) AS baseline_error",
    ).first()


def _build_inflow_histories(transactions: DataFrame) -> DataFrame:
    """Return each fund's full history, where ``inflows[n]`` is its inflow n months before ``latest_month``."""
    monthly_inflows = materialize(
        transactions.withColumn(
            "inflow", when(col("transaction_type") == SIP, col("amount_inr"))
        )
        .groupBy(
            "amfi_code", trunc("transaction_date", "month").alias("transaction_date")
        )
        .agg(exact_sum("inflow").alias("inflow"))
    )
    lags = sequence(
        lit(0), expr("int(months_between(latest_month, array_min(map_keys(by_month))))")
    )

    def get_inflow(lag: Column) -> Column:
        return coalesce(
            try_element_at("by_month", add_months("latest_month", -lag)), lit(0.0)
        )

    return materialize(
        monthly_inflows.groupBy("amfi_code")
        .agg(
            map_from_entries(collect_list(struct("transaction_date", "inflow"))).alias(
                "by_month"
            )
        )
        .withColumn(
            "latest_month",
            lit(get_latest_month(monthly_inflows).first()[0]).cast("date"),
        )
        .select(
            "amfi_code", "latest_month", transform(lags, get_inflow).alias("inflows")
        )
    )


def _build_forecasts(
    origins: DataFrame, param_grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return one forecast per input row, parameter combination and ``step``. ``origin`` indexes the last observed month."""

    def explode_param(name: str) -> Column:
        return explode(lit(list(param_grid[name])))

    observed = F.slice("inflows", col("origin") + 1, _DECAY_CUTOFF_MONTHS)
    actuals = array(
        *(get("inflows", col("origin") - step) for step in range(1, HORIZON + 1))
    )
    smoothed = expr(
        "aggregate(reverse(known), 0D, (older, newer) -> fading * older + (1 - fading) * newer)"
    )
    last_three = array(*(coalesce(get("known", lag), lit(0.0)) for lag in range(3)))
    return (
        origins.withColumns({"known": observed, "ahead": actuals})
        .withColumn("fading", explode_param("fading"))
        .withColumns({"smoothed": smoothed, "median": sort_array(last_three)[1]})
        .withColumn("step", explode(lit(list(range(1, HORIZON + 1)))))
        .withColumn("actual_inr", element_at("ahead", col("step")))
        .withColumn("median_share", explode_param("median_share"))
        .withColumn("growth", explode_param("growth"))
        .withColumn(
            "level", expr("median_share * median + (1 - median_share) * smoothed")
        )
        .withColumn("forecast_inr", expr("level * pow(1 + growth, step)"))
    )


def _grid_search(histories: DataFrame) -> dict[str, float]:
    """Return the parameters with the lowest error over all origins whose forecasts end before the holdout period."""
    origins = histories.withColumn(
        "origin", expr("explode(sequence(0, size(inflows) - 1))")
    )
    # Round to whole rupees so that the sum is exact and the result does not depend on row order.
    total_error = expr("sum(rint(abs(forecast_inr - actual_inr)))")
    grid_results = (
        _build_forecasts(origins.filter(col("origin") >= 2 * HORIZON), PARAM_GRID)
        .groupBy(*PARAM_GRID)
        .agg(total_error)
    )
    errors = {tuple(params): error for *params, error in grid_results.collect()}
    return dict(
        zip(
            PARAM_GRID,
            min(
                product(*PARAM_GRID.values()),
                key=lambda params: errors.get(params, 0.0),
            ),
        )
    )
