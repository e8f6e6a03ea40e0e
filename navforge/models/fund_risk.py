"""Covariance estimation for funds whose price histories differ in length and frequency.

A factor model decomposes each fund's returns into a multiple of its peer group's average return plus a residual.
The factor component is defined on every day of the market calendar, including before the fund's inception and
between its prices, so missing data is never mistaken for independence (cf. Stambaugh, 1997). Missing peer group
returns are imputed from the whole market in the same way.

Each fund is represented by a vector of deviations, and their dot products are the annualised covariances. This
guarantees non-negative portfolio variance, and gives exactly the sample covariances for funds priced on every day.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS
from navforge.functions.dates import DAYS_PER_YEAR
from navforge.models.arrays import to_list_array
from navforge.operators.joins import join_lookup
from navforge.operators.series import (
    pct_change,
    history_window,
    broadcast_join_by_date,
    number_distinct_dates,
)
from navforge.runtime import materialize, materialize_as_parquet

# A fund is treated as closed to investment if its last price lags the market's by more than this many days.
CLOSED_AFTER_DAYS = 31

# A return this large between consecutive prices indicates a corrupt price.
MAX_GAIN = 1e4


def estimate_fund_risk(
    prices: DataFrame,
    funds: DataFrame | None = None,
    min_returns: int = DEFAULT_ASSUMPTIONS.min_returns,
) -> tuple[DataFrame, DataFrame]:
    """Return risk estimates for the investable funds, and all other priced funds with their exclusion reason.

    Investable funds get an annualised ``mean`` return and ``volatility``, estimated from their full history, and a
    ``deviations`` vector. The exclusion reason, in ``left_out``, is ``too_few_returns``, ``corrupt_price`` or
    ``closed``. Closed funds still contribute to their peer group's returns. Peer groups are defined by
    ``sub_category`` in ``funds``; without that table, all funds form a single group.
    """
    calendar = materialize(number_distinct_dates(prices))
    days = np.sort(calendar.select(unix_date("date")).toArrow()[0])
    series = _series(
        prices, calendar, int(days.max(initial=-(2**30))), max(min_returns, 2)
    )
    if funds is not None:
        series = series.join(
            funds.select("amfi_code", "sub_category"), "amfi_code", "left"
        )
    series = materialize_as_parquet(
        series.withColumn(
            "peers", lit("") if funds is None else concat_ws("", "sub_category")
        )
    )
    periods_per_year = (
        DAYS_PER_YEAR / np.minimum(np.diff(days), CLOSED_AFTER_DAYS).mean()
        if len(days) > 1
        else 1.0
    )

    def estimate_batch(
        steps: pa.Array, spans: pa.Array, returns: pa.Array, factors: pa.Array
    ) -> pa.Array:
        rows = [
            _estimate_mean_and_deviations(*(np.asarray(field.values) for field in fund))
            for fund in zip(steps, spans, returns, factors)
        ]
        means = np.array([row[0] for row in rows])
        deviations = np.array([row[1] for row in rows]) * np.sqrt(periods_per_year)
        fields = [
            means * periods_per_year,
            np.linalg.norm(deviations, axis=1),
            to_list_array(deviations),
        ]
        return pa.StructArray.from_arrays(fields, ["mean", "volatility", "deviations"])

    factors = _peer_returns(
        series.filter("left_out IS NULL OR left_out = 'closed'"), len(days)
    )
    risk_udf = arrow_udf(
        estimate_batch, "mean double, volatility double, deviations array<double>"
    )
    candidates = join_lookup(series.filter("left_out IS NULL"), factors, "peers")
    estimated = candidates.withColumn(
        "risk", risk_udf("gains.step", "gains.span", "gains.gain", "factor")
    )
    return (
        estimated.select("amfi_code", "risk.*"),
        series.select("amfi_code", "left_out").dropna(),
    )


def _series(
    prices: DataFrame, calendar: DataFrame, last_day: int, min_returns: int
) -> DataFrame:
    """Collect each fund's returns into ``gains``, and set its exclusion reason, if any, in ``left_out``.

    Each return covers ``span`` calendar steps and ends at ``step``.
    """
    exclusion_reason = (
        when(count("gain") < min_returns, "too_few_returns")
        .when(F.max("gain") >= MAX_GAIN, "corrupt_price")
        .when(unix_date(F.max("date")) < last_day - CLOSED_AFTER_DAYS, "closed")
    )
    span = col("step") - lag("step").over(history_window())
    return_history = _collect_sorted(
        when(col("gain").isNotNull(), struct("step", "span", "gain"))
    )
    returns = broadcast_join_by_date(prices, calendar).withColumns(
        {"gain": pct_change("nav"), "span": span}
    )
    return returns.groupBy("amfi_code").agg(
        exclusion_reason.alias("left_out"), return_history.alias("gains")
    )


def _peer_returns(series: DataFrame, n_steps: int) -> DataFrame:
    """Compute each peer group's ``factor``: the mean return of its funds at every calendar step.

    Only single-step returns are averaged, because multi-step returns would smooth the series. A group with too few
    observations falls back to the market return.
    """
    returns = series.selectExpr("peers", "inline(gains)").withColumn(
        "rate", expr("if(span = 1, gain, NULL)")
    )
    group_returns = returns.groupBy("peers", "step").agg(
        avg("rate").alias("rate"), count("rate").alias("funds")
    )
    group_returns = materialize_as_parquet(group_returns)
    market_returns = np.zeros(n_steps)
    for step, mean_return in (
        group_returns.dropna()
        .groupBy("step")
        .agg(expr("sum(rate * funds) / sum(funds)"))
        .collect()
    ):
        market_returns[step] = mean_return

    def impute_missing_returns(steps: pa.Array, mean_returns: pa.Array) -> pa.Array:
        factors = np.tile(market_returns, (len(steps), 1))
        for factor, observed_steps, observed_returns in zip(
            factors, steps.to_numpy(False), mean_returns.to_numpy(False)
        ):
            if len(observed_returns) >= DEFAULT_ASSUMPTIONS.min_returns:
                intercept, slope = _fit_weighted_line(
                    market_returns[observed_steps],
                    observed_returns,
                    np.ones(len(observed_returns)),
                )
                factor[:] = intercept + slope * market_returns
                factor[observed_steps] = observed_returns
        return to_list_array(factors)

    observations = _collect_sorted(when(col("funds") > 0, struct("step", "rate")))
    group_series = group_returns.groupBy("peers").agg(observations.alias("known"))
    factor = arrow_udf(impute_missing_returns, "array<double>")(
        "known.step", "known.rate"
    )
    return materialize_as_parquet(group_series.select("peers", factor.alias("factor")))


def _estimate_mean_and_deviations(
    steps: np.ndarray, spans: np.ndarray, returns: np.ndarray, factor: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate one fund's mean return per step and its deviations. Multi-step returns are spread evenly over their steps."""
    cumulative_factor = np.cumsum(factor)
    fund_returns = returns / spans
    peer_returns = (cumulative_factor[steps] - cumulative_factor[steps - spans]) / spans
    intercept, slope = _fit_weighted_line(peer_returns, fund_returns, spans)
    deviations = slope * (factor[1:] - factor[1:].mean()) / np.sqrt(len(factor) - 2)
    residuals = np.repeat(fund_returns - intercept - slope * peer_returns, spans)
    deviations[steps[0] - spans[0] : steps[-1]] += residuals / np.sqrt(len(returns) - 1)
    return returns.sum() / spans.sum(), deviations


def _fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the weighted least squares intercept and slope. The slope is 0 if ``x`` is constant."""
    mean_x = np.average(x, weights=weights)
    mean_y = np.average(y, weights=weights)
    slope = (
        (weights * (x - mean_x)) @ (y - mean_y) / (weights @ (x - mean_x) ** 2)
        if np.ptp(x) > 1e-12
        else 0.0
    )
    return mean_y - slope * mean_x, slope


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))
