"""Queries for XIRR, portfolio optimisation, clustering and forecasting. Prediction queries log holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from navforge.market import Market
from navforge.models import (
    categories,
    clusters,
    frontier,
    risk_parity,
    sip_forecast,
    sip_stops,
    style,
    volatility,
    xirr,
)
from navforge.operators.metrics import compute_fund_metrics
from navforge.runtime import materialize

log = logging.getLogger(__name__)


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised money-weighted return (XIRR) per investor and fund."""
    market = Market(spark, data_dir)
    return xirr.investor_xirr(market.transactions, market.prices)


def fund_style_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each fund's returns-based style weights for large-, mid- and small-cap equity, bonds and cash."""
    market = Market(spark, data_dir)
    return style.fit_style_weights(market.returns, market.benchmarks)


def risk_parity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for each fund house's top five funds."""
    performance = Market(spark, data_dir).performance(score_only=True)
    allocation = materialize(
        risk_parity.risk_parity_allocation(performance.graded, performance.prices)
    )
    for status, count in (
        allocation.filter("status <> 'solved'").groupBy("status").count().collect()
    ):
        log.warning("%d chosen funds have no weight: %s", count, status)
    return allocation.drop("status")


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only portfolios over all funds that maximise expected return at each risk level."""
    market = Market(spark, data_dir)
    return frontier.efficient_frontier(market.prices, market.funds)


def fund_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into five peer groups by return, volatility, beta and drawdown."""
    market = Market(spark, data_dir)
    return clusters.risk_clusters(
        compute_fund_metrics(market.prices, market.benchmarks)
    )


def fund_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's category from its returns and include the actual label."""
    market = Market(spark, data_dir)
    predictions = materialize(
        categories.predict_categories(market.returns, market.benchmarks, market.funds)
    )
    log.info(
        "Category prediction on held-out funds: %s",
        categories.category_accuracy(predictions).asDict(),
    )
    return predictions


def sip_stop_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each active SIP stops within three months and include the actual outcome."""
    market = Market(spark, data_dir)
    predictions = materialize(
        sip_stops.predict_stops(market.transactions, market.funds)
    )
    log.info(
        "Stop prediction on the held-out months: %s",
        sip_stops.evaluate_stop_predictions(predictions),
    )
    return predictions


def sip_inflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fund's SIP inflows three months ahead and include the actuals."""
    forecasts = sip_forecast.forecast_inflows(Market(spark, data_dir).transactions)
    log.info(
        "Inflow forecast on the held-out months: %s",
        sip_forecast.forecast_errors(forecasts).asDict(),
    )
    return forecasts


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fund's risk over the next month with a fat-tailed, time-varying volatility model."""
    return volatility.forecast_volatility(Market(spark, data_dir).returns)
