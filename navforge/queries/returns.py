"""Queries for daily returns, return distributions and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from navforge.market import Market
from navforge.operators import distributions, diversifiers, risk, series
from navforge.operators.distributions import ReturnDistribution
from navforge.plans.analytics import export_returns
from navforge.runtime import new_scratch_path, materialize_as_parquet


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each NAV's return since the fund's previous NAV and export a validated, rounded copy."""
    returns = Market(spark, data_dir).returns
    export_returns(returns, new_scratch_path(spark, "exports"))
    return returns.select("date", "amfi_code", "nav", "daily_return")


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's daily returns on its own trading calendar, using the last available close across gaps."""
    return series.compute_benchmark_returns(Market(spark, data_dir).benchmarks)


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of all daily returns."""
    return distributions.return_summary(Market(spark, data_dir).returns)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all daily returns with 100 equal-width bins."""
    return _build_return_distribution(spark, data_dir).histogram()


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for all daily returns."""
    return _build_return_distribution(spark, data_dir).box_stats()


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns outside the box plot fences, with their fund and date."""
    return _build_return_distribution(spark, data_dir, "amfi_code", "date").outliers()


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the Gaussian kernel density estimate of all daily returns at 200 points."""
    return _build_return_distribution(spark, data_dir).density()


def return_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for all daily returns, to show fat tails."""
    return _build_return_distribution(
        spark, data_dir, "amfi_code", "date"
    ).quantile_plot()


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns, overall and per performance category."""
    market = Market(spark, data_dir)
    return distributions.approx_return_quantiles(market.returns, market.funds)


def log_return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each fund's daily log returns for normality using skewness and kurtosis."""
    return risk.compute_log_return_moments(Market(spark, data_dir).prices)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical and parametric (normal) one-day value at risk and expected shortfall per fund."""
    return risk.compute_value_at_risk(Market(spark, data_dir).returns)


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-year return, volatility and Sharpe ratio per fund and date."""
    return risk.rolling_risk(Market(spark, data_dir).prices)


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak and drawdown per fund and date."""
    return series.with_drawdown(Market(spark, data_dir).prices)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period a fund spent below a previous peak, with its depth and time to recovery."""
    return series.drawdown_episodes(Market(spark, data_dir).prices)


def beta_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify funds by beta as aggressive, defensive, market-like or market-neutral, with goodness of fit."""
    market = Market(spark, data_dir)
    return risk.compute_beta_risk_profiles(market.returns, market.benchmarks)


def stress_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each fund's correlation with the market changes during market drawdowns."""
    market = Market(spark, data_dir)
    return risk.compute_stress_correlation(market.returns, market.benchmarks)


def capture_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's upside and downside capture ratios against the market."""
    market = Market(spark, data_dir)
    return risk.compute_capture_ratios(market.returns, market.benchmarks)


def own_benchmark_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's active return, tracking error and information ratio against its declared benchmark."""
    market = Market(spark, data_dir)
    return risk.compute_own_benchmark_tracking(
        market.prices, market.benchmarks, market.funds
    )


def best_diversifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fund, find the three funds across the market with the lowest return correlation."""
    return diversifiers.find_best_diversifiers(Market(spark, data_dir).returns)


def _build_return_distribution(
    spark: SparkSession, data_dir: str, *carried: str
) -> ReturnDistribution:
    return ReturnDistribution(
        materialize_as_parquet(
            Market(spark, data_dir).returns.select(*carried, "daily_return")
        )
    )
