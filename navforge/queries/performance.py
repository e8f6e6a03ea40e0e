"""Queries for per-fund metrics, the scorecard and scorecard-based comparisons.

Queries return unrounded values. Those that feed dashboards also export a rounded CSV copy to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from navforge.market import Market
from navforge.operators import backtest, metrics, scoring
from navforge.operators.joins import join_fund_attributes
from navforge.operators.performance import RESULT_COLUMNS
from navforge.plans.analytics import (
    run_analytics,
    export_result,
    export_results,
    read_exported_values,
)
from navforge.runtime import materialize, new_scratch_path


def performance_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job and return each fund's metrics, score and grade."""
    return run_analytics(
        Market(spark, data_dir).analytic_inputs(), new_scratch_path(spark, "analytics")
    )


def fund_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's compound annual growth rate (CAGR) over one, three and five years."""
    market = Market(spark, data_dir)
    return _get_exported_result("fund_cagr", metrics.cagr(market.prices), market)


def category_median_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median CAGR per performance category and horizon."""
    market = Market(spark, data_dir)
    cagr_df = join_fund_attributes(
        metrics.cagr(market.prices), market.funds, "category", "sub_category"
    )
    return scoring.compute_category_median_cagr(materialize(cagr_df))


def sharpe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualised return, volatility and Sharpe ratio."""
    market = Market(spark, data_dir)
    return _get_exported_result(
        "sharpe_ratios", metrics.compute_risk_ratios(market.returns), market
    )


def sortino_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's downside deviation and Sortino ratio."""
    market = Market(spark, data_dir)
    return _get_exported_result(
        "sortino_ratios", metrics.compute_risk_ratios(market.returns), market
    )


def sharpe_vs_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's Sharpe and Sortino ratios side by side."""
    market = Market(spark, data_dir)
    ratios = metrics.compute_risk_ratios(market.returns).select(
        "amfi_code", "sharpe_ratio", "sortino_ratio"
    )
    return join_fund_attributes(ratios, market.funds, "scheme_name")


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's alpha and beta against the market index."""
    market = Market(spark, data_dir)
    return _get_exported_result(
        "alpha_beta",
        metrics.compute_alpha_beta(market.returns, market.benchmarks),
        market,
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown with its peak and trough dates."""
    market = Market(spark, data_dir)
    return _get_exported_result(
        "max_drawdown", metrics.max_drawdown(market.prices), market
    )


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade each fund on CAGR, Sharpe ratio, alpha, expense ratio and drawdown."""
    scorecard = Market(spark, data_dir).performance(score_only=True).scorecard
    export_result(scorecard, new_scratch_path(spark, "exports"), "fund_scorecard")
    return scorecard


def export_fund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six per-fund results and return the rounded values read back from the export."""
    performance = Market(spark, data_dir).performance()
    export_dir = new_scratch_path(spark, "exports")
    export_results(performance, export_dir)
    return read_exported_values(performance, export_dir)


def scorecard_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's best fund for each of Sharpe ratio, alpha, drawdown and three-year CAGR."""
    return scoring.highlights(
        Market(spark, data_dir).performance(score_only=True).scorecard
    )


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fund rankings in one table."""
    return scoring.leaderboards(Market(spark, data_dir).performance().graded_metrics())


def scorecard_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard as of each year end to show how fund grades change over time."""
    return Market(spark, data_dir).performance().scorecard_by_year()


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monthly returns of the scorecard's top five funds, and of each grade, against the market."""
    market = Market(spark, data_dir)
    return backtest.backtest_scorecard(market.funds, market.prices, market.benchmarks)


def benchmark_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds and two market indices over the last three years, rebased to 100."""
    return Market(spark, data_dir).performance(score_only=True).panel.growth()


def benchmark_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds' NAVs and two indices' closes in wide format, for charts and spreadsheets."""
    return Market(spark, data_dir).performance(score_only=True).panel.wide()


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracking error of the top five funds against the market index over the last three years."""
    return Market(spark, data_dir).performance(score_only=True).panel.tracking_error()


def performance_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten key findings of the performance analysis."""
    return Market(spark, data_dir).performance().findings()


def _get_exported_result(name: str, metrics_df: DataFrame, market: Market) -> DataFrame:
    result = materialize(
        market.funds.join(metrics_df, "amfi_code").select(*RESULT_COLUMNS[name])
    )
    export_result(result, new_scratch_path(market.spark, "exports"), name)
    return result
