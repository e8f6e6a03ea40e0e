"""Business report queries, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from navforge import datasets
from navforge.market import Market
from navforge.operators import industry, reports


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by vendor-supplied assets under management (AUM)."""
    return reports.answer("top_funds_by_aum", Market(spark, data_dir).table)


def monthly_average_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average NAV per fund and calendar month."""
    market = Market(spark, data_dir)
    return reports.monthly_average_nav(
        market.prices.withColumnRenamed("date", "nav_date"), market.funds
    )


def sip_inflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly industry SIP inflows with the supplied year-over-year growth."""
    return reports.answer("sip_inflow_trend", Market(spark, data_dir).table)


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count, total amount and average amount per state."""
    return reports.answer("transactions_by_state", Market(spark, data_dir).table)


def low_expense_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds with an expense ratio below 1%, lowest first."""
    return reports.answer("low_expense_funds", Market(spark, data_dir).table)


def top_funds_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds by vendor-supplied three-year return."""
    return reports.answer("top_funds_by_return", Market(spark, data_dir).table)


def investment_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count, total amount and average amount per age group."""
    return reports.answer("investment_by_age_group", Market(spark, data_dir).table)


def redemptions_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the redemption count, total amount and average amount per city tier."""
    return reports.answer("redemptions_by_city_tier", Market(spark, data_dir).table)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fund count and average expense ratio per risk category."""
    return reports.answer("risk_distribution", Market(spark, data_dir).table)


def fund_house_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fund houses by fund count, AUM, average three-year return and average expense ratio."""
    return reports.answer("fund_house_comparison", Market(spark, data_dir).table)


def industry_monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine monthly, quarterly and irregular industry metrics into one table at monthly grain."""
    input_datasets = (
        datasets.SIP_INFLOWS,
        datasets.CATEGORY_INFLOWS,
        datasets.FOLIO_COUNTS,
        datasets.AUM,
    )
    return industry.build_monthly_overview(
        *map(Market(spark, data_dir).cleaned, input_datasets)
    )


def fund_house_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund house's share of industry AUM and its growth at each reporting date."""
    return industry.compute_market_shares(Market(spark, data_dir).cleaned(datasets.AUM))
