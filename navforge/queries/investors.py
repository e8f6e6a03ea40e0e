"""Queries for investor transactions, positions and the underlying fund portfolios."""

from pyspark.sql import DataFrame, SparkSession

from navforge.market import Market
from navforge.operators import cube, flows, gains, investors, overlap, portfolios
from navforge.plans.statements import write_statements
from navforge.runtime import new_scratch_path


def priced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its fund's nearest NAV by date and convert the amount to units."""
    market = Market(spark, data_dir)
    selected_columns = [
        "arrival_no",
        "investor_id",
        "amfi_code",
        "transaction_date",
        "transaction_type",
        "amount_inr",
    ]
    return investors.price_transactions(
        market.transactions.select(*selected_columns), market.prices
    )


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount invested, amount redeemed and value of remaining units per investor and fund."""
    market = Market(spark, data_dir)
    return investors.compute_positions(market.transactions, market.prices)


def investor_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each investor's monthly statements of value, inflows, outflows, gain and fees."""
    return write_statements(spark, data_dir, new_scratch_path(spark, "statements"))


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match redemptions to purchase lots in FIFO order and compute cost basis, gain and holding period."""
    market = Market(spark, data_dir)
    return gains.compute_realised_gains(market.transactions, market.prices)


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's look-through sector exposure from the funds' stock holdings."""
    market = Market(spark, data_dir)
    return investors.compute_sector_exposure(
        investors.compute_positions(market.transactions, market.prices), market.holdings
    )


def sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months with SIP purchases per investor and fund."""
    return investors.find_sip_streaks(Market(spark, data_dir).transactions)


def investor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase retention for investor cohorts defined by first purchase month."""
    return investors.compute_cohort_retention(Market(spark, data_dir).transactions)


def fund_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases, redemptions, net flow and return per fund and month."""
    market = Market(spark, data_dir)
    return flows.compute_monthly_flows(market.transactions, market.prices)


def transaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions over every combination of year, state, city tier, age group and type."""
    return cube.build_transaction_cube(Market(spark, data_dir).transactions)


def approx_active_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct investor count per fund house by month, by year and overall."""
    market = Market(spark, data_dir)
    return flows.approx_active_investors(market.transactions, market.funds)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of transaction amount per fund and type."""
    return flows.approx_amount_percentiles(Market(spark, data_dir).transactions)


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each disclosed portfolio's concentration in its top holdings."""
    return portfolios.compute_concentration(Market(spark, data_dir).holdings)


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's portfolio turnover between consecutive disclosures."""
    return portfolios.compute_turnover(Market(spark, data_dir).holdings)


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdings overlap between funds of the same fund house."""
    market = Market(spark, data_dir)
    return overlap.portfolio_overlap(market.holdings, market.funds)


def closest_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fund, find the three funds in the same fund house with the highest portfolio overlap."""
    market = Market(spark, data_dir)
    return overlap.closest_portfolios(market.holdings, market.funds)


def overlap_fund_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into connected components, where high portfolio overlap links two funds."""
    market = Market(spark, data_dir)
    return overlap.overlap_groups(market.holdings, market.funds)
