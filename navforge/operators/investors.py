"""Investor positions, sector exposure, SIP streaks and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    trunc,
    try_divide,
    when,
)

from navforge.functions.classes import REDEMPTION, SIP, signed_amount
from navforge.functions.dates import month_index
from navforge.functions.money import exact_sum
from navforge.operators.joins import FundShards, join_lookup, join_nearest_price
from navforge.operators.portfolios import get_latest_holdings

# Smaller unit balances are treated as zero. A balance can be negative, as redemptions may exceed recorded purchases.
MIN_UNITS = 1e-6

POSITION_KEY = ["investor_id", "amfi_code"]


def price_transactions(
    transactions: DataFrame, prices: DataFrame, shards: FundShards | None = None
) -> DataFrame:
    """Add the fund's nearest price and the ``units`` that the amount buys, negative for a redemption."""
    priced = join_nearest_price(transactions, prices, "transaction_date", shards)
    return priced.withColumn("units", signed_amount() / col("nav"))


def compute_positions(
    transactions: DataFrame,
    prices: DataFrame,
    *extra_aggs: Column,
    shards: FundShards | None = None
) -> DataFrame:
    """Compute amounts invested and redeemed, units held and their value at the latest price, per investor and fund.

    Units and value are null for a fund without prices. ``extra_aggs`` are additional aggregates of the transactions.
    If they collect lists, which partial aggregation cannot shrink, pass ``shards`` so that the price lookup and
    the aggregation share one shuffle.
    """
    flow, zero = signed_amount(), lit(0.0)
    net_units = F.sum("units")
    positions = (
        price_transactions(
            transactions.filter("investor_id IS NOT NULL"), prices, shards
        )
        .groupBy(*POSITION_KEY, *(["shard"] if shards else []))
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.sum(greatest(flow, zero)).alias("invested_inr"),
            F.sum(greatest(-flow, zero)).alias("redeemed_inr"),
            when(net_units < MIN_UNITS, 0.0).otherwise(net_units).alias("units_held"),
            *extra_aggs,
        )
        .drop("shard")
    )
    latest_prices = prices.groupBy("amfi_code").agg(
        max_by("nav", "date").alias("nav"), F.max("date").alias("valued_on")
    )
    return join_lookup(positions, latest_prices, "amfi_code", "left").selectExpr(
        *positions.columns, "units_held * nav AS market_value_inr", "valued_on"
    )


def compute_sector_exposure(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each investor's look-through exposure per sector from the latest portfolios of their funds.

    Holdings are pre-aggregated by sector, so the join fans a position out to one row per sector instead of per stock.
    """
    sector_weights = (
        get_latest_holdings(holdings)
        .filter("weight_pct > 0")
        .groupBy("amfi_code", "sector")
        .agg(F.sum("weight_pct").alias("weight_pct"))
    )
    exposures = (
        join_lookup(
            positions.filter("market_value_inr > 0"), sector_weights, "amfi_code"
        )
        .groupBy("investor_id", "sector")
        .agg(
            expr("sum(market_value_inr * weight_pct / 100) AS exposure_inr"),
            count("*").alias("fund_count"),
        )
    )
    total_exposure = F.sum("exposure_inr").over(Window.partitionBy("investor_id"))
    return exposures.withColumn("share", try_divide("exposure_inr", total_exposure))


def filter_sip_instalments(transactions: DataFrame) -> DataFrame:
    """Return the SIP transactions that have an investor ID."""
    return transactions.filter(
        (col("transaction_type") == SIP) & col("investor_id").isNotNull()
    )


def get_latest_month(transactions: DataFrame) -> DataFrame:
    """Return one row with the first day of the latest transaction's month; null if there are no transactions."""
    return transactions.agg(trunc(F.max("transaction_date"), "month"))


def months_before_latest(transactions: DataFrame) -> Column:
    """Return the number of calendar months from a row's ``transaction_date`` to the latest in ``transactions``."""
    latest_month_index = transactions.agg(month_index(F.max("transaction_date")))
    return latest_month_index.scalar() - month_index(col("transaction_date"))


def find_sip_streaks(transactions: DataFrame) -> DataFrame:
    """Find runs of consecutive months with a SIP instalment per investor and fund, and flag those still running."""
    monthly_instalments = (
        filter_sip_instalments(transactions)
        .groupBy(*POSITION_KEY, trunc("transaction_date", "month").alias("month"))
        .agg(count("*").alias("instalments"), F.sum("amount_inr").alias("amount_inr"))
    )
    # Gaps and islands: the month index minus the row number is constant within a streak, so it identifies the streak.
    row_number = F.row_number().over(Window.partitionBy(*POSITION_KEY).orderBy("month"))
    streaks = (
        monthly_instalments.withColumn("streak", month_index(col("month")) - row_number)
        .groupBy(*POSITION_KEY, "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("instalments").alias("instalment_count"),
            F.sum("amount_inr").alias("total_inr"),
        )
    )
    return streaks.drop("streak").withColumn(
        "running", col("last_month") == get_latest_month(transactions).scalar()
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the monthly count of purchasing investors and the amount invested, by cohort of first purchase month.

    ``retention`` is that count as a share of the cohort. A month in which a cohort made no purchases has no row.
    """
    total_invested = exact_sum("amount_inr")
    monthly_purchases = (
        transactions.filter(
            (col("transaction_type") != REDEMPTION) & col("investor_id").isNotNull()
        )
        .groupBy("investor_id", trunc("transaction_date", "month").alias("month"))
        .agg(total_invested.alias("amount_inr"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("investor_id"))
        )
    )
    cohort_age = month_index(col("month")) - month_index(col("cohort_month"))
    cohorts = monthly_purchases.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(count("*").alias("investor_count"), total_invested.alias("invested_inr"))
    cohort_size = F.max("investor_count").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", col("investor_count") / cohort_size)
