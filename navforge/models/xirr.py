"""Compute the annualised money-weighted return (XIRR) of each investor in each fund."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    greatest,
    lit,
    struct,
    unix_date,
)

from navforge.functions.classes import signed_amount
from navforge.functions.dates import DAYS_PER_YEAR
from navforge.operators.investors import POSITION_KEY, compute_positions
from navforge.operators.joins import FundShards
from navforge.runtime import spread, task_count

# Bisection bounds. A position is solved only if its balance at each bound is beyond the margin, in rupees.
LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
BALANCE_MARGIN = 0.01

TRANSACTIONS_PER_SHARD = 50_000

# Enough iterations to narrow the rate to within 1e-9.
_BISECTION_ITERATIONS = 37


def investor_xirr(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """For each position with a market value, compute the annual rate at which its cash flows compound to that value.

    ``xirr`` is null and ``solved`` is false if no such rate lies within the bounds. Cash flows are pre-aggregated by
    day and type, so the date range bounds the collected list even for pooled accounts. Skewed funds are sharded and
    the task count scales with the input size, which keeps per-task memory bounded.
    """
    shards = FundShards(
        transactions, lit(1 / TRANSACTIONS_PER_SHARD), task_count(transactions, prices)
    )
    daily_totals = (
        spread(transactions, [*POSITION_KEY, "transaction_date"])
        .groupBy(*POSITION_KEY, "transaction_date", "transaction_type")
        .agg(F.sum("amount_inr").alias("amount_inr"), count("*").alias("transactions"))
    )
    cash_flow = struct(
        unix_date("transaction_date").alias("day"), (-signed_amount()).alias("amount")
    )
    positions = compute_positions(
        daily_totals,
        prices,
        F.sum("transactions").alias("flow_count"),
        F.max("transaction_date").alias("last_date"),
        collect_list(cash_flow).alias("flows"),
        shards=shards,
    )
    rate = arrow_udf(_solve_xirr_batch, "double")(
        "flows.day", "flows.amount", unix_date("end_date"), "market_value_inr"
    )
    return (
        positions.dropna(subset="market_value_inr")
        .withColumn("end_date", greatest("valued_on", "last_date"))
        .withColumn("xirr", rate)
        .selectExpr(
            *POSITION_KEY,
            "flow_count",
            "end_date",
            "market_value_inr",
            "xirr IS NOT NULL AS solved",
            "xirr",
        )
    )


def _solve_xirr_batch(
    days: pa.Array, amounts: pa.Array, end_days: pa.Array, values: pa.Array
) -> pa.Array:
    """Solve XIRR for a batch of positions by vectorised bisection on log(1 + rate)."""
    flow_counts = days.value_lengths().to_numpy()
    offsets = np.cumsum(flow_counts) - flow_counts
    years = (
        np.repeat(end_days.to_numpy(), flow_counts) - days.flatten().to_numpy()
    ) / DAYS_PER_YEAR
    cash_flows = amounts.flatten().to_numpy()
    market_values = values.to_numpy()
    max_years = np.maximum.reduceat(years, offsets)

    def compute_scaled_balance(threshold: float, log_growth: np.ndarray) -> np.ndarray:
        """Return the balance minus ``threshold``, divided by the largest growth factor to avoid overflow."""
        log_scale = np.maximum(log_growth, 0) * max_years
        compounded = cash_flows * np.exp(
            np.repeat(log_growth, flow_counts) * years
            - np.repeat(log_scale, flow_counts)
        )
        return np.add.reduceat(compounded, offsets) + (
            market_values - threshold
        ) * np.exp(-log_scale)

    low, high = (
        np.full(len(market_values), np.log1p(rate))
        for rate in (LOWEST_RATE, HIGHEST_RATE)
    )
    is_bracketed = (compute_scaled_balance(BALANCE_MARGIN, low) > 0) & (
        compute_scaled_balance(-BALANCE_MARGIN, high) < 0
    )
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        is_too_low = compute_scaled_balance(0, mid) > 0
        low = np.where(is_too_low, mid, low)
        high = np.where(is_too_low, high, mid)
    return pa.array(np.expm1((low + high) / 2), mask=~is_bracketed)
