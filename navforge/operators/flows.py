"""Fund inflows and outflows, aggregated by period and investor segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    max_by,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from navforge.functions.classes import LUMPSUM, REDEMPTION, SIP, signed_amount
from navforge.functions.money import exact_difference, exact_sum
from navforge.operators.joins import join_lookup

DAILY_AMOUNT_COLUMNS = ("inflow_inr", "outflow_inr")


def compute_monthly_flows(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute purchases, redemptions, net flow, investor count and return per fund and month.

    Amounts and investor counts are aggregated separately. In a single aggregation, the distinct count would
    carry all partial sums through a shuffle of one row per investor and month.
    """
    group_keys = ["amfi_code", "month_date"]
    amounts = {
        "sip_inr": _amount_for_types(SIP),
        "lumpsum_inr": _amount_for_types(LUMPSUM),
        "redemption_inr": _amount_for_types(REDEMPTION),
        "net_flow_inr": signed_amount(),
    }
    with_month = transactions.withColumn(
        "month_date", trunc("transaction_date", "month")
    )
    flows = (
        with_month.groupBy(*group_keys, "transaction_type")
        .agg(exact_sum("amount_inr").alias("amount_inr"))
        .withColumns(amounts)
        .groupBy(*group_keys)
        .agg(*(exact_sum(name).alias(name) for name in amounts))
    )
    investor_counts = with_month.groupBy(*group_keys).agg(
        count_distinct("investor_id").alias("investor_count")
    )
    cumulative_net = exact_sum(
        "net_flow_inr",
        over="PARTITION BY amfi_code ORDER BY month_date ROWS UNBOUNDED PRECEDING",
    )
    return (
        flows.join(investor_counts, group_keys)
        .join(compute_monthly_returns(prices), group_keys, "left")
        .select(
            *group_keys,
            *amounts,
            cumulative_net.alias("cumulative_net_inr"),
            "investor_count",
            "month_return",
        )
    )


def compute_monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute month-over-month returns from closing prices; null if the previous calendar month has no price."""
    closing_prices = prices.groupBy(
        "amfi_code", trunc("date", "month").alias("month_date")
    ).agg(max_by("nav", "date").alias("nav"))
    fund_window = Window.partitionBy("amfi_code").orderBy("month_date")
    is_consecutive = add_months(lag("month_date").over(fund_window), 1) == col(
        "month_date"
    )
    month_return = when(is_consecutive, col("nav") / lag("nav").over(fund_window) - 1)
    return closing_prices.select(
        "amfi_code", "month_date", month_return.alias("month_return")
    )


def to_flow_entries(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to an entry for ``aggregate_daily_flows``. Also supports streaming DataFrames."""
    amounts = _amount_for_types(SIP, LUMPSUM), _amount_for_types(REDEMPTION)
    return transactions.select(
        "amfi_code",
        "transaction_date",
        lit(1).cast("bigint").alias("transaction_count"),
        *(amount.alias(name) for name, amount in zip(DAILY_AMOUNT_COLUMNS, amounts)),
    )


def aggregate_daily_flows(entries: DataFrame) -> DataFrame:
    """Sum entries per fund and day. The output has the schema of the input, so it can be re-aggregated incrementally."""
    return entries.groupBy("amfi_code", "transaction_date").agg(
        F.sum("transaction_count").alias("transaction_count"),
        *(exact_sum(name).alias(name) for name in DAILY_AMOUNT_COLUMNS),
    )


def with_net_flow(totals: DataFrame) -> DataFrame:
    """Add ``net_flow_inr``, inflow minus outflow, to the output of ``aggregate_daily_flows``."""
    return totals.withColumn("net_flow_inr", exact_difference(*DAILY_AMOUNT_COLUMNS))


def approx_active_investors(
    transactions: DataFrame, funds: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct investors per fund house by month, by year and for all time (period ``ALL``).

    Each month gets a HyperLogLog sketch of 2^``precision`` registers (a standard error of about 1.2% for 13).
    Longer periods merge the monthly sketches instead of rescanning the transactions.
    """
    investor_transactions = transactions.filter("investor_id IS NOT NULL")
    monthly_sketches = (
        join_lookup(
            investor_transactions, funds.select("amfi_code", "fund_house"), "amfi_code"
        )
        .groupBy("fund_house", trunc("transaction_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("investor_id"), precision).alias("sketch"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("ALL")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("fund_house", "period")
        .agg(
            F.sum("rows").alias("transaction_count"),
            least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("rows")).alias(
                "investor_estimate"
            ),
        )
    )


def approx_amount_percentiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate amount percentiles per fund and transaction type, with a rank error of 1 / ``accuracy``."""
    estimates = percentile_approx(
        "amount_inr", [pct / 100 for pct in percentiles], accuracy
    )
    return transactions.groupBy("amfi_code", "transaction_type").agg(
        count("*").alias("transaction_count"),
        F.min("amount_inr").alias("min_inr"),
        *(
            estimates[index].alias(f"p{pct}_inr")
            for index, pct in enumerate(percentiles)
        ),
        F.max("amount_inr").alias("max_inr"),
    )


def _amount_for_types(*types: str) -> Column:
    return when(col("transaction_type").isin(*types), col("amount_inr")).otherwise(0.0)
