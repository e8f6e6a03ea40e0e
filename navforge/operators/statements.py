"""Monthly account statements for each investor.

A position's units change only on trade dates, so it is split into holding periods of constant units: at most one per
trade plus one per month. Each period is valued using the fund's daily prices for that month, and positions are never
exploded to daily rows. Pricing and valuation share the same partitioning by fund, so holding periods are never
shuffled. Each position is shuffled by investor as a single row, with an array of monthly values per measure.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    lit,
    nanvl,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from navforge.functions.classes import signed_amount
from navforge.functions.dates import month_index
from navforge.operators.investors import MIN_UNITS, price_transactions
from navforge.operators.joins import SHARD_KEY, FundShards, join_fund_attributes
from navforge.runtime import (
    PARQUET_CODEC,
    materialize,
    materialize_as_parquet,
    spread,
    task_count,
)

# Gains and losses below this threshold are floating-point error and are reported as zero.
MIN_GAIN_INR = 1e-4

# Approximate upper bound on position-months per shard, even if every transaction opens a new position.
MONTHS_PER_SHARD = 1_000_000

_DAYS_PER_FEE_YEAR = 365
_DAY, _MONTH = "datetime64[D]", "datetime64[M]"

_FLOW_COLUMNS = "invested_inr", "redeemed_inr"
_NON_FLOW_COLUMNS = "fees_inr", "closing_inr", "unpriced_count"
# Cash flows are split into whole rupees and a fractional remainder, so monthly totals are rounded only once.
_MEASURE_COLUMNS = (
    *_FLOW_COLUMNS,
    *(f"{name}_rest" for name in _FLOW_COLUMNS),
    *_NON_FLOW_COLUMNS,
)
_POSITION_MONTHS_SCHEMA = pa.schema(
    {"investor_id": pa.string(), "first_month": pa.date32()}
    | dict.fromkeys(_MEASURE_COLUMNS, pa.list_(pa.float64()))
)


def build_monthly_statements(
    transactions: DataFrame, prices: DataFrame, funds: DataFrame
) -> DataFrame:
    """Build one row per investor and month, from their first transaction to the latest transaction or price month.

    Holdings are valued at the fund's most recent price, or at its first price for earlier dates. ``gain_inr`` is the
    change in value net of cash flows. ``fees_inr`` is the expense ratio accrued on each day's value; it is only
    informational, as prices are net of fees. Transactions in a fund without prices only affect ``unpriced_count``.
    """
    transactions, num_tasks = transactions.where("investor_id IS NOT NULL"), task_count(
        transactions, prices
    )
    histories = materialize_as_parquet(
        join_fund_attributes(
            _collect_price_histories(prices), funds, "expense_ratio_pct"
        ),
        PARQUET_CODEC,
    )
    fund_activity = materialize(_summarise_fund_activity(transactions))
    last_dates = fund_activity.select("last_date").union(
        histories.select(array_max("date"))
    )
    end_date = lit(last_dates.agg(last_day(F.max("last_date"))).first()[0]).cast("date")
    max_position_months = col("trades") * (month_index(end_date) + 1) - col(
        "month_total"
    )
    shards = FundShards(
        fund_activity, max_position_months / MONTHS_PER_SHARD, num_tasks
    )

    priced_df = price_transactions(
        transactions,
        histories.select("amfi_code", _explode_arrays("date", "nav")),
        shards,
    )
    cogrouped = (
        _aggregate_daily_trades(priced_df, end_date)
        .groupBy(*SHARD_KEY)
        .cogroup(shards.copy(histories).groupBy(*SHARD_KEY))
    )
    positions = cogrouped.applyInArrow(
        _compute_position_months, from_arrow_schema(_POSITION_MONTHS_SCHEMA)
    )
    monthly_totals = (
        spread(positions.repartition("investor_id"), ["investor_id"], num_tasks)
        .select(
            "investor_id",
            "first_month",
            posexplode(arrays_zip(*_MEASURE_COLUMNS)).alias("step", "month"),
        )
        .groupBy("investor_id", add_months("first_month", "step").alias("month_date"))
        .agg(
            *(_stable_sum(col("month")[name]).alias(name) for name in _MEASURE_COLUMNS)
        )
    )
    opening = lag("closing_inr", default=0.0).over(
        Window.partitionBy("investor_id").orderBy("month_date")
    )
    gain = expr("closing_inr - opening_inr - invested_inr + redeemed_inr")
    return (
        monthly_totals.withColumns(
            {
                "opening_inr": opening,
                "unpriced_count": col("unpriced_count").cast("bigint"),
            }
        )
        .withColumns({name: col(name) + col(f"{name}_rest") for name in _FLOW_COLUMNS})
        .withColumn("gain_inr", when(F.abs(gain) < MIN_GAIN_INR, 0.0).otherwise(gain))
        .select(
            "investor_id",
            "month_date",
            "opening_inr",
            *_FLOW_COLUMNS,
            "gain_inr",
            *_NON_FLOW_COLUMNS,
        )
    )


def _stable_sum(value: Column) -> Column:
    """Sum integer and fractional parts separately, so the order of large amounts cannot distort a small gain."""
    return F.sum(rint(value)) + F.sum(_fractional_part(value))


def _fractional_part(value: Column) -> Column:
    return nanvl(value - rint(value), lit(0.0))


def _summarise_fund_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate the per-fund statistics used to find the last statement month and to size the shards."""
    trade_date = col("transaction_date")
    return transactions.groupBy("amfi_code").agg(
        F.max(trade_date).alias("last_date"),
        count(trade_date).alias("trades"),
        F.sum(month_index(trade_date)).alias("month_total"),
    )


def _collect_price_histories(prices: DataFrame) -> DataFrame:
    """Collect each fund's prices into one row, with ``date`` and ``nav`` arrays sorted by date."""
    series = sort_array(collect_list(struct("date", "nav"))).alias("series")
    return (
        prices.groupBy("amfi_code")
        .agg(series)
        .select("amfi_code", "series.date", "series.nav")
    )


def _explode_arrays(*array_columns: str) -> Column:
    return inline(arrays_zip(*array_columns)).alias(*array_columns)


def _aggregate_daily_trades(priced_df: DataFrame, end_date: Column) -> DataFrame:
    """Aggregate cash flows per position and trade date, with the running ``units`` balance valid through ``until``."""
    cash_flow = when(col("units").isNotNull(), signed_amount())
    amounts = {
        name: greatest(flow, lit(0.0))
        for name, flow in zip(_FLOW_COLUMNS, (cash_flow, -cash_flow))
    }
    trades = priced_df.groupBy(
        *SHARD_KEY, "investor_id", col("transaction_date").alias("date")
    ).agg(
        _stable_sum(col("units")).alias("units"),
        *(F.sum(rint(amount)).alias(name) for name, amount in amounts.items()),
        *(
            F.sum(_fractional_part(amount)).alias(f"{name}_rest")
            for name, amount in amounts.items()
        ),
        count_if(cash_flow.isNull()).alias("unpriced_count"),
    )
    position_window = Window.partitionBy(*SHARD_KEY, "investor_id").orderBy("date")
    valid_to = coalesce(lead("date").over(position_window) - 1, end_date)
    balances = trades.withColumns(
        {"units": F.sum("units").over(position_window), "until": valid_to}
    )
    return balances.withColumn(
        "units", when(col("units") >= MIN_UNITS, col("units")).otherwise(0.0)
    )


def _compute_position_months(trades: pa.Table, history: pa.Table) -> pa.Table:
    """Return one row per position in a shard, with monthly ``_MEASURE_COLUMNS`` arrays starting at its first trade."""
    if not len(trades):
        return _POSITION_MONTHS_SCHEMA.empty_table()
    trades = trades.sort_by([("investor_id", "ascending"), ("date", "ascending")])
    investors = trades["investor_id"].combine_chunks().dictionary_encode()
    position_idx = investors.indices.to_numpy()
    trade_months = trades["date"].to_numpy().astype(_MONTH)
    first_months = trade_months[np.unique(position_idx, return_index=True)[1]]
    month_counts = (
        trades["until"].to_numpy().max().astype(_MONTH) - first_months
    ).astype(int) + 1
    offsets = np.r_[0, np.cumsum(month_counts)]
    # The months of all positions are concatenated into one flat array; find each trade's index in it.
    flat_idx = offsets[position_idx] + (
        trade_months - first_months[position_idx]
    ).astype(int)

    trade_idx, month_offsets, closing_values, fees = _value_holding_periods(
        trades, history
    )
    bincount_args = {
        name: (flat_idx, trades[name].to_numpy())
        for name in _MEASURE_COLUMNS
        if name in trades.column_names
    }
    bincount_args |= {
        "closing_inr": (flat_idx[trade_idx] + month_offsets, closing_values),
        "fees_inr": (flat_idx[trade_idx] + month_offsets, fees),
    }
    monthly_sums = (
        np.bincount(*bincount_args[name], minlength=offsets[-1]).astype(float)
        for name in _MEASURE_COLUMNS
    )
    measures = [pa.ListArray.from_arrays(offsets, values) for values in monthly_sums]
    return pa.table(
        [investors.dictionary, first_months.astype(_DAY), *measures],
        schema=_POSITION_MONTHS_SCHEMA,
    )


def _value_holding_periods(
    trades: pa.Table, history: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the trade index, months since that trade, closing value and fees of each holding period with units."""
    if not len(history):
        return (np.zeros(0, int),) * 4
    valid_from, valid_to, units = (
        trades[name].to_numpy() for name in ("date", "until", "units")
    )
    period_counts = (
        (valid_to.astype(_MONTH) - valid_from.astype(_MONTH)).astype(int) + 1
    ) * (units != 0)
    trade_idx = np.repeat(np.arange(len(trades)), period_counts)
    month_offsets = (
        np.arange(len(trade_idx))
        - (np.cumsum(period_counts) - period_counts)[trade_idx]
    )
    month = valid_from.astype(_MONTH)[trade_idx] + month_offsets
    month_end = (month + 1).astype(_DAY) - 1
    period_start = np.maximum(valid_from[trade_idx], month.astype(_DAY))
    period_end = np.minimum(valid_to[trade_idx], month_end)

    dates, navs = (
        history[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("date", "nav")
    )
    calendar = np.arange(valid_from.min(), valid_to.max() + 2)
    daily_navs = navs[np.maximum(np.searchsorted(dates, calendar, "right") - 1, 0)]
    bounds = (np.column_stack([period_start, period_end + 1]) - calendar[0]).astype(int)
    # Sum each period independently, as differences of cumulative sums lose all precision after one extreme price.
    nav_sums = np.add.reduceat(daily_navs, bounds.ravel())[::2]
    closing_values = np.where(
        period_end == month_end, units[trade_idx] * daily_navs[bounds[:, 1] - 1], 0.0
    )
    expense_ratio_pct = history["expense_ratio_pct"][0].as_py() or 0.0
    return (
        trade_idx,
        month_offsets,
        closing_values,
        units[trade_idx] * nav_sums * expense_ratio_pct / (100 * _DAYS_PER_FEE_YEAR),
    )
