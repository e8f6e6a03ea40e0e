"""Portfolio holdings analytics: stock weights, concentration and turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    least,
    max_by,
    row_number,
    try_divide,
    when,
)

from navforge.functions.money import exact_difference, exact_sum
from navforge.operators.joins import join_lookup

PORTFOLIO_KEY = ["amfi_code", "portfolio_date"]

_RETAINED_STOCK_COLUMNS = ("stocks", "weight", "former_weight", "bought", "sold")


def get_latest_holdings(holdings: DataFrame) -> DataFrame:
    """Return each fund's holdings as of its latest portfolio date."""
    latest_dates = holdings.groupBy("amfi_code").agg(
        F.max("portfolio_date").alias("portfolio_date")
    )
    return join_lookup(holdings, latest_dates, PORTFOLIO_KEY, "left_semi")


def aggregate_stock_weights(holdings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``weight`` and any ``extra_aggs`` per portfolio and stock, keeping only positive weights.

    Duplicate rows are merged, so each portfolio has at most one row per stock.
    """
    weights = holdings.groupBy(*PORTFOLIO_KEY, "stock_symbol").agg(
        exact_sum("weight_pct").alias("weight"), *extra_aggs
    )
    return weights.filter("weight > 0")


def compute_concentration(holdings: DataFrame, top: int = 10) -> DataFrame:
    """Compute concentration metrics for each disclosed portfolio.

    ``top_weight_pct`` is the total weight of the ``top`` largest stocks. ``effective_stocks`` is the inverse of the
    Herfindahl index: the number of equally weighted stocks that would give the same concentration.
    """
    weight_rank = row_number().over(
        Window.partitionBy(*PORTFOLIO_KEY).orderBy(desc("weight"))
    )
    return (
        aggregate_stock_weights(holdings)
        .withColumn("top_weight", when(weight_rank <= top, col("weight")))
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            count("*").alias("stock_count"),
            F.max("weight").alias("largest_weight_pct"),
            exact_sum("top_weight").alias("top_weight_pct"),
            expr(
                "try_divide(sum(weight) * sum(weight), sum(weight * weight)) AS effective_stocks"
            ),
        )
    )


def compute_turnover(holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's turnover since the fund's previous disclosure, regardless of the time between them.

    Trades are inferred from share counts (market value / price), so price moves alone do not count. Weight changes
    are the fallback when a share count is unknown. ``added_pct`` is the weight of the shares bought, and
    ``dropped_pct`` is the previous weight of the shares sold. ``turnover_pct`` is the smaller of the two, which
    excludes trades that only invest or raise cash.
    """
    fund_window = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    has_retained = col("last_held") == col("previous_date")
    lag_columns = {
        "previous_date": "portfolio_date",
        "previous_stocks": "all_stocks",
        "previous_weight": "all_weight",
    }
    return (
        _aggregate_portfolio_totals(holdings)
        .withColumns(
            {
                name: lag(column).over(fund_window)
                for name, column in lag_columns.items()
            }
        )
        .filter("previous_date IS NOT NULL")
        .withColumns(
            {
                name: when(has_retained, col(name)).otherwise(0)
                for name in _RETAINED_STOCK_COLUMNS
            }
        )
        .select(
            *PORTFOLIO_KEY,
            "previous_date",
            expr("all_stocks - stocks AS new_stocks"),
            expr("previous_stocks - stocks AS sold_out_stocks"),
            (exact_difference("all_weight", "weight") + col("bought")).alias(
                "added_pct"
            ),
            (exact_difference("previous_weight", "former_weight") + col("sold")).alias(
                "dropped_pct"
            ),
        )
        .withColumn("turnover_pct", least("added_pct", "dropped_pct"))
    )


def _aggregate_portfolio_totals(holdings: DataFrame) -> DataFrame:
    """Aggregate each portfolio's stock count, total weight and ``_RETAINED_STOCK_COLUMNS``.

    The retained-stock columns are relative to ``last_held``, the date of the fund's most recent earlier portfolio
    with a stock in common.
    """
    stock_window = Window.partitionBy("amfi_code", "stock_symbol").orderBy(
        "portfolio_date"
    )
    shares = expr(
        "if(market_value_cr > 0 AND current_price_inr > 0, market_value_cr / current_price_inr, NULL)"
    )
    total_shares = when(count(shares) == count("*"), F.sum(shares)).alias("shares")
    lag_columns = {
        "last_held": lag("portfolio_date").over(stock_window),
        "former_weight": lag("weight").over(stock_window),
        "multiple": try_divide("shares", lag("shares").over(stock_window)),
    }
    return (
        aggregate_stock_weights(holdings, total_shares)
        .withColumns(lag_columns)
        .withColumn("rise", exact_difference("weight", "former_weight"))
        .groupBy(*PORTFOLIO_KEY, "last_held")
        .agg(
            count("*").alias("stocks"),
            *(exact_sum(name).alias(name) for name in ("weight", "former_weight")),
            expr(
                "sum(greatest(coalesce(weight * (1 - try_divide(1, multiple)), rise), 0)) AS bought"
            ),
            expr(
                "sum(greatest(coalesce(former_weight * (1 - multiple), -rise), 0)) AS sold"
            ),
        )
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            *(
                max_by(name, "last_held").alias(name)
                for name in _RETAINED_STOCK_COLUMNS
            ),
            F.max("last_held").alias("last_held"),
            F.sum("stocks").alias("all_stocks"),
            exact_sum("weight").alias("all_weight"),
        )
    )
