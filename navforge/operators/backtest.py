"""Backtest portfolios selected by the fund scorecard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    max_by,
    product,
    trunc,
    try_divide,
    when,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.operators.joins import join_lookup, union_all
from navforge.operators.metrics import compute_month_end_metrics
from navforge.operators.ordering import top_n_per_group
from navforge.operators.scoring import compute_scores
from navforge.operators.series import history_window
from navforge.runtime import materialize


def backtest_scorecard(
    funds: DataFrame,
    prices: DataFrame,
    benchmarks: DataFrame,
    top_n: int = 5,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the mean fund return, market return and cumulative growth (base 100) per holding month and portfolio.

    At each month end except the latest, funds priced in that month are scored on point-in-time data. The ``top_n``
    funds, and the funds of each grade, form equal-weighted portfolios held through the next month. A fund without a
    price in the holding month is kept with a return of 0, which avoids survivorship bias.
    """
    holding_month = add_months(trunc("date", "month"), 1)
    has_next_month_price = (
        trunc(lead("date").over(history_window()), "month") == holding_month
    )
    forward_return = when(
        has_next_month_price, lead("nav").over(history_window()) / col("nav") - 1
    ).otherwise(0.0)
    metrics = compute_month_end_metrics(prices, benchmarks, assumptions).withColumns(
        {"month_date": holding_month, "gain": forward_return}
    )
    metrics = materialize(
        metrics.join(funds.select("amfi_code", "expense_ratio_pct"), "amfi_code")
    )
    metrics = metrics.filter(
        col("month_date") < metrics.agg(F.max("month_date")).first()[0]
    )

    join_keys = ["month_date", "amfi_code"]
    scores = materialize(
        compute_scores(metrics, ["month_date"], assumptions).join(
            metrics.select(*join_keys, "gain"), join_keys
        )
    )
    valid_scores = scores.dropna(subset="composite_score")
    top_funds = top_n_per_group(
        valid_scores, "month_date", [desc("composite_score"), "amfi_code"], top_n
    )
    constituents = union_all(
        [scores, top_funds.withColumn("grade", lit(f"Top{top_n}"))]
    )
    portfolio_returns = constituents.groupBy(
        "month_date", col("grade").alias("portfolio")
    ).agg(count("*").alias("fund_count"), avg("gain").alias("month_return"))
    market_returns = _compute_monthly_index_returns(
        benchmarks.filter(col("index_name") == assumptions.market_index), scores
    )
    growth = 100 * product(1 + col("month_return")).over(
        Window.partitionBy("portfolio").orderBy("month_date")
    )
    return join_lookup(portfolio_returns, market_returns, "month_date").withColumn(
        "growth", growth
    )


def _compute_monthly_index_returns(closes: DataFrame, months: DataFrame) -> DataFrame:
    """Compute the close-to-close index return for each ``month_date``, forward-filling months without a close."""
    valid_closes = closes.dropna(subset="close_value").withColumn(
        "month_date", trunc("date", "month")
    )
    by_month = union_all([valid_closes, months.select("month_date")]).groupBy(
        "month_date"
    )
    previous_close = expr("lag(close) IGNORE NULLS").over(Window.orderBy("month_date"))
    return by_month.agg(max_by("close_value", "date").alias("close")).select(
        "month_date",
        (try_divide(coalesce("close", previous_close), previous_close) - 1).alias(
            "index_return"
        ),
    )
