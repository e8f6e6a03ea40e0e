"""Per-fund risk analytics: tail risk, rolling metrics and market sensitivity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    kurtosis,
    lag,
    lit,
    log,
    regr_count,
    regr_slope,
    regr_sxx,
    regr_syy,
    row_number,
    skewness,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.functions.classes import risk_profile
from navforge.functions.statistics import correlation
from navforge.functions.text import map_labels
from navforge.operators.metrics import market_line, sharpe_ratio, with_market_return
from navforge.operators.series import (
    pct_change,
    history_window,
    expanding_window,
    get_index_returns,
    broadcast_join_by_date,
)

# Standard normal z-scores, keyed by upper-tail probability in percent.
NORMAL_Z_SCORES = {5: 1.644854, 1: 2.326348}

# The Jarque-Bera statistic above which normality is rejected at the 5% level.
JARQUE_BERA_CRITICAL_VALUE = 5.991

# The market is in the stress regime while it is below this fraction of its running peak.
STRESS_THRESHOLD = 0.9


def compute_log_return_moments(
    prices: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the first four moments of each fund's daily log returns and the Jarque-Bera normality test."""
    log_returns = prices.withColumn(
        "log_return", log(col("nav") / lag("nav").over(history_window()))
    )
    moments = log_returns.groupBy("amfi_code").agg(
        count("log_return").alias("return_count"),
        avg("log_return").alias("mean_log_return"),
        stddev_samp("log_return").alias("std_log_return"),
        skewness("log_return").alias("skewness"),
        kurtosis("log_return").alias("excess_kurtosis"),
    )
    return (
        moments.filter(col("return_count") >= assumptions.min_returns)
        .withColumn(
            "jarque_bera",
            expr("return_count / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4)"),
        )
        .withColumn("normal_rejected", col("jarque_bera") > JARQUE_BERA_CRITICAL_VALUE)
    )


def compute_value_at_risk(
    returns: DataFrame,
    z_scores: Mapping[int, float] = NORMAL_Z_SCORES,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute one-day historical VaR, parametric (normal) VaR and expected shortfall per fund and tail probability.

    Losses are positive fractions. ``normal_breaches`` backtests the parametric VaR by counting the days on which
    the loss exceeded it.
    """
    rank_window = Window.partitionBy("amfi_code").orderBy("daily_return")
    fund_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_returns = returns.dropna(subset="daily_return").select(
        "amfi_code",
        "daily_return",
        (row_number().over(rank_window) - 1).alias("worse_days"),
        count("*").over(fund_window).alias("days"),
        avg("daily_return").over(fund_window).alias("mean"),
        stddev_samp("daily_return").over(fund_window).alias("deviation"),
    )
    tail_loss = expr("if(worse_days * 100L < days * tail_pct, 0 - daily_return, NULL)")
    return (
        ranked_returns.filter(col("days") >= assumptions.min_returns)
        .withColumn("tail_pct", explode(lit(list(z_scores))))
        .withColumn(
            "normal_loss",
            map_labels(col("tail_pct"), z_scores) * col("deviation") - col("mean"),
        )
        .groupBy("amfi_code", "tail_pct")
        .agg(
            F.min(tail_loss).alias("historical_var"),
            greatest(avg(tail_loss), F.min(tail_loss)).alias("expected_shortfall"),
            F.max("normal_loss").alias("normal_var"),
            expr("count_if(daily_return < -normal_loss)").alias("normal_breaches"),
        )
    )


def rolling_risk(
    prices: DataFrame, period: int = 252, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute return, volatility and Sharpe ratio over the trailing ``period`` returns, per fund and day.

    A sliding window frame would re-aggregate the whole period for every row, and differences of cumulative sums
    lose all precision after one extreme price. Instead, the returns are split into blocks of ``period`` rows.
    Each rolling window is then a suffix of one block plus a prefix of the next, and their moments are merged (Chan,
    Golub and LeVeque, 1979). This costs O(1) per row, and returns outside a window cannot affect its metrics.
    """
    indexed_returns = prices.select(
        "amfi_code",
        "date",
        pct_change("nav").alias("daily_return"),
        (col("nav") / lag("nav", period).over(history_window()) - 1).alias(
            "trailing_return"
        ),
        (row_number().over(history_window()) - 2).alias("step"),
    )
    block_window = Window.partitionBy("amfi_code", "block")
    prefix_window = block_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_moments = (
        indexed_returns.filter("step >= 0")
        .withColumn("block", floor(col("step") / period))
        .withColumns(
            {
                f"{part}_{name}": agg_func("daily_return").over(window)
                for part, window in (("head", prefix_window), ("rest", suffix_window))
                for name, agg_func in (("mean", avg), ("variance", var_pop))
            }
        )
        .withColumns(
            {
                f"tail_{name}": coalesce(
                    lag(f"rest_{name}", period).over(history_window()), lit(0.0)
                )
                for name in ("mean", "variance")
            }
        )
    )
    head_weight = (col("step") % period + 1) / period
    mean = head_weight * col("head_mean") + (1 - head_weight) * col("tail_mean")
    within_variance = head_weight * col("head_variance") + (1 - head_weight) * col(
        "tail_variance"
    )
    between_variance = (
        head_weight * (1 - head_weight) * F.pow(col("head_mean") - col("tail_mean"), 2)
    )
    moments = partial_moments.dropna(subset="trailing_return").withColumns(
        {
            "mean": mean,
            "deviation": sqrt(
                (within_variance + between_variance) * period / (period - 1)
            ),
        }
    )
    # Means of identical returns can differ by floating-point error, which must not be reported as volatility.
    stddev = expr("if(deviation < abs(mean) * 1e-13, 0, deviation)")
    return moments.select(
        "amfi_code",
        "date",
        "trailing_return",
        (stddev * assumptions.root_days).alias("volatility"),
        sharpe_ratio(col("mean"), stddev, assumptions).alias("sharpe_ratio"),
    )


def compute_beta_risk_profiles(
    returns: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Regress each fund's returns on the market's, and return alpha, beta, goodness of fit and risk profile."""
    return_columns = "daily_return", "index_return"
    regressions = (
        with_market_return(returns, benchmarks, assumptions)
        .groupBy("amfi_code")
        .agg(
            regr_count(*return_columns).alias("pair_count"),
            *market_line(assumptions),
            regr_sxx(*return_columns).alias("market_squares"),
            regr_syy(*return_columns).alias("fund_squares"),
        )
        .dropna(subset="beta")
    )
    explained_ss = "least(beta * beta * market_squares, fund_squares)"
    return regressions.select(
        "amfi_code",
        "pair_count",
        "alpha",
        "beta",
        expr(f"try_divide({explained_ss}, fund_squares) AS r_squared"),
        expr(
            f"sqrt(try_divide(fund_squares - {explained_ss}, (pair_count - 2) * market_squares)) AS beta_std_error"
        ),
        risk_profile(col("alpha"), col("beta")).alias("risk_profile"),
    )


def compute_stress_correlation(
    returns: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each fund's market correlation and beta, separately for the calm and stress regimes."""
    running_peak = F.max("filled_close").over(expanding_window("index_name"))
    regime = when(
        col("filled_close") < STRESS_THRESHOLD * running_peak, "stress"
    ).otherwise("calm")
    market_returns = get_index_returns(benchmarks, assumptions.market_index).select(
        "date", "index_return", regime.alias("regime")
    )
    return_columns = ["daily_return", "index_return"]
    return (
        broadcast_join_by_date(returns, market_returns)
        .dropna(subset=return_columns)
        .groupBy("amfi_code", "regime")
        .agg(
            count("*").alias("pair_count"),
            avg("daily_return").alias("mean_return"),
            correlation(*return_columns).alias("correlation"),
            regr_slope(*return_columns).alias("beta"),
        )
        .filter(col("pair_count") >= assumptions.min_returns)
    )


def compute_capture_ratios(
    returns: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute capture ratios: each fund's mean return divided by the market's, for up-market and down-market days.

    A fund whose upside capture exceeds its downside capture performs better than its beta alone suggests.
    """
    paired_returns = with_market_return(returns, benchmarks, assumptions).filter(
        "daily_return IS NOT NULL AND index_return <> 0"
    )
    return (
        paired_returns.groupBy(
            "amfi_code", expr("if(index_return > 0, 'up', 'down') AS market_move")
        )
        .agg(
            count("*").alias("day_count"),
            expr("sum(daily_return) / sum(index_return) AS capture_ratio"),
        )
        .filter(col("day_count") >= assumptions.min_returns)
    )


def compute_own_benchmark_tracking(
    prices: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each fund's active return, tracking error and information ratio against its declared benchmark.

    Fund and index returns are computed after joining on date, so both cover the same intervals.
    """
    fund_benchmarks = funds.select("amfi_code", "benchmark")
    index_closes = benchmarks.filter("close_value > 0").withColumnRenamed(
        "index_name", "benchmark"
    )
    active_return_stats = (
        prices.join(fund_benchmarks, "amfi_code")
        .join(index_closes, ["benchmark", "date"])
        .withColumn("active", pct_change("nav") - pct_change("close_value"))
        .groupBy("amfi_code")
        .agg(
            count("active").alias("day_count"),
            avg("active").alias("mean"),
            stddev_samp("active").alias("spread"),
        )
    )
    has_min_returns = col("day_count") >= assumptions.min_returns
    return (
        fund_benchmarks.join(active_return_stats, "amfi_code", "left")
        .fillna({"day_count": 0})
        .withColumn(
            "active_return_pct",
            when(has_min_returns, col("mean") * assumptions.trading_days * 100),
        )
        .withColumn(
            "tracking_error_pct",
            when(has_min_returns, col("spread") * assumptions.root_days * 100),
        )
        .withColumn(
            "information_ratio", try_divide("active_return_pct", "tracking_error_pct")
        )
        .drop("mean", "spread")
    )
