"""Per-fund CAGR, risk ratios, alpha/beta and drawdown.

Each metric group is a list of aggregate expressions. The individual operators compute one group, while
``compute_fund_metrics`` combines them all in a single aggregation with one pass over the prices. Values are
unrounded fractions, and null where a fund has insufficient history.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    last_day,
    lead,
    max_by,
    min_by,
    regr_count,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    year,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.functions.dates import years_before, years_between
from navforge.operators.joins import join_nearest_price
from navforge.operators.series import (
    daily_returns,
    with_drawdown,
    history_window,
    expanding_window,
    get_index_returns,
    broadcast_join_by_date,
    full_history_window,
)
from navforge.runtime import materialize

CAGR_HORIZONS = (1, 3, 5)

# Periods of this many years or fewer are too short to annualize.
MIN_CAGR_YEARS = 0.1

# Replaces a zero standard deviation in the Sharpe ratio to avoid division by zero.
MIN_STDDEV = 1e-6


def cagr(prices: DataFrame, horizons: Sequence[int] = CAGR_HORIZONS) -> DataFrame:
    """Compute the compound annual growth rate per horizon for each fund with at least two prices.

    Each period ends at the fund's latest price and starts at the price nearest to ``horizon`` calendar years
    earlier. A fund with a shorter history therefore starts at its first price.
    """
    return _aggregate_per_fund(
        _with_last_date(prices), _cagr_aggregates(tuple(horizons)), min_prices=2
    )


def compute_risk_ratios(
    returns: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute annualized return, volatility and downside deviation, and the Sharpe and Sortino ratios.

    Funds with fewer than ``assumptions.min_returns`` returns are excluded.
    """
    return _aggregate_per_fund(
        returns,
        _risk_ratio_aggregates(assumptions),
        min_prices=assumptions.min_returns + 1,
    )


def compute_alpha_beta(
    returns: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Regress each fund's returns on market returns (OLS): ``beta`` is the slope, ``alpha`` the annualized intercept.

    Fund and market returns are computed on their own calendars and then joined on date.
    """
    return _aggregate_per_fund(
        with_market_return(returns, benchmarks, assumptions), market_line(assumptions)
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute the maximum drawdown and its earliest peak and trough dates for each fund with at least two prices."""
    return _aggregate_per_fund(
        _with_drawdown_columns(prices), _max_drawdown_aggregates(), min_prices=2
    )


def compute_fund_metrics(
    prices: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute all metrics, ``price_count`` and ``last_date`` for each fund with prices, in one shuffle and sort."""
    daily_df = with_market_return(
        _with_drawdown_columns(_with_last_date(daily_returns(prices))),
        benchmarks,
        assumptions,
    )
    return daily_df.groupBy("amfi_code").agg(
        count("*").alias("price_count"),
        F.max("date").alias("last_date"),
        *_cagr_aggregates(CAGR_HORIZONS),
        *_risk_ratio_aggregates(assumptions),
        *market_line(assumptions),
        *_max_drawdown_aggregates(),
    )


def compute_year_end_metrics(
    prices: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the metrics as of the end of each ``year`` in which a fund has a price.

    Returns and drawdowns never depend on later prices, so they are computed once. Each daily row is then
    exploded to its own year and the fund's later years, within the fund's existing partition.
    """
    is_year_end = ~year(lead("date").over(history_window())).eqNullSafe(year("date"))
    daily_df = with_drawdown(
        daily_returns(prices).withColumn("year_end", when(is_year_end, col("date")))
    )
    daily_df = daily_df.withColumn(
        "year_ends", collect_list("year_end").over(full_history_window())
    )
    return (
        with_market_return(daily_df, benchmarks, assumptions)
        .withColumn("last_date", explode("year_ends"))
        .filter("date <= last_date")
        .groupBy("amfi_code", year("last_date").alias("year"))
        .agg(
            *_cagr_aggregates(CAGR_HORIZONS),
            *_risk_ratio_aggregates(assumptions),
            *market_line(assumptions),
            _max_drawdown_aggregates()[0],
        )
    )


def compute_month_end_metrics(
    prices: DataFrame,
    benchmarks: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each fund's last ``date`` and ``nav`` per month, with the default scoring metrics as of that date.

    The metrics are running aggregates over the fund's history, so the cost does not grow with the number of months.
    """
    window = expanding_window()
    return_col = "daily_return"
    regression_cols = ("daily_return", "index_return")
    sharpe = sharpe_ratio(
        avg(return_col).over(window), stddev_samp(return_col).over(window), assumptions
    )
    alpha = regr_intercept(*regression_cols).over(window) * assumptions.trading_days
    running_cols = {
        "sharpe_ratio": when(
            count(return_col).over(window) >= assumptions.min_returns, sharpe
        ),
        "alpha": when(
            regr_count(*regression_cols).over(window) >= assumptions.min_returns, alpha
        ),
        "max_drawdown": when(
            col(return_col).isNotNull(), F.min("drawdown").over(window)
        ),
        "ends_month": ~last_day(lead("date").over(history_window())).eqNullSafe(
            last_day("date")
        ),
    }
    daily_df = with_market_return(
        with_drawdown(daily_returns(prices)), benchmarks, assumptions
    ).withColumns(running_cols)
    month_end_df = daily_df.filter("ends_month").withColumn(
        "target", years_before(col("date"), 3)
    )
    with_start_price_df = join_nearest_price(
        materialize(month_end_df.withColumnRenamed("nav", "last_nav")), prices, "target"
    )
    cagr_3y = _cagr(
        col("last_nav") / col("nav"), years_between(col("nav_date"), col("date"))
    )
    return with_start_price_df.withColumns(
        {"cagr_3y": cagr_3y, "nav": col("last_nav")}
    ).select(
        "amfi_code", "date", "nav", "cagr_3y", "sharpe_ratio", "alpha", "max_drawdown"
    )


def sharpe_ratio(mean: Column, stddev: Column, assumptions: Assumptions) -> Column:
    """Compute the annualized Sharpe ratio from the mean and standard deviation of daily returns."""
    divisor = when(stddev == 0, MIN_STDDEV).otherwise(stddev)
    return (mean - assumptions.daily_risk_free) / divisor * assumptions.root_days


def with_market_return(
    returns: DataFrame, benchmarks: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Left join the market's ``index_return`` on date; it is null on dates without a market return."""
    market_returns = get_index_returns(benchmarks, assumptions.market_index).select(
        "date", "index_return"
    )
    return broadcast_join_by_date(returns, market_returns, "left")


@cache
def market_line(assumptions: Assumptions) -> tuple[Column, ...]:
    """Return the ``alpha`` and ``beta`` aggregate expressions for the output of ``with_market_return``."""
    regression_cols = "daily_return", "index_return"
    has_min_returns = regr_count(*regression_cols) >= assumptions.min_returns
    return _null_unless(
        has_min_returns,
        alpha=regr_intercept(*regression_cols) * assumptions.trading_days,
        beta=regr_slope(*regression_cols),
    )


def _aggregate_per_fund(
    daily_df: DataFrame, aggregates: Sequence[Column], min_prices: int = 1
) -> DataFrame:
    metrics_df = daily_df.groupBy("amfi_code").agg(
        count("*").alias("price_count"), *aggregates
    )
    return metrics_df.filter(col("price_count") >= min_prices).drop("price_count")


def _null_unless(condition: Column, **metrics: Column) -> tuple[Column, ...]:
    return tuple(
        when(condition, metric).alias(name) for name, metric in metrics.items()
    )


def _cagr(growth_factor: Column, years: Column) -> Column:
    return when(years > MIN_CAGR_YEARS, F.pow(growth_factor, 1 / years) - 1)


def _with_last_date(prices: DataFrame) -> DataFrame:
    return prices.withColumn("last_date", F.max("date").over(full_history_window()))


def _with_drawdown_columns(prices: DataFrame) -> DataFrame:
    """Add the drawdown, the date on which the running peak was first reached, and the fund's maximum drawdown."""
    is_new_peak = ~col("running_peak").eqNullSafe(col("earlier_peak"))
    previous_peak = F.max("nav").over(
        history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_drawdown(prices.withColumn("earlier_peak", previous_peak)).withColumns(
        {
            "peak_since": F.max(when(is_new_peak, col("date"))).over(
                expanding_window()
            ),
            "deepest": F.min("drawdown").over(full_history_window()),
        }
    )


@cache
def _cagr_aggregates(horizons: tuple[int, ...]) -> tuple[Column, ...]:
    def build_aggregate(years: int) -> Column:
        # The 0.25-day offset breaks ties between equidistant dates in favor of the earlier one.
        distance = F.abs(datediff("date", years_before(col("last_date"), years)) + 0.25)
        elapsed_years = years_between(min_by("date", distance), F.max("date"))
        growth_factor = max_by("nav", "date") / min_by("nav", distance)
        return _cagr(growth_factor, elapsed_years).alias(f"cagr_{years}y")

    return tuple(map(build_aggregate, horizons))


@cache
def _risk_ratio_aggregates(assumptions: Assumptions) -> tuple[Column, ...]:
    mean = avg("daily_return")
    stddev = stddev_samp("daily_return")
    excess_return = col("daily_return") - assumptions.daily_risk_free
    shortfall = when(excess_return > 0, 0.0).otherwise(excess_return)
    downside_deviation = sqrt(avg(shortfall * shortfall)) * assumptions.root_days
    annualized_return = mean * assumptions.trading_days
    return _null_unless(
        count("daily_return") >= assumptions.min_returns,
        annualized_return=annualized_return,
        annualized_volatility=stddev * assumptions.root_days,
        sharpe_ratio=sharpe_ratio(mean, stddev, assumptions),
        downside_deviation=downside_deviation,
        sortino_ratio=try_divide(
            annualized_return - assumptions.risk_free_rate, downside_deviation
        ),
    )


@cache
def _max_drawdown_aggregates() -> tuple[Column, ...]:
    is_trough = col("drawdown") == col("deepest")
    return _null_unless(
        count("*") >= 2,
        max_drawdown=F.min("drawdown"),
        peak_date=F.min(when(is_trough, col("peak_since"))),
        trough_date=F.min(when(is_trough, col("date"))),
    )
