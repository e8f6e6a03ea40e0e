"""Daily time series operators for funds and indices: returns, forward-filled prices and drawdowns.

The fund operators share the same window partitioning and ordering, so chaining them needs only one shuffle and sort.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    expr,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)


def history_window(key: str = "amfi_code") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date."""
    return Window.partitionBy(key).orderBy("date")


def expanding_window(key: str = "amfi_code") -> WindowSpec:
    """Return a window from the first row of a series to the current row."""
    return history_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window(key: str = "amfi_code") -> WindowSpec:
    """Return a window over an entire series, ordered so that it shares a sort with the other two windows."""
    return history_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def pct_change(column: str, key: str = "amfi_code") -> Column:
    """Return the fractional change from the previous row, ignoring date gaps; null if that value is missing or zero."""
    return try_divide(column, lag(column).over(history_window(key))) - 1


def last_non_null(column: Column | str, key: str = "amfi_code") -> Column:
    """Return the latest non-null value in the series, up to and including the current row."""
    return last(column, ignorenulls=True).over(expanding_window(key))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Add ``daily_return``, the simple return since the fund's previous price, as a fraction."""
    return prices.withColumn("daily_return", pct_change("nav"))


def with_return_check(returns: DataFrame) -> DataFrame:
    """Add the ``is_sound`` validity flag: the return must be null on the fund's first day and non-null afterwards."""
    is_first = row_number().over(history_window()) == 1
    return returns.withColumn("is_sound", is_first == col("daily_return").isNull())


def forward_fill(prices: DataFrame) -> DataFrame:
    """Forward-fill null ``nav`` values per fund, recording the date of the price used in ``source_date``."""
    source_date = last_non_null(when(col("nav").isNotNull(), col("date")))
    filled_df = prices.select(
        "amfi_code",
        "date",
        last_non_null("nav").alias("nav"),
        source_date.alias("source_date"),
    )
    return filled_df.withColumn("filled", expr("coalesce(source_date < date, false)"))


def compute_benchmark_returns(benchmarks: DataFrame) -> DataFrame:
    """Compute the daily returns of each index on its own calendar.

    A missing close is forward-filled, so its return is 0 and the next close reflects the full change.
    """
    filled_df = benchmarks.select(
        "index_name",
        "date",
        "close_value",
        last_non_null("close_value", "index_name").alias("filled_close"),
    )
    return filled_df.withColumn(
        "index_return", pct_change("filled_close", "index_name")
    )


def get_index_returns(benchmarks: DataFrame, index_name: str) -> DataFrame:
    """Return the output of ``compute_benchmark_returns`` for a single index."""
    return compute_benchmark_returns(benchmarks.filter(col("index_name") == index_name))


def pivot_index_returns(benchmarks: DataFrame, indices: Mapping[str, str]) -> DataFrame:
    """Pivot index returns to one row per date. ``indices`` maps output column names to index names."""
    name_col = col("index_name")
    return_col = col("index_return")
    agg_exprs = [
        F.max(when(name_col == index, return_col)).alias(column)
        for column, index in indices.items()
    ]
    return (
        compute_benchmark_returns(benchmarks.filter(name_col.isin(*indices.values())))
        .groupBy("date")
        .agg(*agg_exprs)
    )


def broadcast_join_by_date(
    df: DataFrame, daily_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``daily_df``, a narrow table with at most one row per ``date``, to avoid shuffling ``df``.

    The broadcast is safe at any scale because the number of dates is bounded: typically a few thousand, and
    3.7 million for all days of the years 1 to 9999.
    """
    return df.join(broadcast(daily_df), "date", how)


def number_distinct_dates(df: DataFrame) -> DataFrame:
    """Assign each distinct ``date`` a zero-based ``step``. The date count is bounded, so one partition is enough."""
    return (
        df.select("date")
        .distinct()
        .withColumn("step", row_number().over(Window.orderBy("date")) - 1)
    )


def with_drawdown(prices: DataFrame) -> DataFrame:
    """Add the fund's ``running_peak`` and its ``drawdown`` from that peak, as a non-positive fraction."""
    with_peak_df = prices.withColumn(
        "running_peak", F.max("nav").over(expanding_window())
    )
    return with_peak_df.withColumn("drawdown", expr("nav / running_peak - 1"))


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return one row per contiguous period a fund spent below a previous peak, with its depth and recovery date."""
    drawdowns = with_drawdown(prices).withColumns(
        {
            "peak_date": F.max(expr("if(nav = running_peak, date, NULL)")).over(
                expanding_window()
            ),
            "next_date": lead("date").over(history_window()),
        }
    )
    episodes = (
        drawdowns.filter("nav < running_peak")
        .groupBy("amfi_code", "peak_date")
        .agg(
            F.min(struct("nav", "date"))["date"].alias("trough_date"),
            max_by("next_date", "date").alias("recovery_date"),
            F.min("drawdown").alias("depth"),
            F.max("date").alias("last_date"),
        )
    )
    duration_days = datediff(coalesce("recovery_date", "last_date"), "peak_date")
    return episodes.withColumn("days_under_water", duration_days).drop("last_date")
