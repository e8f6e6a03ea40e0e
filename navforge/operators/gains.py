"""Realised gains on redemptions, using first-in, first-out (FIFO) lot matching.

Number the units of a position in purchase order. Each day's purchases then cover an interval of these numbers,
and so do each day's redemptions. Sorting the upper boundaries of all intervals splits them into lots that have
one purchase and one redemption each. This avoids joining purchases to redemptions, and a position has no more lots
than transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from navforge.functions.classes import signed_amount
from navforge.functions.money import exact_sum
from navforge.operators.investors import POSITION_KEY
from navforge.operators.joins import join_nearest_price

# Boundaries within this relative tolerance differ only by floating-point error, and have no lot between them.
_BOUNDARY_TOLERANCE = 1e-12

# A gain is long-term if its units were held for more than this many days.
LONG_TERM_DAYS = 365


def compute_realised_gains(
    transactions: DataFrame, prices: DataFrame, long_term_days: int = LONG_TERM_DAYS
) -> DataFrame:
    """Compute the units, cost and realised gain per investor, fund, purchase date and redemption date.

    Transactions use the fund's nearest price, so a fund without prices has no rows. A day's purchases are applied
    before its redemptions. Units redeemed in excess of the balance have no cost basis, and are not matched, even
    to later purchases. Units are not rounded, so the costs of a fully redeemed position sum to the amount paid.
    """
    lots = _match_fifo_lots(
        _with_cumulative_units(_aggregate_daily_units(transactions, prices))
    )
    units = col("units")
    days_held = datediff("sale.date", "purchase.date")
    return lots.select(
        *POSITION_KEY,
        col("purchase.date").alias("purchase_date"),
        col("sale.date").alias("redemption_date"),
        units,
        (units * col("purchase.nav")).alias("cost_inr"),
        (units * (col("sale.nav") - col("purchase.nav"))).alias("gain_inr"),
        days_held.alias("days_held"),
        (days_held > long_term_days).alias("long_term"),
    )


def _aggregate_daily_units(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum the units purchased (``bought``) and requested for redemption (``asked``) per position and day.

    This limits every position, even a pooled account, to one row per day.
    """
    amounts = {
        "bought": greatest(signed_amount(), lit(0.0)),
        "asked": greatest(-signed_amount(), lit(0.0)),
    }
    return (
        join_nearest_price(
            transactions.filter("investor_id IS NOT NULL"), prices, "transaction_date"
        )
        .filter("nav IS NOT NULL")
        .withColumns(amounts)
        .groupBy(*POSITION_KEY, col("transaction_date").alias("date"), "nav")
        .agg(*((exact_sum(name) / col("nav")).alias(name) for name in amounts))
    )


def _with_cumulative_units(daily_units: DataFrame) -> DataFrame:
    """Add the running totals ``bought_so_far`` and ``sold_so_far``, with the latter capped at the former.

    ``sold_so_far`` restarts from ``bought_so_far`` whenever the position is fully redeemed. It is computed without
    subtraction, so rounding cannot make it decrease, which would assign a lot to a later redemption.
    """
    running_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = daily_units.withColumns(
        {
            f"{name}_so_far": F.sum(name).over(running_window)
            for name in ("bought", "asked")
        }
    )
    excess = col("asked_so_far") - col("bought_so_far")
    is_full_redemption = (
        (col("asked") > 0)
        & (excess >= 0)
        & (excess == F.max(excess).over(running_window))
    )
    segmented = totals.withColumn("sells_out", is_full_redemption).withColumn(
        "spell", count_if("sells_out").over(running_window)
    )
    segment_window = running_window.partitionBy(*POSITION_KEY, "spell")
    cumulative_sold = F.sum(expr("if(sells_out, bought_so_far, asked)")).over(
        segment_window
    )
    return segmented.withColumn("sold_so_far", least(cumulative_sold, "bought_so_far"))


def _match_fifo_lots(daily_units: DataFrame) -> DataFrame:
    """Return the ``units`` between adjacent boundaries, with the earliest ``purchase`` and ``sale`` that cover them."""
    trade = struct("date", "nav")
    is_sale = col("side") == "sold_so_far"
    boundaries = daily_units.unpivot(
        [*POSITION_KEY, "date", "nav", "bought", "asked"],
        ["bought_so_far", "sold_so_far"],
        "side",
        "end",
    )
    descending_window = Window.partitionBy(*POSITION_KEY).orderBy(
        desc("end"), desc("date"), "side"
    )
    fill_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        boundaries.filter(when(is_sale, col("asked")).otherwise(col("bought")) > 0)
        .select(
            *POSITION_KEY,
            last(when(~is_sale, trade), ignorenulls=True)
            .over(fill_window)
            .alias("purchase"),
            last(when(is_sale, trade), ignorenulls=True)
            .over(fill_window)
            .alias("sale"),
            (col("end") - lead("end", default=0.0).over(descending_window)).alias(
                "units"
            ),
            "end",
        )
        .filter(f"sale IS NOT NULL AND units > {_BOUNDARY_TOLERANCE} * end")
    )
