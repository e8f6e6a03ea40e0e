"""A cube of transactions with exact distinct investor counts.

Spark's built-in cube with a distinct count expands every transaction once per grouping set and shuffles the
expanded rows. But most dimensions describe the investor, and rolling up a dimension that is constant for an
investor cannot double-count that investor. So only the dimensions that vary within an investor are rolled up
per investor, inside one task. The others are rolled up afterwards, on aggregates over many investors.

Sets of dimensions are encoded as bitmasks throughout, with the first dimension as the most significant bit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, first, lit, when, year

from navforge.runtime import get_shuffle_partitions

DIMENSIONS = ("year", "state", "city_tier", "age_group", "transaction_type")


def build_transaction_cube(
    transactions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate transaction counts, distinct investors and amounts for every subset of ``dimensions``.

    ``rolled_up`` is the bitmask of the dimensions that are rolled up in a row.
    """
    bits = {name: 1 << index for index, name in enumerate(reversed(dimensions))}
    transaction_count, investor_count, total_amount = (
        F.sum(name).alias(name)
        for name in ("transaction_count", "investor_count", "total_amount_inr")
    )
    # Pre-aggregate per cell, so that even a pooled account has few rows when it is shuffled to a single task.
    cells = (
        transactions.withColumn("year", year("transaction_date"))
        .groupBy("investor_id", *dimensions)
        .agg(
            count("*").alias("transaction_count"),
            F.sum("amount_inr").alias("total_amount_inr"),
        )
        .repartition(get_shuffle_partitions(transactions.sparkSession), "investor_id")
    )
    return (
        _with_varying_mask(cells, bits)
        .withColumn("rolled_up", lit(0))
        .transform(_expand_grouping_sets, "varying", bits)
        .groupBy("investor_id", "varying", "rolled_up", *dimensions)
        .agg(transaction_count, total_amount)
        .groupBy("varying", "rolled_up", *dimensions)
        .agg(
            transaction_count,
            count("investor_id").alias("investor_count"),
            total_amount,
        )
        .transform(_expand_grouping_sets, "~varying", bits)
        .groupBy("rolled_up", *dimensions)
        .agg(transaction_count, investor_count, total_amount)
    )


def _with_varying_mask(cells: DataFrame, bits: Mapping[str, int]) -> DataFrame:
    """Add ``varying``, the bitmask of the dimensions that have more than one value for the investor."""
    investor_window = Window.partitionBy("investor_id")
    diff_bits = (
        when(col(name).eqNullSafe(first(name).over(investor_window)), 0).otherwise(bit)
        for name, bit in bits.items()
    )
    return cells.withColumn("differs", sum(diff_bits)).withColumn(
        "varying", bit_or("differs").over(investor_window)
    )


def _expand_grouping_sets(
    cells: DataFrame, mask: str, bits: Mapping[str, int]
) -> DataFrame:
    """Expand each row once per subset of the SQL expression ``mask``, with that subset's dimensions rolled up."""
    masked_dimensions = {
        name: expr(f"if(subset & {bit} = 0, `{name}`, NULL)")
        for name, bit in bits.items()
    }
    return (
        cells.withColumn("subset", expr(f"explode(sequence(0, {sum(bits.values())}))"))
        .filter(f"subset & {mask} = subset")
        .withColumns(masked_dimensions | {"rolled_up": expr("rolled_up | subset")})
    )
