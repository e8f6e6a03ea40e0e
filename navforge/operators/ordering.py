"""Exact row numbers, ranks and quantiles over groups too large for one task.

A window function sorts each group in a single task. These operators range-partition the data, process each
partition independently, and offset the results by the sizes of the preceding partitions. They read their input
more than once, so it must be deterministic. ``by`` names low-cardinality, non-null grouping columns, such as
metric or year; for many small groups, use a plain window function.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    lit,
    median,
    percentile,
    rank,
    spark_partition_id,
    when,
)

from navforge.operators.joins import join_lookup
from navforge.runtime import (
    materialize,
    row_index_in_partition,
    create_small_df,
    spread,
)

# A group of up to this many rows is sorted by a single task.
ROWS_PER_TASK = 500_000

_SKETCH_RELATIVE_ERROR = 0.001


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ascending by ``order_by``, which should be a unique key.

    The rows are globally sorted and materialized with that partitioning, so a retried task sees the same
    rows in its partition.
    """
    position_cols = {"_range": spark_partition_id(), "_place": row_index_in_partition()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    offsets = compute_range_offsets(sorted_df, lit(1))
    row_number = col("_offset") + col("_place") + start
    return sorted_df.join(offsets, "_range").select(
        row_number.alias(output_col), *df.columns
    )


def key_block(key: str) -> Column:
    """Return the ID of the block of consecutive keys within which ``add_row_numbers_by_key`` sorts a row."""
    return expr(f"`{key}` div {ROWS_PER_TASK // 2}")


def add_row_numbers_by_key(
    df: DataFrame, key: str, output_col: str, block_sizes: DataFrame | None = None
) -> DataFrame:
    """Like ``add_row_numbers`` for a unique integer ``key``, shuffling the rows once without materializing them.

    A block of N consecutive keys holds at most N rows, regardless of key distribution. Only the block sizes,
    counted in a pass over the key column, therefore need a global sort. To skip that pass, provide
    ``block_sizes``: each ``key_block`` with its row count.
    """
    blocked_df = df.withColumn("_block", key_block(key))
    block_counts = (
        blocked_df.groupBy("_block").count() if block_sizes is None else block_sizes
    ).toDF("_block", "ties")
    block_offsets = _with_cumulative_count(block_counts, "_block", by=()).select(
        "_block", col("before").alias("_before")
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(key))
    numbered_df = spread(blocked_df, ["_block"]).withColumn("_place", row_number)
    return numbered_df.join(block_offsets, "_block").select(
        (col("_before") + col("_place")).alias(output_col), *df.columns
    )


def top_n_per_group(
    df: DataFrame, by: str, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def with_percentile_rank(
    df: DataFrame, value: str, by: Sequence[str], group_size: int
) -> DataFrame:
    """Add ``percentile``: the value's ascending rank divided by the group's non-null count.

    Ties get their average rank, which neither ``percent_rank`` nor ``cume_dist`` provides. Nulls are not ranked.
    Here and below, ``group_size`` is an upper bound on rows per group and determines whether one task is enough.
    """
    if group_size <= ROWS_PER_TASK:
        window = Window.partitionBy(*by).orderBy(col(value).asc_nulls_last())
        min_rank = rank().over(window)
        max_rank = F.count(value).over(window)
        total = F.count(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return df.withColumn(
            "percentile",
            when(col(value).isNotNull(), (min_rank + max_rank) / 2 / total),
        )
    ranks = _rank_distinct_values(df, value, by).selectExpr(
        *by, value, "(before + (ties + 1) / 2) / total AS percentile"
    )
    return join_lookup(df, ranks, [*by, value], "left").select(
        *df.columns, "percentile"
    )


def fill_with_median(
    df: DataFrame, value: str, by: Sequence[str], group_size: int
) -> DataFrame:
    """Fill nulls in ``value`` with the exact median of their group."""
    if group_size <= ROWS_PER_TASK:
        return df.withColumn(
            value, coalesce(value, median(value).over(Window.partitionBy(*by)))
        )
    with_median_df = join_lookup(
        df, compute_group_quantiles(df, value, [0.5], by, group_size), by, "left"
    )
    return with_median_df.withColumn(
        value, coalesce(value, get("quantiles", 0))
    ).select(*df.columns)


def compute_group_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str],
    group_size: int,
) -> DataFrame:
    """Compute a linearly interpolated ``quantiles`` array for each group with at least one non-null value."""
    if group_size <= ROWS_PER_TASK:
        quantiles = percentile(value, list(probabilities))
        return df.dropna(subset=value).groupBy(*by).agg(quantiles.alias("quantiles"))

    def value_at(position: Column) -> Column:
        return F.max(when(col("before") <= position, col(value)))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        fraction = F.max(position % 1)
        return when(low == high, low).otherwise((1 - fraction) * low + fraction * high)

    quantiles = array(*map(interpolate_quantile, probabilities))
    return (
        _rank_distinct_values(df, value, by)
        .groupBy(*by)
        .agg(quantiles.alias("quantiles"))
    )


def compute_global_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], count: int
) -> list[float]:
    """Compute exact quantiles of a column with ``count`` values, at ascending ``probabilities``, without a full sort.

    An approximate quantile sketch gives an interval around each quantile. Clamping values outside the intervals
    to an interval bound preserves the order statistics inside them, and cuts the number of distinct values to a
    few thousandths of ``count``.
    """
    margin = 2 * _SKETCH_RELATIVE_ERROR + 3 / count
    bound_probabilities = [
        min(max(probability + delta, 0.0), 1.0)
        for probability in probabilities
        for delta in (-margin, margin)
    ]
    bounds = df.approxQuantile(value, bound_probabilities, _SKETCH_RELATIVE_ERROR)
    intervals = zip(bounds[::2], bounds[1::2])
    value_col = col(value)
    clamp_exprs = [
        when(value_col <= high, greatest(value_col, lit(low)))
        for low, high in intervals
    ]
    clamped_df = df.dropna(subset=value).select(
        coalesce(*clamp_exprs, lit(bounds[-1])).alias(value)
    )
    max_distinct = math.ceil(
        len(bound_probabilities) * (margin + _SKETCH_RELATIVE_ERROR) * count
    )
    return (
        compute_group_quantiles(clamped_df, value, probabilities, (), max_distinct)
        .first()
        .quantiles
    )


def _rank_distinct_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Rank distinct values, with their frequency in ``ties``. Aggregating first avoids skew from frequent values."""
    value_counts = (
        df.dropna(subset=value).groupBy(*by, value).agg(F.count("*").alias("ties"))
    )
    return _with_cumulative_count(value_counts, value, by)


def _with_cumulative_count(
    counts: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    """Add ``before``, the sum of ``ties`` over the group's lower values, and ``total``, the sum over the whole group."""
    partitioned_df = materialize(
        counts.repartitionByRange(*by, value).withColumn("_range", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(
            compute_range_offsets(partitioned_df, col("ties"), by), ["_range", *by]
        )
        .withColumn(
            "before", col("_offset") + F.sum("ties").over(running_window) - col("ties")
        )
        .drop("_range", "_offset")
    )


def compute_range_offsets(
    partitioned_df: DataFrame, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``_offset`` (group weight in preceding partitions) and ``total`` weight per range partition and group.

    There is only about one row per partition plus one per group, so they are summed on the driver and broadcast.
    """
    sizes = partitioned_df.groupBy("_range", *by).agg(F.sum(weight).alias("_offset"))
    totals, offsets = Counter(), []
    for partition_id, *group, size in sorted(sizes.collect()):
        offsets.append((partition_id, tuple(group), totals[tuple(group)]))
        totals[tuple(group)] += size
    rows = [
        (partition_id, *group, offset, totals[group])
        for partition_id, group, offset in offsets
    ]
    return broadcast(
        create_small_df(
            partitioned_df.sparkSession, rows, f"{sizes.schema.toDDL()}, total bigint"
        )
    )
