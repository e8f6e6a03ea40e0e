"""Exact candidate pair generation for portfolio overlap in large fund houses, using prefix filtering.

Sort a fund house's stocks by ascending holder count. The overlap of two funds is bounded by the remaining weight of
either fund from their first common stock onward. A fund therefore only needs to be matched on the stocks where its
remaining weight reaches the threshold, which are its rarest ones. These stocks are hashed to small shards, and funds
are compared only within a shard.

Both strategies take one row per fund with ``fund_house``, ``stocks`` and ``weights``. They replicate the row to each
of its shards, adding ``shard`` and the fund's ``earlier_shards`` so that a pair is counted only in its first shard.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from navforge.operators.joins import join_lookup
from navforge.runtime import materialize_as_parquet

_STOCK_KEY = ["fund_house", "stock"]

# Allows for rounding error in sums of weights.
_TOLERANCE_FACTOR = 1 + 1e-6

# Approximate cost of comparing a pair in a small shard, relative to a large tile.
_SHARD_OVERHEAD = 4


def shard_by_fund_house(portfolios: DataFrame) -> DataFrame:
    """Assign a single shard to each fund house."""
    return portfolios.withColumns(
        {"shard": lit(0).cast("long"), "earlier_shards": array().cast("array<long>")}
    )


def find_shared_stocks(portfolios: DataFrame) -> DataFrame:
    """Return one row per fund and ``stock`` that has multiple ``holders`` in the fund house.

    ``left`` is the fund's remaining weight from that stock onward, in rarest-first order.
    """
    holdings = portfolios.selectExpr(
        "fund_house",
        "amfi_code",
        "inline(arrays_zip(stocks, weights)) AS (stock, weight)",
    )
    holder_counts = (
        holdings.groupBy(_STOCK_KEY)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("amfi_code").orderBy(desc("holders"), "stock")
    return materialize_as_parquet(
        join_lookup(holdings, holder_counts, _STOCK_KEY).withColumn(
            "left", F.sum("weight").over(frequency_window)
        )
    )


def shard_by_rare_stock(
    portfolios: DataFrame, shared_stocks: DataFrame, shard_size: int
) -> DataFrame:
    """Co-locate every pair of funds that shares one of ``shared_stocks`` with at most ``shard_size`` holders."""
    return _assign_shards(
        portfolios, shared_stocks.filter(col("holders") <= shard_size), shard_size
    )


def shard_by_prefix_filter(
    portfolios: DataFrame, shared_stocks: DataFrame, shard_size: int
) -> DataFrame:
    """Co-locate every pair whose overlap reaches either fund's threshold, the ``needed`` column of ``shared_stocks``."""
    prefix_stocks = shared_stocks.filter(
        col("left") * _TOLERANCE_FACTOR >= col("needed")
    )
    min_thresholds = prefix_stocks.groupBy(_STOCK_KEY).agg(
        F.min("needed").alias("floor")
    )
    candidate_stocks = join_lookup(shared_stocks, min_thresholds, _STOCK_KEY).filter(
        col("left") * _TOLERANCE_FACTOR >= col("floor")
    )
    return _assign_shards(
        portfolios, materialize_as_parquet(candidate_stocks), shard_size
    )


def _assign_shards(
    portfolios: DataFrame, candidate_stocks: DataFrame, shard_size: int
) -> DataFrame:
    """Hash candidate stocks to shards, falling back to one shard for fund houses where comparing all pairs is cheaper."""
    shard_counts = candidate_stocks.groupBy("fund_house").agg(
        ceil(count("*") / shard_size).alias("count")
    )
    shard_ids = sort_array(collect_set(pmod(xxhash64("stock"), "count"))).alias(
        "shards"
    )
    fund_shards = materialize_as_parquet(
        join_lookup(candidate_stocks, shard_counts, "fund_house")
        .groupBy("fund_house", "amfi_code")
        .agg(shard_ids)
    )
    shard_sizes = (
        fund_shards.select("fund_house", posexplode("shards").alias("place", "shard"))
        .groupBy("fund_house", "shard")
        .agg(count("*").alias("size"), expr("count_if(place = 0) AS first_met"))
    )
    should_shard = expr(
        f"{_SHARD_OVERHEAD} * sum(pow(size, 2)) < pow(sum(first_met), 2) AS pays"
    )
    shard_assignments = join_lookup(
        fund_shards, shard_sizes.groupBy("fund_house").agg(should_shard), "fund_house"
    )
    return (
        portfolios.join(
            shard_assignments.selectExpr(
                "amfi_code", "if(pays, shards, array(0L)) AS shards"
            ),
            "amfi_code",
        )
        .select("*", posexplode("shards").alias("place", "shard"))
        .select(
            *portfolios.columns,
            "shard",
            F.slice("shards", 1, col("place")).alias("earlier_shards"),
        )
    )
