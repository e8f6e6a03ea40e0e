"""Skew-tolerant joins and unions."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, datediff, expr, lit, when

from navforge.runtime import materialize, spread

SHARD_KEY = ["amfi_code", "shard"]


class FundShards:
    """A partitioning scheme that co-locates each position's transactions with its fund's prices.

    Most funds have one shard. A skewed fund is salted by investor hash into several, with its prices replicated to each.

    Args:
        row_weight: The fraction of a shard that a transaction fills. Only the shard counts of the few funds that
            exceed one shard are broadcast.
        num_tasks: The number of tasks to distribute the shards over.
    """

    def __init__(self, transactions: DataFrame, row_weight: Column, num_tasks: int):
        shard_counts = transactions.groupBy("amfi_code").agg(
            ceil(F.sum(row_weight)).alias("_shards")
        )
        self._busy = broadcast(materialize(shard_counts.filter("_shards > 1")))
        self.tasks = num_tasks

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` of each row's fund and investor."""
        return self._with_shard(df, "pmod(xxhash64(investor_id), coalesce(_shards, 1))")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``shard`` of its fund."""
        return self._with_shard(df, "explode(sequence(0L, coalesce(_shards, 1) - 1))")

    def _with_shard(self, df: DataFrame, shard_expr: str) -> DataFrame:
        return df.join(self._busy, "amfi_code", "left").select(
            *df.columns, expr(shard_expr).alias("shard")
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a ``lookup`` table of any size.

    Spark broadcasts the lookup table if it is small enough, and otherwise AQE splits the skewed partitions at
    run time. But AQE skips the split if an adjacent aggregation shares the join's partitioning.
    The extra join key gives the join its own partitioning, so that a hot key can always be split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_key = {f"_route_{uuid.uuid4().hex}": F.hash(*keys)}
    return (
        facts.withColumns(hash_key)
        .join(lookup.withColumns(hash_key), [*keys, *hash_key], how)
        .drop(*hash_key)
    )


def join_fund_attributes(df: DataFrame, funds: DataFrame, *columns: str) -> DataFrame:
    """Add columns of the fund master to a result that has a bounded number of rows per fund."""
    return funds.select("amfi_code", *columns).join(df, "amfi_code")


def join_nearest_price(
    events: DataFrame,
    prices: DataFrame,
    date_column: str,
    shards: FundShards | None = None,
) -> DataFrame:
    """Add ``nav_date`` and ``nav`` of the fund's price nearest to each event, in either direction and at any distance.

    The earlier price wins a tie, and both columns are null for a fund without prices. The lookup runs once
    per distinct fund and day, so the events themselves are never sorted or partitioned by fund.

    With ``shards``, the events are partitioned and matched by shard instead, and keep that column and partitioning.
    This helps if they are aggregated per position next, as grouping by position and shard needs no further shuffle.
    """
    price_rows = prices.select(
        "amfi_code", col("date").alias(date_column), lit(True).alias("_is_price"), "nav"
    )
    if shards:
        sharded_rows = spread(
            union_all([shards.assign(events), shards.copy(price_rows)]),
            SHARD_KEY,
            shards.tasks,
        )
        return _match_events_to_prices(sharded_rows, SHARD_KEY, date_column)
    event_keys = events.select("amfi_code", date_column).distinct()
    nearest_prices = _match_events_to_prices(
        union_all([event_keys, price_rows]), ["amfi_code"], date_column
    )
    return join_lookup(
        events, nearest_prices, ["amfi_code", date_column], "left"
    ).select(*events.columns, "nav_date", "nav")


def _match_events_to_prices(
    df: DataFrame, partition_by: Sequence[str], date_column: str
) -> DataFrame:
    """Given a union of events and prices, return the events, each with the nearest price in its partition."""
    row_date = col(date_column)
    is_price = col("_is_price")
    date_window = Window.partitionBy(*partition_by).orderBy(
        row_date, is_price.asc_nulls_last()
    )
    adjacent_prices = {
        f"{name}_{side}": expr(f"{offset_func}({name}) IGNORE NULLS").over(date_window)
        for name in ("nav_date", "nav")
        for side, offset_func in (("before", "lag"), ("after", "lead"))
    }
    use_next_price = col("nav_date_before").isNull() | (
        datediff("nav_date_after", row_date) < datediff(row_date, "nav_date_before")
    )
    nearest_columns = [
        when(use_next_price, col(f"{name}_after"))
        .otherwise(col(f"{name}_before"))
        .alias(name)
        for name in ("nav_date", "nav")
    ]
    return (
        df.withColumn("nav_date", when(is_price, row_date))
        .withColumns(adjacent_prices)
        .filter(is_price.isNull())
        .select(*df.drop("_is_price", "nav").columns, *nearest_columns)
    )
