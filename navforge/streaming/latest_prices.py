"""Track each fund's latest price and its total and rejected response counts from the price response stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, struct, transform, when
from pyspark.sql.streaming import StreamingQuery

from navforge.runtime import cached
from navforge.sources.price_responses import (
    STATUS_OK,
    validate_responses,
    is_valid_price,
    parse_record_price,
)
from navforge.sources.stored_tables import KeyedTable, by_hash, by_quarter
from navforge.streaming import runner

_COLUMN_TYPES = {
    "amfi_code": "bigint",
    "response_count": "bigint",
    "rejected_count": "bigint",
    "newest": "struct<nav_date date, fetched_at timestamp, response_id bigint, earliness int, nav double>",
    "last_batch": "bigint",
}
_SEEN_RESPONSE_TYPES = {"response_id": "bigint", "fetched_at": "timestamp"}


class LatestPricesSink:
    """Sink that maintains one row per fund with its latest price and response counts.

    Each response is reduced to its latest price before any shuffle. Spark's state store is not used: a second table
    tracks processed response IDs, so duplicates are dropped however late they arrive, and each fund's row records the
    ID of the last batch applied to it, so a replayed batch is not double-counted. The latest price is selected with a
    max aggregation, so a late response never overwrites a newer price.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._table = KeyedTable(
            spark,
            f"{base_path}/latest_prices",
            _COLUMN_TYPES,
            ["amfi_code"],
            by_hash("amfi_code"),
        )
        self._seen = KeyedTable(
            spark,
            f"{base_path}/seen",
            _SEEN_RESPONSE_TYPES,
            ["response_id"],
            by_quarter("fetched_at"),
        )

    def follow(
        self, responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from raw price responses."""
        is_ok = col("status") == STATUS_OK
        prices = transform(
            "records", lambda record: parse_record_price(record["date"], record["nav"])
        )
        latest_price = when(is_ok, array_max(transform(prices, _price_sort_key)))
        entries_df = validate_responses(responses).select(
            *_SEEN_RESPONSE_TYPES,
            "amfi_code",
            lit(1).alias("response_count"),
            (~is_ok).cast("int").alias("rejected_count"),
            latest_price.alias("newest"),
        )
        return runner.start(
            entries_df, self._write, f"{self._folder}/progress", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row per fund seen so far. Price columns are null for funds without a valid price."""
        summary_columns = "amfi_code", "response_count", "rejected_count"
        return self._table.read().select(
            *summary_columns, "newest.nav_date", "newest.nav", "newest.response_id"
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_totals(df: DataFrame) -> DataFrame:
            count_aggs = (
                F.sum(name).alias(name) for name in ("response_count", "rejected_count")
            )
            per_fund_df = df.groupBy("amfi_code").agg(
                *count_aggs, F.max("newest").alias("newest")
            )
            return per_fund_df.withColumn("last_batch", lit(batch_id))

        def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            pending_df = updates_df.join(
                existing_df.filter(col("last_batch") == batch_id),
                "amfi_code",
                "left_anti",
            )
            return aggregate_totals(existing_df.unionByName(pending_df))

        with cached(batch_df.dropDuplicates(["response_id"])) as deduplicated_df:
            unseen_df = deduplicated_df.join(
                self._seen.read(matching=deduplicated_df), "response_id", "left_anti"
            )
            self._table.upsert(aggregate_totals(unseen_df), merge_totals)
            self._seen.upsert(unseen_df)


def _price_sort_key(price: Column, position: Column) -> Column:
    """Build a sort key whose maximum is the latest date, with ties broken by latest response, then first record."""
    sort_key = struct(
        price["nav_date"].alias("nav_date"),
        "fetched_at",
        "response_id",
        (-position).alias("earliness"),
        price["nav"].alias("nav"),
    )
    return when(is_valid_price(price), sort_key)
