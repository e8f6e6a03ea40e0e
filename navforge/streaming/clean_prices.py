"""Maintain a deduplicated price history from the raw price stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from navforge.datasets import NAV_HISTORY
from navforge.operators.cleaning import parse_dated_prices, deduplicate_keep_first
from navforge.sources.stored_tables import KeyedTable, by_quarter
from navforge.streaming import runner


class CleanPrices:
    """Sink that keeps the row with the lowest ``arrival_no`` per fund and date, across all micro-batches.

    The table is the only state. If the first row for a key has an invalid price, it is stored with a null ``nav``
    so that a later duplicate cannot replace it.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        column_types = NAV_HISTORY.clean_types | {"arrival_no": "bigint"}
        self._table = KeyedTable(
            spark,
            f"{base_path}/prices",
            column_types,
            NAV_HISTORY.key,
            by_quarter("date"),
        )

    def follow(
        self,
        raw_prices: DataFrame,
        funds: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that upserts raw price rows into the table."""
        return runner.start(
            parse_dated_prices(raw_prices, funds),
            self._write,
            f"{self._folder}/progress",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the valid prices with their ``arrival_no``."""
        return self._table.read().filter("nav IS NOT NULL")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_keep_first(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return _deduplicate_prices(existing_df.unionByName(updates_df))

        self._table.upsert(_deduplicate_prices(batch_df), merge_keep_first)


def _deduplicate_prices(df: DataFrame) -> DataFrame:
    return deduplicate_keep_first(df, NAV_HISTORY.key).drop("copies")
