"""Aggregate daily purchases and redemptions per fund from the raw transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from navforge.datasets import TRANSACTIONS
from navforge.operators.cleaning import clean
from navforge.operators.flows import (
    DAILY_AMOUNT_COLUMNS,
    aggregate_daily_flows,
    to_flow_entries,
    with_net_flow,
)
from navforge.sources.stored_tables import KeyedTable, by_quarter
from navforge.streaming import runner

_KEY_TYPES = {"amfi_code": "bigint", "transaction_date": "date"}
_COLUMN_TYPES = (
    _KEY_TYPES
    | {"transaction_count": "bigint"}
    | dict.fromkeys(DAILY_AMOUNT_COLUMNS, "double")
    | {"last_batch": "bigint"}
)


class DailyFlows:
    """Sink that maintains flow totals per fund and day.

    A backdated transaction can change any day, so a streaming aggregation would have to duplicate the whole table
    in its state store. Instead, each micro-batch is aggregated and merged into the stored totals. Each row records
    the ID of the last batch applied to it, so a replayed batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._table = KeyedTable(
            spark,
            f"{base_path}/daily_flows",
            _COLUMN_TYPES,
            _KEY_TYPES,
            by_quarter("transaction_date"),
        )

    def follow(
        self,
        raw_transactions: DataFrame,
        funds: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from raw transactions."""
        entries_df = to_flow_entries(clean(raw_transactions, TRANSACTIONS, funds))
        return runner.start(
            entries_df, self._write, f"{self._folder}/progress", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current daily totals, including net flow."""
        return with_net_flow(self._table.read().drop("last_batch"))

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_totals(df: DataFrame) -> DataFrame:
            return aggregate_daily_flows(df).withColumn("last_batch", lit(batch_id))

        def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            pending_df = updates_df.join(
                existing_df.filter(col("last_batch") == batch_id),
                list(_KEY_TYPES),
                "left_anti",
            )
            return aggregate_totals(existing_df.unionByName(pending_df))

        self._table.upsert(aggregate_totals(batch_df), merge_totals)
