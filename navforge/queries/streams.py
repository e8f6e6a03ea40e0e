"""Streaming queries. Each writes to a new scratch folder and runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from navforge.datasets import NAV_HISTORY, TRANSACTIONS
from navforge.market import Market
from navforge.runtime import new_scratch_path
from navforge.sources.deliveries import stream_raw
from navforge.sources.price_responses import stream_responses
from navforge.sources.warehouse import Warehouse
from navforge.streaming.clean_prices import CleanPrices
from navforge.streaming.daily_flows import DailyFlows
from navforge.streaming.drawdown_alerts import DrawdownAlerts
from navforge.streaming.landed_files import start_file_ingestion
from navforge.streaming.latest_prices import LatestPricesSink


def stream_latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream price responses and return each fund's latest NAV and fetch health."""
    sink = LatestPricesSink(spark, new_scratch_path(spark, "latest-prices"))
    sink.follow(stream_responses(spark, data_dir)).awaitTermination()
    return sink.read()


def stream_clean_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw NAV rows and return the deduplicated NAV history."""
    sink = CleanPrices(spark, new_scratch_path(spark, "clean-prices"))
    sink.follow(
        stream_raw(spark, data_dir, NAV_HISTORY), Market(spark, data_dir).fund_codes
    ).awaitTermination()
    return sink.read()


def stream_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed transaction files and return the per-file ingestion ledger."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    start_file_ingestion(
        data_dir, Market(spark, data_dir).fund_codes, warehouse
    ).awaitTermination()
    return warehouse.transactions.ledger.read()


def stream_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions and return daily purchases and redemptions per fund."""
    sink = DailyFlows(spark, new_scratch_path(spark, "daily-flows"))
    sink.follow(
        stream_raw(spark, data_dir, TRANSACTIONS), Market(spark, data_dir).fund_codes
    ).awaitTermination()
    return sink.read()


def stream_drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw NAV rows and return alerts for funds that fall 10% or 20% below their peak."""
    sink = DrawdownAlerts(spark, new_scratch_path(spark, "drawdown-alerts"))
    sink.follow(
        stream_raw(spark, data_dir, NAV_HISTORY), Market(spark, data_dir).fund_codes
    ).awaitTermination()
    return sink.read()
