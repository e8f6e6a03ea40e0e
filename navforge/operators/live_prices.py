"""Extraction of fetched prices, and the resulting updates to stored prices and returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, max_by, struct

from navforge.functions.parsing import evaluate_once
from navforge.operators.ordering import top_n_per_group
from navforge.operators.series import pct_change, history_window
from navforge.sources.price_responses import (
    STATUS_OK,
    is_valid_price,
    parse_record_price,
    explode_response_records,
)

PRICE_KEY = ["amfi_code", "nav_date"]


def get_latest_valid_responses(responses: DataFrame) -> DataFrame:
    """Return each fund's most recently fetched valid response."""
    valid_responses = responses.filter(col("status") == STATUS_OK)
    return top_n_per_group(
        valid_responses, "amfi_code", [desc("fetched_at"), desc("response_id")], 1
    ).drop("place")


def extract_live_prices(responses: DataFrame, funds: DataFrame) -> DataFrame:
    """Return one price per known fund and date, preferring the latest valid response and, within it, the first record."""
    records = explode_response_records(responses).withColumn(
        "price", evaluate_once(parse_record_price(col("date"), col("nav")))
    )
    latest_record = F.max(
        struct(
            "fetched_at",
            "response_id",
            -col("record_no"),
            col("price.nav").alias("nav"),
        )
    )
    return (
        records.filter(is_valid_price(col("price")))
        .groupBy("amfi_code", "price.nav_date")
        .agg(latest_record.alias("winner"))
        .select(*PRICE_KEY, "winner.nav", "winner.fetched_at", "winner.response_id")
        .join(funds.select("amfi_code"), "amfi_code", "left_semi")
    )


def filter_newer_rows(
    incoming: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Return incoming rows that are new or from a later response than the stored row, with that row's other columns.

    Stored rows record their source response, if any, which makes the result independent of the merge order.
    """
    version = struct("fetched_at", "response_id")
    existing = stored.withColumn("stored_origin", version).drop(
        "fetched_at", "response_id"
    )
    is_newer = col("stored_origin.response_id").isNull() | (
        version > col("stored_origin")
    )
    return incoming.join(existing, key, "left").filter(is_newer).drop("stored_origin")


def classify_merge_outcomes(merged: DataFrame, upserts: DataFrame) -> DataFrame:
    """Label every stored price as inserted, updated or unchanged by the merge of ``upserts``."""
    changes = upserts.filter("NOT nav <=> previous_nav").selectExpr(
        *PRICE_KEY,
        "previous_nav",
        "if(previous_nav IS NULL, 'inserted', 'updated') AS outcome",
    )
    return merged.join(changes, PRICE_KEY, "left").selectExpr(
        *PRICE_KEY,
        "nav",
        "if(outcome IS NULL, nav, previous_nav) AS previous_nav",
        "coalesce(outcome, 'unchanged') AS outcome",
    )


def get_prices_since(prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the prices of ``funds`` on or after their ``since`` date, plus each fund's last price before it."""
    fund_prices = prices.join(funds, "amfi_code").select(
        "amfi_code", "since", "nav_date", "nav"
    )
    earlier_by_fund = fund_prices.filter("nav_date < since").groupBy(
        "amfi_code", "since"
    )
    return fund_prices.filter("nav_date >= since").union(
        earlier_by_fund.agg(F.max("nav_date"), max_by("nav", "nav_date"))
    )


def recompute_affected_returns(prices: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Compute ``new_return`` for each price in ``changed_keys`` and for the fund's next price after it."""
    flagged = prices.join(
        changed_keys.withColumn("is_changed", lit(True)), PRICE_KEY, "left"
    )
    is_affected = col("is_changed") | lag("is_changed").over(history_window())
    return (
        flagged.withColumnRenamed("nav_date", "date")
        .withColumns({"new_return": pct_change("nav"), "is_touched": is_affected})
        .filter("is_touched")
        .select("amfi_code", "date", "nav", "new_return")
    )
