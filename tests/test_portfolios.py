"""Test portfolio turnover on handwritten holdings."""

from navforge.operators.portfolios import compute_turnover
from navforge.runtime import create_small_df
from tests.builders import day
from tests.support import assert_rows_equal, rows

SCHEMA = (
    "amfi_code bigint, portfolio_date date, stock_symbol string, "
    "weight_pct double, market_value_cr double, current_price_inr double"
)


def test_turnover_compares_only_with_previous_portfolio(spark):
    holdings_by_day = {
        0: [("A", 0.1), ("A", 0.2), ("B", 60.0), ("C", None)],
        90: [("A", 0.3), ("B", 40.0), ("C", 30.0), ("D", -5.0)],
        270: [("E", 50.0)],
        360: [("A", 50.0)],
    }
    records = [
        (1, day(offset), *holding)
        for offset in holdings_by_day
        for holding in holdings_by_day[offset]
    ] + [(2, day(0), "A", 9.0)]
    assert rows(
        compute_turnover(
            create_small_df(
                spark, [(*record, None, None) for record in records], SCHEMA
            )
        )
    ) == [
        (1, day(90), day(0), 1, 0, 30, 20, 20),
        (1, day(270), day(90), 1, 3, 50, 70.3, 50),
        (1, day(360), day(270), 1, 1, 50, 50, 50),
    ]


def test_turnover_ignores_price_drift_but_counts_rebalancing(spark):
    holdings_by_day = {
        0: [("A", 50, 100, 10), ("B", 50, 100, 10)],
        90: [("A", 60, 150, 15), ("B", 40, 100, 10)],
        180: [("A", 60, 240, 30), ("B", 40, 160, 10)],
    }
    records = [
        (1, day(offset), *holding)
        for offset in holdings_by_day
        for holding in holdings_by_day[offset]
    ]
    result = compute_turnover(create_small_df(spark, records, SCHEMA)).select(
        "portfolio_date", "added_pct", "dropped_pct"
    )
    assert_rows_equal(result, [(day(90), 0, 0), (day(180), 15, 12)])
