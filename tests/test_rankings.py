"""Test leaderboards, category medians and concentration on inputs small enough to verify by hand."""

from navforge.operators import portfolios, scoring
from navforge.runtime import create_small_df
from tests.builders import day
from tests.support import assert_rows_equal, rows


def test_leaderboards_break_ties_by_code_skip_nulls_and_rank_worst_drawdown_first(
    spark,
):
    records = [
        (3, "Elm", 0.5, -0.1),
        (1, "Oak", 0.5, None),
        (2, "Ash", 0.25, -0.4),
        (4, "Fir", None, None),
    ]
    funds = create_small_df(
        spark,
        records,
        "amfi_code bigint, scheme_name string, alpha double, max_drawdown double",
    )
    leaderboards = scoring.leaderboards(funds, {"alpha": 2, "max_drawdown": 3})
    assert rows(leaderboards, "board", "place", "amfi_code", "value") == [
        ("alpha", 1, 1, 0.5),
        ("alpha", 2, 3, 0.5),
        ("max_drawdown", 1, 2, -0.4),
        ("max_drawdown", 2, 3, -0.1),
    ]


def test_category_median_interpolates_and_is_null_when_all_values_are_null(spark):
    records = [
        ("Debt", "Gilt", 0.1, 0.3, None),
        ("Debt", None, 0.2, None, None),
        ("Debt", "Liquid", 0.9, 0.5, None),
    ]
    schema = "category string, sub_category string, cagr_1y double, cagr_3y double, cagr_5y double"
    medians = {"cagr_1y": 0.2, "cagr_3y": 0.4, "cagr_5y": None}
    expected = [
        ("Debt", scoring.PERIOD_LABELS[horizon], median)
        for horizon, median in medians.items()
    ]
    assert_rows_equal(
        scoring.compute_category_median_cagr(create_small_df(spark, records, schema)),
        expected,
    )


def test_concentration_sums_weights_per_stock_and_excludes_net_zero_positions(spark):
    weights = [
        ("A", 30.0),
        ("A", 20.0),
        ("B", 25.0),
        ("C", 25.0),
        ("D", 5.0),
        ("D", -5.0),
        ("E", None),
    ]
    schema = (
        "amfi_code bigint, portfolio_date date, stock_symbol string, weight_pct double"
    )
    result = portfolios.compute_concentration(
        create_small_df(spark, [(1, day(0), *row) for row in weights], schema), top=2
    )
    metrics = result.select(
        "stock_count", "largest_weight_pct", "top_weight_pct", "effective_stocks"
    )
    assert_rows_equal(metrics, [(3, 50.0, 75.0, 8 / 3)])
