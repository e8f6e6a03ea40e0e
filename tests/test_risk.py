"""Test benchmark-relative risk metrics and return distribution moments on series short enough to verify by hand."""

import math

from navforge.assumptions import Assumptions
from navforge.operators import risk
from navforge.operators.series import daily_returns
from tests.builders import benchmarks, compound, prices
from tests.support import assert_rows_equal

# Four trading days per year and a zero risk-free rate keep the annualised values round.
SHORT_YEAR_ASSUMPTIONS = Assumptions(
    risk_free_rate=0.0, trading_days=4, market_index="Market", min_returns=2
)


def make_returns_df(spark, returns_by_fund):
    return daily_returns(
        prices(
            spark,
            {code: compound(returns) for code, returns in returns_by_fund.items()},
        )
    )


def test_capture_ratios_exclude_flat_market_days_and_directions_with_too_few_days(
    spark,
):
    market = benchmarks(spark, Market=compound([0.1, -0.1, 0.0, 0.3, -0.3]))
    returns_df = make_returns_df(
        spark, {1: [0.2, -0.1, 0.5, 0.4, -0.1], 2: [-0.1, 0.2, 0.0, -0.1]}
    )
    expected = [(1, "up", 2, 1.5), (1, "down", 2, 0.5), (2, "up", 2, -0.5)]
    assert_rows_equal(
        risk.compute_capture_ratios(returns_df, market, SHORT_YEAR_ASSUMPTIONS),
        expected,
    )


def test_stress_regime_includes_up_days_while_market_drawdown_exceeds_ten_percent(
    spark,
):
    market = benchmarks(spark, Market=compound([0.1, -0.05, -0.2, 0.1]))
    result = risk.compute_stress_correlation(
        make_returns_df(spark, {1: [-0.1, 0.05, -0.4, 0.2]}),
        market,
        SHORT_YEAR_ASSUMPTIONS,
    )
    assert_rows_equal(
        result, [(1, "calm", 2, -0.025, -1.0, -1.0), (1, "stress", 2, -0.1, 1.0, 2.0)]
    )


def test_market_regression_splits_variance_into_explained_and_residual(spark):
    market_returns = [0.1, 0.1, -0.1, -0.1]
    noise = [0.1, -0.1, 0.1, -0.1]
    returns_by_fund = {
        code: [0.01 + beta * x + y for x, y in zip(market_returns, noise)]
        for code, beta in {1: 2, 2: 0.5, 3: 0}.items()
    }
    result = risk.compute_beta_risk_profiles(
        make_returns_df(spark, returns_by_fund),
        benchmarks(spark, Market=compound(market_returns)),
        SHORT_YEAR_ASSUMPTIONS,
    )
    beta_std_error = math.sqrt(0.04 / (2 * 0.04))
    expected = [
        (1, 4, 0.04, 2.0, 0.8, beta_std_error, "Aggressive"),
        (2, 4, 0.04, 0.5, 0.2, beta_std_error, "Defensive"),
        (3, 4, 0.04, 0.0, 0.0, beta_std_error, "Market-Neutral"),
    ]
    assert_rows_equal(result, expected)


def test_tracking_aligns_fund_and_index_dates_and_keeps_funds_without_index(spark):
    funds = spark.sql(
        "SELECT * FROM VALUES (1L, 'Own'), (2L, 'Absent') AS funds(amfi_code, benchmark)"
    )
    navs = prices(spark, {1: [100, None, 120, 144, 187.2], 2: [1, 2, 3]})
    index = benchmarks(spark, Own=[10.0, 50.0, 11.0, 11.0, 11.0])
    expected = [(1, "Own", 3, 80.0, 20.0, 4.0), (2, "Absent", 0, None, None, None)]
    assert_rows_equal(
        risk.compute_own_benchmark_tracking(navs, index, funds, SHORT_YEAR_ASSUMPTIONS),
        expected,
    )


def test_single_price_jump_skews_log_returns(spark):
    result = risk.compute_log_return_moments(
        prices(spark, {1: [1, 1, 1, 1, math.e], 2: [1, 2]}), SHORT_YEAR_ASSUMPTIONS
    )
    assert_rows_equal(
        result, [(1, 4, 0.25, 0.5, 2 / math.sqrt(3), -2 / 3, 26 / 27, False)]
    )
