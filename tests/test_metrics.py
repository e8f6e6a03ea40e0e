"""Test fund metrics against hand-calculated values."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from navforge.assumptions import Assumptions
from navforge.market import Market
from navforge.operators import metrics, risk, series
from navforge.runtime import create_small_df
from tests.builders import benchmarks, compound, day, prices
from tests.support import assert_rows_equal, rows

ALTERNATING_NAVS = compound([0.02, -0.01] * 15)
INDEX_LEVELS = compound([0.01, -0.01] * 15)


def test_cagr_starts_at_earlier_of_two_equidistant_prices(spark):
    history = {
        "2021-06-15": 80,
        "2022-06-14": 100,
        "2022-06-16": 110,
        "2023-06-15": 121,
    }
    records = [
        (1, datetime.date.fromisoformat(date), nav) for date, nav in history.items()
    ]
    cagr_df = metrics.cagr(
        create_small_df(spark, records, "amfi_code bigint, date date, nav double")
    )
    assert_rows_equal(cagr_df, [(1, 0.209527, 0.230012, 0.230012)], 1e-5)


def test_cagr_requires_more_than_a_tenth_of_a_year(spark):
    cagr_df = metrics.cagr(
        prices(spark, {1: [10], 2: [10, *[None] * 35, 11], 3: [10, *[None] * 36, 11]}),
        [1],
    )
    assert_rows_equal(cagr_df, [(2, None), (3, 1.1 ** (365.25 / 37) - 1)])


def test_risk_ratios_for_volatile_flat_rising_and_short_histories(spark):
    histories = {
        1: ALTERNATING_NAVS,
        2: [10] * 31,
        3: [2**n for n in range(31)],
        4: ALTERNATING_NAVS[:30],
    }
    expected = [
        (1, 1.26, 0.242188, 4.934177, 0.115145, 10.378214),
        (2, 0.0, 0.0, -4094.615124, 0.065 / math.sqrt(252), -15.874508),
        (3, 252.0, 0.0, (1 - 0.065 / 252) * 1e6 * math.sqrt(252), 0.0, None),
    ]
    assert_rows_equal(
        metrics.compute_risk_ratios(series.daily_returns(prices(spark, histories))),
        expected,
        1e-5,
    )


def test_risk_ratios_use_custom_assumptions(spark):
    monthly_assumptions = Assumptions(
        risk_free_rate=0.0, trading_days=12, min_returns=2
    )
    ratios = metrics.compute_risk_ratios(
        series.daily_returns(prices(spark, {1: compound([0.3, 0.1])})),
        monthly_assumptions,
    ).first()
    assert (ratios.annualized_return, ratios.sharpe_ratio) == pytest.approx(
        (2.4, math.sqrt(24))
    )


def test_alpha_and_beta(spark):
    returns_df = series.daily_returns(
        prices(
            spark,
            {
                1: ALTERNATING_NAVS,
                2: [3 * close for close in INDEX_LEVELS],
                3: ALTERNATING_NAVS[:30],
            },
        )
    )
    result_df = metrics.compute_alpha_beta(
        returns_df, benchmarks(spark, NIFTY100=INDEX_LEVELS, NIFTY50=ALTERNATING_NAVS)
    )
    assert_rows_equal(result_df, [(1, 1.26, 1.5), (2, 0.0, 1.0), (3, None, None)])


def test_alpha_and_beta_are_null_for_constant_index(spark):
    returns_df = series.daily_returns(prices(spark, {1: ALTERNATING_NAVS}))
    assert rows(
        metrics.compute_alpha_beta(returns_df, benchmarks(spark, NIFTY100=[5] * 31))
    ) == [(1, None, None)]


def test_benchmark_returns_forward_fill_gaps_and_handle_zero_close(spark):
    result_df = series.compute_benchmark_returns(
        benchmarks(spark, X=[None, 100, None, 150, 0, 10])
    )
    assert [
        index_return for _, index_return in rows(result_df, "date", "index_return")
    ] == [None, None, 0, 0.5, -1, None]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    result_df = metrics.max_drawdown(
        prices(spark, {1: [100, 120, 120, 90, 120, 90, 130], 2: [1, 2, 3], 3: [5]})
    )
    assert rows(result_df) == [(1, -0.25, day(1), day(3)), (2, 0, day(0), day(0))]


def test_drawdown_episode_ends_when_nav_recovers_to_peak(spark):
    result_df = series.drawdown_episodes(
        prices(spark, {1: [100, 100, 75, 50, 50, 100, 75], 2: [1, 2]})
    )
    assert rows(result_df) == [
        (1, day(1), day(3), day(5), -0.5, 4),
        (1, day(5), day(6), None, -0.25, 1),
    ]


def test_metrics_are_independent_of_price_scale_and_partitioning(spark, odd_dir):
    market = Market(spark, odd_dir)
    rescaled_df = market.prices.withColumn("nav", col("nav") * 8).repartition(13)
    assert rows(metrics.compute_fund_metrics(rescaled_df, market.benchmarks)) == rows(
        metrics.compute_fund_metrics(market.prices, market.benchmarks)
    )


def test_rolling_risk_is_numerically_stable_after_price_outlier(spark):
    rng, period = random.Random(3), 10
    navs = compound(rng.gauss(0, 0.001) for _ in range(60))
    navs[17] *= 1e9
    navs += [navs[-1]] * 15 + [navs[-1] * 2**n for n in range(1, 15)]
    returns = np.array(navs[1:]) / navs[:-1] - 1
    expected = []
    for end in range(period, len(navs)):
        window_returns = returns[end - period : end]
        stddev = float(window_returns.std(ddof=1))
        sharpe = (
            float(window_returns.mean() - 0.065 / 252)
            / (stddev or 1e-6)
            * math.sqrt(252)
        )
        expected.append(
            (
                1,
                day(end),
                navs[end] / navs[end - period] - 1,
                stddev * math.sqrt(252),
                sharpe,
            )
        )
    assert_rows_equal(risk.rolling_risk(prices(spark, {1: navs}), period), expected)


def test_value_at_risk_rounds_tail_size_up(spark):
    returns_df = series.daily_returns(
        prices(spark, {1: compound([-0.10, -0.04, -0.02] + [0.01] * 38)})
    )
    result_df = risk.compute_value_at_risk(returns_df).select(
        "tail_pct", "historical_var", "expected_shortfall"
    )
    assert_rows_equal(result_df, [(1, 0.10, 0.10), (5, 0.02, 0.16 / 3)])
