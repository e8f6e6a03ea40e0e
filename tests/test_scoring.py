"""Test the scorecard and the benchmark panel of top-scoring funds."""

import math
import statistics

import pytest

from navforge.assumptions import SCORE_WEIGHTS, Assumptions
from navforge.market import Market
from navforge.operators import scoring
from navforge.operators.panel import BenchmarkPanel
from navforge.queries import performance
from navforge.runtime import create_small_df
from tests.builders import benchmarks, day, prices
from tests.odd_market import FLAT
from tests.support import assert_rows_equal, rows

METRICS_SCHEMA = "amfi_code bigint, " + ", ".join(
    f"{name} double" for name in SCORE_WEIGHTS
)


def test_score_favours_low_expense_and_drawdown_and_fills_nulls_with_median(spark):
    funds = [
        (1, 0.2, 2, 0.1, 0.5, -0.1),
        (2, 0.1, 1, 0.0, 1.5, -0.3),
        (3, None, None, None, None, None),
    ]
    scored = scoring.compute_scores(create_small_df(spark, funds, METRICS_SCHEMA))
    expected = [(1, 0.5, 100.0, "A+"), (2, 1.5, 100 / 3, "C"), (3, 1.0, 200 / 3, "B")]
    assert_rows_equal(
        scored.select("amfi_code", "expense_ratio_pct", "composite_score", "grade"),
        expected,
    )


def test_score_is_null_when_metric_is_null_for_all_funds(spark):
    scored = scoring.compute_scores(
        create_small_df(spark, [(1, 0.2, 2, None, 0.5, -0.1)], METRICS_SCHEMA)
    )
    assert rows(scored, "composite_score", "grade") == [(None, "C")]


def test_score_weights_and_grade_thresholds_are_configurable(spark, odd_dir):
    volatility_only = Assumptions(
        score_weights={"annualized_volatility": 1.0}, grade_floors=(("Gold", 100),)
    )
    scorecard = (
        Market(spark, odd_dir).performance(volatility_only, score_only=True).scorecard
    )
    assert rows(
        scorecard.filter("grade = 'Gold'"), "amfi_code", "annualized_volatility"
    ) == [(FLAT, 0)]


@pytest.fixture(scope="module")
def panel(spark):
    """Return a panel where fund 1 has a price gap, fund 2 starts late and fund 3 has no prices."""
    scores = [(1, "Gap", 90), (2, "Late", 80), (3, "Unpriced", None)]
    return BenchmarkPanel(
        prices(
            spark, {1: [100, None, 110, 121], 2: [None, 50, 55, 55], 4: [1, 1, 1, 1]}
        ),
        benchmarks(spark, NIFTY100=[10, 10, 10, 10, 10]),
        create_small_df(
            spark,
            scores,
            "amfi_code bigint, scheme_name string, composite_score double",
        ),
        day(3),
    )


def test_growth_preserves_gaps_and_requires_value_on_first_date(panel):
    expected = {1: [100.0, None, 110.0, 121.0], 2: [None] * 4, 7: [100.0] * 4}
    result = panel.growth().select("series_no", "date", "growth")
    assert_rows_equal(
        result,
        [
            (series_no, day(n), value)
            for series_no in expected
            for n, value in enumerate(expected[series_no])
        ],
    )


def test_wide_panel_has_null_columns_for_missing_series(panel):
    assert rows(panel.wide())[1] == (day(1), None, 50, None, None, None, None, 10)


def test_late_starting_fund_shortens_tracking_error_sample_for_all_funds(panel):
    late_fund_tracking_error = statistics.stdev([0.1, 0]) * math.sqrt(252) * 100
    assert_rows_equal(
        panel.tracking_error(),
        [(1, "Gap", 2, 0.0), (2, "Late", 2, late_fund_tracking_error)],
    )
