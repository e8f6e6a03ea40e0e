"""Test solvers against their optimality conditions and predictions against held-out data."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from navforge.datasets import TRANSACTIONS
from navforge.market import Market
from navforge.models import (
    categories,
    clusters,
    frontier,
    sip_forecast,
    sip_stops,
    style,
    volatility,
    xirr,
)
from navforge.models.risk_parity import risk_parity_allocation
from navforge.operators.cleaning import clean
from navforge.operators.series import daily_returns
from navforge.queries import models
from navforge.runtime import create_small_df
from tests.builders import (
    benchmarks,
    compound,
    day,
    fund_codes,
    mid_month_date,
    prices,
    raw,
    transaction,
)
from tests.support import assert_rows_equal, rows, run_reference_sql

RISK_SCHEMA = "amfi_code bigint, " + ", ".join(
    f"{name} double" for name in clusters.RISK_FEATURES
)


def test_xirr_of_single_purchase_equals_cagr(spark):
    records = [
        transaction(),
        transaction(investor_id="Ancient", transaction_date="0001-01-01"),
        transaction(investor_id="Today", transaction_date=str(day(730))),
    ]
    transactions = clean(
        raw(spark, TRANSACTIONS, records), TRANSACTIONS, fund_codes(spark, 1)
    )
    result = xirr.investor_xirr(
        transactions, prices(spark, {1: [10, *[None] * 729, 15]})
    )
    max_holding_days = (day(730) - datetime.date.min).days
    assert rows(result, "investor_id", "solved", "xirr") == [
        ("A", True, pytest.approx(1.5 ** (365.25 / 730) - 1, abs=1e-9)),
        (
            "Ancient",
            True,
            pytest.approx(1.5 ** (365.25 / max_holding_days) - 1, abs=1e-9),
        ),
        ("Today", False, None),
    ]


def test_net_future_value_changes_sign_at_xirr(spark, odd_dir):
    flows_by_position = (
        run_reference_sql("clean_transactions", odd_dir)
        .df()
        .groupby(["investor_id", "amfi_code"])
    )
    positions = models.investor_xirr(spark, odd_dir).collect()
    assert (
        len(positions)
        == run_reference_sql("investor_positions", odd_dir)
        .df()
        .market_value_inr.count()
    )

    def net_future_value(position, rate: float) -> float:
        cash_flows = flows_by_position.get_group(
            (position.investor_id, position.amfi_code)
        )
        years = (
            np.datetime64(position.end_date) - cash_flows.transaction_date
        ).dt.days / 365.25
        signed_amounts = cash_flows.amount_inr.where(
            cash_flows.transaction_type == "REDEMPTION", -cash_flows.amount_inr
        )
        assert position.flow_count == len(cash_flows)
        return position.market_value_inr + (signed_amounts * (1 + rate) ** years).sum()

    for position in positions:
        assert position.solved == (
            net_future_value(position, -0.99) > 0.01
            and net_future_value(position, 10) < -0.01
        )
        if position.solved:
            assert (
                net_future_value(position, position.xirr - 1e-7)
                * net_future_value(position, position.xirr + 1e-7)
                <= 0
            )


def test_style_weights_recover_known_mix_and_satisfy_optimality_conditions(spark):
    rng = np.random.default_rng(6)
    index_returns = rng.normal(0, 0.01, (5, 60))
    index_returns[4] = 0
    true_weights = np.array([0.5, 0, 0.2, 0.1, 0.2])
    returns = [
        true_weights @ index_returns,
        index_returns[1],
        np.zeros(60),
        -index_returns[0],
        2 * index_returns[2],
        rng.normal(0, 0.01, 60),
    ]
    histories = {code: compound(series) for code, series in enumerate(returns)} | {
        9: compound(index_returns[0, :29])
    }
    benchmarks_df = benchmarks(
        spark, **dict(zip(style.STYLES.values(), map(compound, index_returns)))
    )
    fits = rows(
        style.fit_style_weights(daily_returns(prices(spark, histories)), benchmarks_df)
    )
    assert len(fits) == len(returns) and fits[0][2:7] == pytest.approx(
        true_weights, abs=1e-9
    )
    for (_, days, *weights, residual), fund_returns in zip(fits, returns):
        error = weights @ index_returns - fund_returns
        gradient = index_returns @ error
        assert days == 60 and min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert gradient.min() >= gradient @ weights - 1e-12
        assert residual == pytest.approx(math.sqrt(np.mean(error**2)), abs=1e-9)


def test_risk_parity_equalises_risk_contributions_or_reports_failure_status(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    returns = rng.normal(0, 1, (13, 90)) * rng.uniform(
        0.001, 0.03, (13, 1)
    ) + rng.normal(0, 0.004, 90)
    returns[8] = -returns[7]
    returns[9, :50] = 0
    histories = dict(enumerate(map(compound, returns)))
    histories[10], histories[11] = histories[10][:45], histories[11][:45]
    histories[12][:45] = [None] * 45
    fund_houses = (
        ["Large"] * 6 + ["Lone"] + ["Hedged"] * 2 + ["Flat"] * 2 + ["Disjoint"] * 2
    )
    scorecard = create_small_df(
        spark,
        [
            (code, house, 45, 0.1, 100.0 - code)
            for code, house in enumerate(fund_houses)
        ],
        "amfi_code bigint, fund_house string, price_count int, annualized_volatility double, composite_score double",
    )
    allocation = risk_parity_allocation(
        scorecard, prices(spark, histories), min_history=40
    )
    by_fund = {row.amfi_code: row for row in allocation.collect()}

    weights = np.array([by_fund[code].weight for code in range(5)])
    covariance = np.cov(returns[:5])
    variance = weights @ covariance @ weights
    assert 5 not in by_fund and weights.sum() == pytest.approx(1)
    assert weights * (covariance @ weights) / variance == pytest.approx([0.2] * 5, 1e-9)
    assert by_fund[0].portfolio_volatility == pytest.approx(math.sqrt(252 * variance))
    assert by_fund[6].weight == 1
    assert [by_fund[code].weight for code in range(7, 13)] == [None] * 6
    assert [by_fund[code].common_days for code in (7, 9, 11)] == [90, 44, 0]
    assert [by_fund[code].status for code in (0, 7, 9, 11)] == [
        "solved",
        "no_solution",
        "no_solution",
        "too_few_days",
    ]

    monkeypatch.setattr("navforge.models.risk_parity._MAX_NEWTON_STEPS", 1)
    unconverged = risk_parity_allocation(
        scorecard, prices(spark, histories), min_history=40
    )
    assert rows(unconverged.where("amfi_code = 0"), "status") == [("not_converged",)]


@pytest.mark.parametrize("entrants", [3, 500])
def test_frontier_portfolios_satisfy_kkt_conditions(spark, monkeypatch, entrants):
    monkeypatch.setattr(frontier, "_ENTRANTS_PER_PASS", entrants)
    rng = np.random.default_rng(9)
    weekly_returns = rng.normal(0.002, 0.01, (70, 40)) + rng.uniform(
        0.2, 1.5, (70, 1)
    ) * rng.normal(0, 0.02, 40)
    weekly_returns[1] = weekly_returns[0]
    histories = {
        code: [value for nav in compound(returns) for value in [nav, *[None] * 6]]
        for code, returns in enumerate(weekly_returns)
    }
    histories[98] = [*histories[2][:70], 1e300, *histories[2][71:]]
    histories[99] = [2.0**n if n % 7 == 0 else None for n in range(30)]
    result = frontier.efficient_frontier(
        prices(spark, histories), portfolios=6
    ).toPandas()

    means = weekly_returns.mean(axis=1) * 365.25 / 7
    covariance = np.cov(weekly_returns) * 365.25 / 7
    points = result.groupby("portfolio")[["expected_return", "volatility"]].first()
    assert (
        not {98, 99} & set(result.dropna(subset="portfolio").amfi_code)
        and len(points) == 6
    )
    assert result.set_index("amfi_code").left_out.dropna().to_dict() == {
        98: "corrupt_price",
        99: "too_few_returns",
    }
    assert (np.diff(points.expected_return) > 0).all() and np.ptp(
        np.diff(points.volatility)
    ) < 1e-6
    assert points.expected_return.iloc[-1] == pytest.approx(means.max())
    for portfolio_id, holdings in list(result.groupby("portfolio"))[:-1]:
        weights = np.bincount(holdings.amfi_code, holdings.weight, len(means))
        marginal_risks = covariance @ weights
        assert [1, *points.loc[portfolio_id]] == pytest.approx(
            [weights.sum(), weights @ means, math.sqrt(weights @ marginal_risks)]
        )
        risk_tolerance, intercept = np.polyfit(
            means[holdings.amfi_code], marginal_risks[holdings.amfi_code], 1
        )
        gradient = marginal_risks - risk_tolerance * means - intercept
        assert (
            risk_tolerance > -1e-9
            and gradient.min() > -1e-9
            and np.abs(gradient[holdings.amfi_code]).max() < 1e-9
        )


def test_unequal_and_disjoint_histories_give_no_diversification_benefit(spark):
    navs = compound(np.random.default_rng(13).normal(0.0005, 0.01, 700))
    recent_navs = [None] * 600 + navs[600:]
    weekly_navs = [nav if n % 7 == 0 else None for n, nav in enumerate(navs)]
    mixed = frontier.efficient_frontier(
        prices(spark, {1: navs, 2: recent_navs, 3: weekly_navs, 4: navs}), portfolios=2
    )
    assert mixed.agg(F.min("volatility")).first()[0] == pytest.approx(
        0.01 * math.sqrt(365.25), rel=0.1
    )

    disjoint = frontier.efficient_frontier(
        prices(spark, {1: navs[:300], 2: [None] * 400 + navs[:300]}), portfolios=2
    )
    holdings = rows(disjoint, "portfolio", "amfi_code", "left_out")
    assert holdings == [(None, 1, "closed"), (1, 2, None), (2, 2, None)]


def test_clusters_are_stable_and_tighter_than_volatility_bands(spark, large_dir):
    result = models.fund_risk_clusters(spark, large_dir)
    result_pdf = result.toPandas()
    features = result_pdf[list(clusters.RISK_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None]
        - scaled.groupby(result_pdf.cluster).mean().to_numpy(),
        axis=2,
    )
    bands = (
        (result_pdf.annualized_volatility.rank(method="first") - 1)
        * 5
        // len(result_pdf)
    )
    assert set(result_pdf.cluster) == set(range(5))
    assert result_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (result_pdf.distance**2).sum() < (
        (scaled - scaled.groupby(bands).transform("mean")) ** 2
    ).to_numpy().sum()
    assert_rows_equal(clusters.risk_clusters(result.repartition(11)), result)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_points_each_get_a_cluster(spark, distinct):
    funds = [(code, 0.1, min(code, distinct - 1), 1, -0.2) for code in range(40)] + [
        (99, None, 1, 1, 1)
    ]
    assignments = rows(
        clusters.risk_clusters(create_small_df(spark, funds, RISK_SCHEMA)),
        "cluster",
        "distance",
    )
    assert (
        len(assignments) == 40
        and len({cluster for cluster, _ in assignments}) == distinct
    )
    assert max(distance for _, distance in assignments) < 1e-9


def test_category_prediction_accuracy_beats_baseline(spark, large_dir):
    metrics = categories.category_accuracy(
        models.fund_category_prediction(spark, large_dir)
    )
    assert metrics.funds > 200 and metrics.accuracy > metrics.baseline + 0.5


def test_mislabelled_fund_is_classified_by_its_returns(spark):
    rng = np.random.default_rng(11)
    equity_returns = rng.normal(0, 0.01, 80)
    bond_returns = rng.normal(0, 0.002, 80)
    returns = [
        (bond_returns if code % 2 else equity_returns) + rng.normal(0, 0.001, 80)
        for code in range(60)
    ]
    histories = dict(enumerate(map(compound, returns))) | {60: [10] * 81, 61: [10] * 30}
    labels = [
        (code, "Debt" if code % 2 or code == 0 else None, "Large Cap")
        for code in histories
    ]
    result = categories.predict_categories(
        daily_returns(prices(spark, histories)),
        benchmarks(
            spark, NIFTY100=compound(equity_returns), LONGBOND12=compound(bond_returns)
        ),
        create_small_df(
            spark, labels, "amfi_code bigint, category string, sub_category string"
        ),
    )
    predicted = dict(rows(result, "amfi_code", "predicted_cat"))
    assert list(predicted) == list(range(61))
    assert [predicted[code] for code in range(60)] == ["Large Cap", "Debt"] * 30


def test_fund_label_does_not_leak_into_its_own_prediction(spark, odd_dir):
    market = Market(spark, odd_dir)

    def predict_with_label(category: str) -> list:
        funds = market.funds.withColumn(
            "category", expr(f"if(amfi_code = 1, '{category}', category)")
        )
        return rows(
            categories.predict_categories(
                market.returns, market.benchmarks, funds
            ).where("amfi_code = 1")
        )

    (as_debt,), (as_equity,) = predict_with_label("Debt"), predict_with_label("Equity")
    assert as_debt[1] != as_equity[1] and 0 < as_debt[3] <= 1
    assert_rows_equal([as_debt[2:]], [as_equity[2:]])


def test_stop_probabilities_meet_auc_and_calibration_thresholds(spark, large_dir):
    predictions = models.sip_stop_prediction(spark, large_dir)
    metrics = sip_stops.evaluate_stop_predictions(predictions)
    assert metrics["area_under_roc"] >= 0.55
    assert 0.5 <= metrics["predicted_share"] / metrics["actual_share"] <= 2
    predictions_pdf = predictions.toPandas()
    stop_count = predictions_pdf.stopped.sum()
    u_statistic = (
        predictions_pdf.stop_probability.rank()[predictions_pdf.stopped].sum()
        - stop_count * (stop_count + 1) / 2
    )
    assert metrics["area_under_roc"] == pytest.approx(
        u_statistic / stop_count / (len(predictions_pdf) - stop_count), 1e-3
    )


def test_high_hazard_payment_modes_get_higher_stop_probabilities(spark):
    rng = np.random.default_rng(12)
    records = [transaction(investor_id=None), transaction(amount_inr=math.nan)]
    for investor in range(600):
        mode, hazard = [("Auto", 0.01), ("Paper", 0.2), (None, 0.05)][investor % 3]
        start = rng.integers(24)
        for month in range(start, min(start + rng.geometric(hazard), 24)):
            records.append(
                transaction(
                    investor_id=str(investor),
                    payment_mode=mode,
                    transaction_date=mid_month_date(month),
                )
            )
    funds = create_small_df(spark, [(1, None)], "amfi_code bigint, plan string")
    transactions = clean(raw(spark, TRANSACTIONS, records), TRANSACTIONS, funds)
    assert (
        sip_stops.evaluate_stop_predictions(
            sip_stops.predict_stops(transactions, funds)
        )["area_under_roc"]
        > 0.7
    )


def test_inflow_forecast_follows_trend_and_ignores_outliers(spark):
    records = [
        transaction(
            amfi_code=code,
            transaction_date=mid_month_date(month),
            amount_inr=1e4 * code * 1.02**month,
        )
        for code in (1, 2)
        for month in range(36)
    ]
    records += [
        transaction(transaction_date=mid_month_date(month), amount_inr=1e6)
        for month in (22, 32)
    ]
    records += [
        transaction(amfi_code=3),
        transaction(transaction_type="LUMPSUM", transaction_date=mid_month_date(35)),
    ]
    transactions = clean(
        raw(spark, TRANSACTIONS, records), TRANSACTIONS, fund_codes(spark, 1, 2, 3)
    )
    actual, forecast = zip(
        *rows(sip_forecast.forecast_inflows(transactions), "actual_inr", "forecast_inr")
    )
    assert len(actual) == 6 and forecast == pytest.approx(actual, rel=0.07)


@pytest.mark.parametrize("age", [40, 70])
def test_stop_and_inflow_models_train_on_old_history(spark, age):
    def make_instalment(investor: str, month: int, **fields: object) -> dict:
        return transaction(
            investor_id=investor, transaction_date=mid_month_date(month), **fields
        )

    records = [make_instalment(f"P{n}", 0, payment_mode="Paper") for n in range(60)]
    records += [
        make_instalment(f"A{n}", month, payment_mode="Auto")
        for n in range(60)
        for month in (0, 1)
    ]
    records += [
        make_instalment("G", month, amfi_code=2, amount_inr=1e7 * 1.04**month)
        for month in range(-60, 1)
    ]
    records += [
        make_instalment(mode, age, payment_mode=mode) for mode in ("Auto", "Paper")
    ] + [make_instalment("Z", age + 3)]
    funds = create_small_df(
        spark, [(1, None), (2, None)], "amfi_code bigint, plan string"
    )
    transactions = clean(raw(spark, TRANSACTIONS, records), TRANSACTIONS, funds)

    probabilities = dict(
        rows(
            sip_stops.predict_stops(transactions, funds),
            "investor_id",
            "stop_probability",
        )
    )
    assert probabilities["Paper"] > probabilities["Auto"] + 0.3
    forecasts = rows(
        sip_forecast.forecast_inflows(transactions), "month_date", "forecast_inr"
    )
    assert forecasts[0][1] < forecasts[1][1] < forecasts[2][1]


def test_held_out_months_supply_labels_without_leaking_into_predictions(spark, odd_dir):
    market = Market(spark, odd_dir)
    transactions = market.transactions
    funds = market.funds
    perturbed = transactions.where(
        "transaction_date < '2023-11-01' OR hash(arrival_no) > 0"
    )
    stops = sip_stops.predict_stops(transactions, funds)
    forecasts = sip_forecast.forecast_inflows(transactions)
    assert_rows_equal(
        sip_stops.predict_stops(perturbed, funds).drop("stopped"), stops.drop("stopped")
    )
    assert_rows_equal(
        sip_forecast.forecast_inflows(perturbed).drop("actual_inr"),
        forecasts.drop("actual_inr"),
    )

    sips = (
        run_reference_sql("clean_transactions", odd_dir)
        .df()
        .query("transaction_type == 'SIP'")
    )
    sips["month"] = sips.transaction_date.dt.strftime("%Y-%m")
    months_by_plan = sips.groupby(["investor_id", "amfi_code"]).month.agg(set)
    active_plans = [
        (*plan, max(months) == "2023-10")
        for plan, months in months_by_plan.items()
        if "2023-10" in months
    ]
    assert_rows_equal(stops.drop("stop_probability"), active_plans)
    inflows = sips.groupby(["amfi_code", "month"]).amount_inr.sum()
    baselines = (
        sips[sips.month.between("2022-11", "2023-10")]
        .groupby("amfi_code")
        .amount_inr.sum()
        / 12
    )
    expected = [
        (
            code,
            datetime.date.fromisoformat(f"{month}-01"),
            inflows.get((code, month), 0.0),
            baseline,
        )
        for code, baseline in baselines.items()
        for month in ("2023-11", "2023-12", "2024-01")
    ]
    assert_rows_equal(forecasts.drop("forecast_inr"), expected)


def test_inflow_forecast_beats_yearly_mean_baseline(spark, large_dir):
    forecasts = models.sip_inflow_forecast(spark, large_dir)
    errors = sip_forecast.forecast_errors(forecasts)
    assert errors.forecast_error <= 0.9 * errors.baseline_error
    assert forecasts.where("(forecast_inr >= 0) IS NOT TRUE").isEmpty()


def test_volatility_model_recovers_simulated_garch_parameters(spark):
    rng, variance, returns = np.random.default_rng(10), 1.0, []
    for shock in rng.standard_t(6, 8000) * math.sqrt(4 / 6):
        returns.append(0.01 * math.sqrt(variance) * shock)
        variance = 0.04 + 0.08 * variance * shock**2 + 0.88 * variance
    returns_by_fund = {
        1: returns,
        2: returns + [0.06, -0.06],
        3: [0.0] * 40,
        4: returns[:29],
        5: [0.0] * 200 + [0.01],
    }
    returns_df = daily_returns(
        prices(
            spark, {code: compound(series) for code, series in returns_by_fund.items()}
        )
    )
    fits = {
        row.amfi_code: row
        for row in volatility.forecast_volatility(returns_df, horizon_days=21).collect()
    }

    fit = fits[1]
    assert set(fits) == {1, 2, 3, 5} and fit.converged
    assert (fit.reaction, fit.memory) == pytest.approx((0.08, 0.88), abs=0.03)
    assert fit.degrees_of_freedom == pytest.approx(6, abs=1)
    expected_horizon_volatility = 0.01 * math.sqrt(
        sum(1 + (variance - 1) * 0.96**step for step in range(21))
    )
    assert fit.horizon_volatility == pytest.approx(expected_horizon_volatility, 0.1)
    assert fit.next_day_var == pytest.approx(
        3.1427 * math.sqrt(4 / 6) * 0.01 * math.sqrt(variance), 0.1
    )
    assert fits[2].forecast_volatility > 1.5 * fits[2].long_run_volatility
    assert (fits[3].reaction, fits[3].forecast_volatility, fits[3].next_day_var) == (
        None,
        0,
        0,
    )
    assert math.isfinite(fits[5].forecast_volatility)


def test_volatility_fit_reports_non_convergence_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(volatility, "_MAX_STEPS", 1)
    returns_df = daily_returns(
        prices(spark, {1: compound(np.random.default_rng(14).standard_t(3, 500) / 200)})
    )
    assert rows(volatility.forecast_volatility(returns_df), "converged") == [(False,)]


def test_daily_and_weekly_sampling_give_same_monthly_volatility(spark):
    navs = compound(np.random.default_rng(15).normal(0, 0.01, 7000))
    weekly_navs = [nav if n % 7 == 0 else None for n, nav in enumerate(navs)]
    result = volatility.forecast_volatility(
        daily_returns(prices(spark, {1: navs, 2: weekly_navs}))
    )
    monthly_volatility = pytest.approx(0.01 * math.sqrt(365.25 / 12), rel=0.1)
    assert rows(result, "days_per_price", "horizon_volatility") == [
        (1, monthly_volatility),
        (7, monthly_volatility),
    ]


def test_volatility_forecast_beats_sample_volatility_on_held_out_month(spark):
    rng = np.random.default_rng(16)
    variance = np.ones(80)
    returns = []
    for shocks in rng.standard_t(8, (1030, 80)) * math.sqrt(6 / 8):
        returns.append(0.01 * np.sqrt(variance) * shocks)
        variance = 0.02 + (0.1 * shocks**2 + 0.88) * variance
    train = np.array(returns[:1000])
    held_out = np.array(returns[1000:])
    result = volatility.forecast_volatility(
        daily_returns(prices(spark, dict(enumerate(map(compound, train.T))))), 30
    )
    forecast = np.array(rows(result, "amfi_code", "horizon_volatility"))[:, 1]

    def mean_abs_log_error(predicted: np.ndarray) -> float:
        return np.abs(np.log(predicted / np.linalg.norm(held_out, axis=0))).mean()

    assert mean_abs_log_error(forecast) < 0.85 * mean_abs_log_error(
        train.std(axis=0) * math.sqrt(30)
    )
