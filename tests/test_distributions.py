"""Tests for the pooled return distribution and sketch error bounds."""

import numpy as np
import pandas as pd
import pytest
from navforge.operators.series import daily_returns
from navforge.queries import investors, returns
from tests.builders import prices
from tests.support import rows, run_reference_sql


def is_within_rank_error(
    values: pd.Series, quantile: float, probability: float, error: float
) -> bool:
    min_rank = (values < quantile).sum()
    max_rank = (values <= quantile).sum()
    return (
        min_rank <= (probability + error) * len(values) + 1
        and max_rank >= (probability - error) * len(values) - 1
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_approx_amount_percentiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = (
        run_reference_sql("clean_transactions", data_dir)
        .df()
        .groupby(["amfi_code", "transaction_type"])
        .amount_inr
    )
    actual = rows(investors.approx_amount_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for code, transaction_type, count, min_amount, *quantiles, max_amount in actual:
        amounts = groups.get_group((code, transaction_type))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        assert all(
            is_within_rank_error(amounts, *pair, 0.005)
            for pair in zip(quantiles, [0.5, 0.9, 0.99])
        )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_approx_active_investors_are_close_to_exact_distinct_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    fund_houses = run_reference_sql("clean_fund_master", data_dir).df()[
        ["amfi_code", "fund_house"]
    ]
    transactions = (
        run_reference_sql("clean_transactions", data_dir)
        .df()
        .dropna(subset="investor_id")
        .merge(fund_houses)
    )
    months = (
        transactions.transaction_date.to_numpy().astype("datetime64[M]").astype(str)
    )
    exact = pd.concat(
        transactions.assign(period=period)
        .groupby(["fund_house", "period"])
        .investor_id.agg(["size", "nunique"])
        for period in (months, months.astype("U4"), "ALL")
    ).sort_index()
    actual = (
        investors.approx_active_investors(spark, data_dir)
        .toPandas()
        .set_index(["fund_house", "period"])
        .sort_index()
    )
    assert actual.transaction_count.to_dict() == exact["size"].to_dict()
    assert (
        (actual.investor_estimate - exact["nunique"]).abs()
        <= np.maximum(0.05 * exact["nunique"], 1)
    ).all()
