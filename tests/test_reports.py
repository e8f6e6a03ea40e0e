"""Test reports, the cube, monthly flows and key constraints on inputs small enough to verify by hand."""

from datetime import date
from itertools import product

import pytest

from navforge.operators import cube, flows
from navforge.queries import cleaning
from navforge.runtime import create_small_df
from tests.builders import day, transaction, write_raw_tables
from tests.support import assert_rows_equal, rows


def collect_tuples(df, *columns):
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


@pytest.fixture(scope="module")
def funds(spark):
    records = [
        (1, "Oak", "North", "Equity", "Direct", 0.5, "Bold"),
        (2, "Oak", "North", "Equity", "Regular", 1.0, "Bold"),
        (3, "Elm", "South", "Debt", "Direct", 0.25, "Calm"),
        (4, "Ash", "South", "Debt", "Direct", None, "Bold"),
        (5, "Fir", "South", "Debt", "Direct", 0.5, None),
    ]
    base_schema = "amfi_code bigint, scheme_name string, fund_house string, category string, plan string"
    return create_small_df(
        spark, records, f"{base_schema}, expense_ratio_pct double, risk_category string"
    )


@pytest.fixture(scope="module")
def performance(spark):
    records = [
        (1, 100.0, 10.0, 1.0, 4, "High", 0.5),
        (2, 300.0, 10.01, 2.0, 3, "High", 1.0),
        (3, 300.0, None, 3.0, 2, "Low", 0.2),
        (4, None, -2.0, None, None, None, None),
    ]
    metrics_schema = "amfi_code bigint, aum_crore double, return_3yr_pct double, return_5yr_pct double"
    ratings_schema = (
        "morningstar_rating int, risk_grade string, expense_ratio_pct double"
    )
    return create_small_df(spark, records, f"{metrics_schema}, {ratings_schema}")


@pytest.fixture(scope="module")
def transactions(spark):
    records = [
        ("A", day(0), 1, "SIP", 100.0, "Goa", "T30", "18-25"),
        ("A", day(1), 1, "REDEMPTION", 30.01, "Goa", "T30", "18-25"),
        ("B", day(31), 1, "LUMPSUM", 500.0, "Assam", "B30", "26-35"),
        (None, day(95), 1, "REDEMPTION", 20.0, None, "B30", "26-35"),
    ]
    base_schema = "investor_id string, transaction_date date, amfi_code bigint, transaction_type string, amount_inr double"
    return create_small_df(
        spark,
        records,
        f"{base_schema}, state string, city_tier string, age_group string",
    )


def test_cube_counts_distinct_investors_and_distinguishes_nulls_from_rollups(
    transactions,
):
    cube_df = cube.build_transaction_cube(transactions, ["state", "transaction_type"])
    assert_rows_equal(
        cube_df.filter("rolled_up > 0"),
        [
            (1, "Goa", None, 2, 1, 130.01),
            (1, "Assam", None, 1, 1, 500.0),
            (1, None, None, 1, 0, 20.0),
            (2, None, "SIP", 1, 1, 100.0),
            (2, None, "LUMPSUM", 1, 1, 500.0),
            (2, None, "REDEMPTION", 2, 1, 50.01),
            (3, None, None, 4, 2, 650.01),
        ],
    )


def test_monthly_flows_accumulate_and_have_null_return_after_month_without_prices(
    spark, transactions
):
    records = [
        (1, day(0), 8.0),
        (1, day(30), 10.0),
        (1, day(40), 11.0),
        (1, day(100), 22.0),
    ]
    prices = create_small_df(spark, records, "amfi_code bigint, date date, nav double")
    assert_rows_equal(
        flows.compute_monthly_flows(transactions, prices),
        [
            (1, date(2024, 1, 1), 100.0, 0.0, 30.01, 69.99, 69.99, 1, None),
            (1, date(2024, 2, 1), 0.0, 500.0, 0.0, 500.0, 569.99, 1, 0.1),
            (1, date(2024, 4, 1), 0.0, 0.0, 20.0, -20.0, 549.99, 0, None),
        ],
    )


@pytest.fixture(scope="module")
def broken_keys(tmp_path_factory):
    price = {"amfi_code": 1, "date": "2024-01-01", "nav": 10.0}
    return write_raw_tables(
        tmp_path_factory.mktemp("keys"),
        fund_master=[{"amfi_code": 1, "fund_house": "North", "scheme_name": "Oak"}],
        nav_history=[
            price,
            price | {"amfi_code": 9},
            price,
            price,
            price | {"amfi_code": None},
        ],
        investor_transactions=[
            transaction(),
            transaction(amfi_code=None),
            transaction(amfi_code=8),
        ],
    )


def test_unknown_fund_code_violates_foreign_key_but_null_does_not(spark, broken_keys):
    violations = cleaning.foreign_key_violations(spark, broken_keys)
    expected = [
        ("investor_transactions", 2, "dim_fund", 8, None),
        ("nav_history", 1, "dim_fund", 9, None),
    ]
    assert rows(violations) == expected


def test_only_duplicates_after_first_row_violate_primary_key(spark, broken_keys):
    violations = cleaning.constraint_violations(spark, broken_keys).filter(
        "dataset = 'nav_history' AND violations > 0"
    )
    assert rows(violations, "rule", "violations", "first_arrival_no") == [
        ("amfi_code", 1, 4),
        ("primary_key", 2, 2),
    ]


_AMOUNTS_BY_STATE = {
    "Goa": [0.1, 0.2, 0.015, 0.015, None],
    None: [1 / 3, 2.675, 1e12 + 0.25],
    "": [None],
    "Huge": [2.0**70, 2.0**71],
    "Odd": [float("nan"), 1.0],
    "Endless": [float("inf")],
}
