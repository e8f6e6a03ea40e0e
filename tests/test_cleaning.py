"""Tests for cleaning rules and data quality checks, using handcrafted rows."""

import logging
import math

import pytest
from pyspark.sql.functions import lit

from navforge import datasets
from navforge.market import Market
from navforge.operators.cleaning import (
    AUDIT_COUNTS,
    clean,
    clean_with_audit,
    deduplicate_prices,
)
from navforge.operators.series import forward_fill
from navforge.plans.analytics import validate_inputs
from navforge.runtime import create_small_df
from tests.builders import day, fund_codes, raw, transaction
from tests.support import assert_rows_equal, rows


def make_price_rows(*records: tuple) -> list[dict]:
    return [dict(zip(["amfi_code", "date", "nav"], record)) for record in records]


def audited(spark, dataset, records, known=(1,)):
    """Return the cleaned rows and non-zero audit counts, asserting that the rows match the output of ``clean``."""
    raw_df = raw(spark, dataset, records)
    fund_master_df = fund_codes(spark, *known, None)
    cleaned_df, get_counts = clean_with_audit(raw_df, dataset, fund_master_df)
    cleaned_rows = rows(cleaned_df)
    assert cleaned_rows == rows(clean(raw_df, dataset, fund_master_df))
    assert tuple(get_counts()) == AUDIT_COUNTS
    return cleaned_rows, {name: count for name, count in get_counts().items() if count}


def test_dropped_prices_are_counted_under_first_failed_rule(spark):
    records = make_price_rows(
        (1, "2024-01-01", 10),
        (1, "2024-01-01", 11),
        (1, "2024-01-02", 0),
        (1, "2024-01-02", 12),
        (1, "2024-01-03", math.nan),
        (1, "2024-02-30", 13),
        (1, None, -1),
        (1, "2024-01-04", 14),
        (9, "bad", 15),
        (None, "2024-01-04", 16),
    )
    cleaned_rows, counts = audited(spark, datasets.NAV_HISTORY, records)
    assert cleaned_rows == [(1, day(0), 10), (1, day(3), 14)]
    drop_counts = {
        "orphans": 2,
        "bad_keys": 2,
        "duplicates": 2,
        "non_positive": 1,
        "missing_values": 1,
    }
    assert counts == {"rows_in": 10, "rows_out": 2} | drop_counts


def test_transactions_keep_duplicates_and_validate_amount_before_date(spark):
    records = [
        transaction(),
        transaction(),
        transaction(amount_inr=-1.0, transaction_date="bad", kyc_status="?"),
        transaction(amount_inr=math.inf),
        transaction(transaction_date="bad", kyc_status=None),
    ]
    cleaned_rows, counts = audited(spark, datasets.TRANSACTIONS, records)
    assert [row[0] for row in cleaned_rows] == [0, 1]
    drop_counts = {"bad_keys": 1, "non_positive": 1, "missing_values": 1}
    assert counts == {"rows_in": 5, "rows_out": 2, "kyc_coerced": 1} | drop_counts


def test_anomalous_vendor_metrics_are_flagged_but_not_dropped(spark):
    metrics = [(1, "-0.1", "-0.1"), (2, "0", "5.0"), (3, None, "5.1")]
    records = [
        dict(zip(["amfi_code", "sharpe_ratio", "expense_ratio_pct"], values))
        for values in metrics
    ]
    cleaned_rows, counts = audited(
        spark, datasets.SCHEME_PERFORMANCE, records, known=(1, 1, 2, 3)
    )
    assert [row[-1] for row in cleaned_rows] == [1, 0, 0]
    assert counts == {
        "rows_in": 3,
        "rows_out": 3,
        "negative_sharpe": 1,
        "expense_out_of_range": 2,
    }


def test_deduplication_does_not_fill_nulls_from_later_rows(spark):
    records = [
        {
            "arrival_no": 9,
            "amfi_code": 1,
            "fund_house": "Late",
            "expense_ratio_pct": "1",
        },
        {
            "arrival_no": 2,
            "amfi_code": 1,
            "fund_house": " ",
            "launch_date": " 2024-01-01 ",
        },
    ]
    funds_df = clean(raw(spark, datasets.FUND_MASTER, records), datasets.FUND_MASTER)
    assert rows(funds_df, "fund_house", "expense_ratio_pct", "launch_date") == [
        (None, None, day(0))
    ]


@pytest.mark.parametrize("dataset", datasets.DATASETS, ids=lambda dataset: dataset.name)
def test_cleaning_is_idempotent(spark, odd_dir, dataset):
    market = Market(spark, odd_dir)
    cleaned_df = market.cleaned(dataset)
    input_df = (
        cleaned_df.withColumn("arrival_no", lit(0)) if dataset.key else cleaned_df
    )
    assert cleaned_df.dtypes == list(dataset.clean_types.items())
    assert_rows_equal(clean(input_df, dataset, market.funds), cleaned_df, tolerance=0)


def test_forward_fill_is_partitioned_by_fund_without_lookahead(spark):
    navs = [(1, 0, None), (1, 1, 5), (1, 2, -1), (1, 3, 7), (2, 4, math.nan)]
    raw_df = raw(
        spark,
        datasets.NAV_HISTORY,
        make_price_rows(*((code, str(day(n)), nav) for code, n, nav in navs)),
    )
    assert rows(forward_fill(deduplicate_prices(raw_df, fund_codes(spark, 1, 2)))) == [
        (1, day(0), None, None, False),
        (1, day(1), 5, day(1), False),
        (1, day(2), 5, day(1), True),
        (1, day(3), 7, day(3), False),
        (2, day(4), None, None, False),
    ]


def test_validation_warns_on_duplicate_rows_but_not_nulls(spark, caplog):
    inputs = {
        datasets.NAV_HISTORY: create_small_df(
            spark, [(1, None)] * 3 + [(2, "x")], "a int, b string"
        ),
        datasets.BENCHMARKS: create_small_df(spark, [(None,)], "c int"),
    }
    with caplog.at_level(logging.WARNING, "navforge"):
        report = rows(validate_inputs(inputs))
    assert report == [
        ("benchmark_indices", "c", 1, 1, 1, 1, 0, True),
        ("nav_history", "a", 0, 4, 2, 3, 2, False),
        ("nav_history", "b", 3, 4, 2, 3, 2, False),
    ]
    assert caplog.messages == ["nav_history has 2 duplicate rows"]
