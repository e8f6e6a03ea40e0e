"""Tests for pricing, positions, gains, streaks, cohorts and statements using synthetic transactions."""

import datetime
import random
from collections import Counter, defaultdict, deque

from navforge.datasets import TRANSACTIONS
from navforge.operators import gains, investors, statements
from navforge.operators.cleaning import clean
from navforge.operators.joins import FundShards
from navforge.operators.statements import build_monthly_statements
from navforge.runtime import create_small_df
from tests.builders import day, fund_codes, mid_month_date, prices, raw, transaction
from tests.support import ReadCounter, assert_rows_equal, rows


def cleaned(spark, *records):
    return clean(
        raw(spark, TRANSACTIONS, records), TRANSACTIONS, fund_codes(spark, 1, 2)
    )


def test_pricing_uses_nearest_nav_in_either_direction_and_prefers_earlier_on_tie(spark):
    records = [
        transaction(transaction_date=str(day(n))) for n in (-900, 1, 2, 3, 3, 4, 5, 900)
    ]
    prices_df = prices(spark, {1: [None, 10, None, None, None, 20]})
    priced_df = investors.price_transactions(
        cleaned(spark, *records, transaction(amfi_code=2)), prices_df
    )
    assert [nav for _, nav in rows(priced_df, "arrival_no", "nav")] == [
        10,
        10,
        10,
        10,
        10,
        20,
        20,
        20,
        None,
    ]


def test_positions_are_non_negative_and_have_null_value_without_prices(spark):
    records = [
        transaction(),
        transaction(
            transaction_type="REDEMPTION", amount_inr=40.0, transaction_date=str(day(1))
        ),
        transaction(investor_id="B", transaction_type="REDEMPTION"),
        transaction(amfi_code=2),
        transaction(investor_id=None),
    ]
    assert rows(
        investors.compute_positions(
            cleaned(spark, *records), prices(spark, {1: [10, 20]})
        )
    ) == [
        ("A", 1, day(0), 100, 40, 8, 160, day(1)),
        ("A", 2, day(0), 100, 0, None, None, None),
        ("B", 1, day(0), 0, 100, 0, 0, day(1)),
    ]


def test_sip_streak_spans_year_boundary_and_ends_at_missed_month(spark):
    records = [
        transaction(transaction_date=date)
        for date in ("2023-12-31", "2024-01-01", "2024-01-20", "2024-03-05")
    ]
    streaks_df = investors.find_sip_streaks(cleaned(spark, *records))
    assert rows(
        streaks_df, "first_month", "month_count", "instalment_count", "running"
    ) == [
        (datetime.date(2023, 12, 1), 2, 3, False),
        (datetime.date(2024, 3, 1), 1, 1, True),
    ]


def make_transaction(day_offset: int, amount: float, **fields: object) -> dict:
    """Build a purchase on ``day(day_offset)``, or a redemption if the amount is negative."""
    transaction_type = "LUMPSUM" if amount > 0 else "REDEMPTION"
    return transaction(
        transaction_date=str(day(day_offset)),
        transaction_type=transaction_type,
        amount_inr=abs(amount),
        **fields,
    )


def test_redemptions_are_fifo_and_excess_is_not_matched_to_later_purchases(spark):
    records = [
        make_transaction(0, 100.0),
        make_transaction(1, 100.0),
        make_transaction(366, -4000.0),
        make_transaction(367, 80.0),
    ]
    excluded_records = [
        make_transaction(0, amount, **overrides)
        for overrides in ({"amfi_code": 2}, {"investor_id": None})
        for amount in (9.0, -9.0)
    ]
    lots_df = gains.compute_realised_gains(
        cleaned(spark, *records, *excluded_records), prices(spark, {1: [10, 20, 40]})
    )
    assert rows(lots_df) == [
        ("A", 1, day(0), day(366), 10, 100, 300, 366, True),
        ("A", 1, day(1), day(366), 5, 100, 100, 365, False),
    ]


def test_cost_basis_of_fully_redeemed_position_sums_to_amount_paid(spark):
    records = [
        make_transaction(0, 1.0),
        make_transaction(1, 100.0),
        make_transaction(2, 0.07),
        make_transaction(3, -0.3),
        make_transaction(4, -100.77),
        make_transaction(4, 9.0),
    ]
    lots_df = gains.compute_realised_gains(
        cleaned(spark, *records), prices(spark, {1: [3500]})
    )
    expected = [
        (day(0), day(3), 0.3),
        (day(0), day(4), 0.7),
        (day(1), day(4), 100),
        (day(2), day(4), 0.07),
    ]
    assert_rows_equal(
        lots_df.select("purchase_date", "redemption_date", "cost_inr"), expected
    )


def test_lots_match_reference_fifo_queue(spark):
    rng = random.Random(7)
    trade_sizes = [-6, -2, -1, 1, 2, 3]
    trades = [
        (f"I{rng.randrange(40)}", rng.randrange(12), rng.choice(trade_sizes))
        for _ in range(600)
    ]
    queues, expected = defaultdict(deque), Counter()
    for investor, day_offset, units in sorted(
        trades, key=lambda trade: (trade[1], trade[2] < 0)
    ):
        queue = queues[investor]
        queue.extend([day_offset] * units)
        for _ in range(min(-units, len(queue))):
            expected[investor, day(queue.popleft()), day(day_offset)] += 1

    records = [
        make_transaction(day_offset, units * 10.0, investor_id=investor)
        for investor, day_offset, units in trades
    ]
    lots_df = gains.compute_realised_gains(
        cleaned(spark, *records), prices(spark, {1: [10]})
    )
    actual = rows(lots_df, "investor_id", "purchase_date", "redemption_date", "units")
    assert actual == sorted((*lot, units) for lot, units in expected.items())


def test_cohort_is_assigned_by_first_purchase_in_any_fund(spark):
    purchases = [
        ("A", 0, 1),
        ("A", 0, 2),
        ("A", 13, 2),
        ("B", 0, 1),
        ("C", 13, 1),
        (None, 0, 1),
    ]
    records = [
        transaction(
            investor_id=investor, transaction_date=mid_month_date(n), amfi_code=code
        )
        for investor, n, code in purchases
    ]
    cohorts_df = investors.compute_cohort_retention(
        cleaned(spark, *records, make_transaction(0, -5.0, investor_id="C"))
    )
    assert rows(cohorts_df) == [
        (datetime.date(2024, 1, 1), 0, 2, 300, 1),
        (datetime.date(2024, 1, 1), 13, 1, 100, 0.5),
        (datetime.date(2025, 2, 1), 0, 1, 100, 1),
    ]


def test_statements_include_inactive_months_and_accrue_fees_daily(spark):
    records = [
        make_transaction(29, 100.0),
        make_transaction(60, -500.0),
        make_transaction(30, 7.0, amfi_code=2),
        make_transaction(0, 5.0, investor_id=None),
    ]
    funds_df = create_small_df(
        spark, [(1, 3.65), (2, None)], "amfi_code bigint, expense_ratio_pct double"
    )
    result_df = build_monthly_statements(
        cleaned(spark, *records),
        prices(spark, {1: [None] * 35 + [10] * 6 + [20]}),
        funds_df,
    )
    assert_rows_equal(
        result_df,
        [
            ("A", day(0), 0, 100, 0, 0, 2 * 0.01, 100, 1),
            ("A", day(31), 100, 0, 0, 100, 10 * 0.01 + 19 * 0.02, 200, 0),
            ("A", day(60), 200, 0, 500, 300, 0, 0, 0),
        ],
    )


def test_last_month_and_shard_counts_are_computed_in_a_single_scan(spark, monkeypatch):
    captured_shards = []
    read_counter = ReadCounter(spark)
    monkeypatch.setattr(statements, "MONTHS_PER_SHARD", 2)
    monkeypatch.setattr(
        statements,
        "FundShards",
        lambda *args: captured_shards.append(FundShards(*args)) or captured_shards[0],
    )
    records = [
        make_transaction(0, 10.0),
        make_transaction(0, 10.0),
        make_transaction(60, 10.0),
        make_transaction(31, 7.0, amfi_code=2),
    ]
    funds_df = create_small_df(
        spark, [(1, None), (2, None)], "amfi_code bigint, expense_ratio_pct double"
    )
    build_monthly_statements(
        read_counter.watch(cleaned(spark, *records)), prices(spark, {1: [10]}), funds_df
    )
    assert read_counter.rows == len(records)
    # Fund 1 has 3 + 3 + 1 valuation months, and fund 2 has 2.
    assert rows(captured_shards[0].copy(fund_codes(spark, 1, 2))) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 0),
    ]


def test_statements_end_at_last_transaction_with_non_null_investor_id(spark):
    schema = "investor_id string, amfi_code bigint, transaction_date date, transaction_type string, amount_inr double"
    trades = [
        ("A", 1, day(0)),
        ("A", 1, day(0)),
        ("", None, day(31)),
        (None, 1, day(200)),
    ]
    trades_df = create_small_df(
        spark, [(*trade, "SIP", 10.0) for trade in trades], schema
    )
    prices_df = prices(spark, {1: [10]})
    funds_df = create_small_df(
        spark, [(1, None)], "amfi_code long, expense_ratio_pct double"
    )
    actual = rows(
        build_monthly_statements(trades_df, prices_df, funds_df),
        "investor_id",
        "month_date",
        "closing_inr",
        "unpriced_count",
    )
    assert actual == [("", day(31), 0, 1), ("A", day(0), 20, 0), ("A", day(31), 20, 0)]
    assert rows(build_monthly_statements(trades_df.limit(0), prices_df, funds_df)) == []
