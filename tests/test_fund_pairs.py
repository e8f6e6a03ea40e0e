"""Test tiled pairwise fund comparisons against brute force, using small blocks to force many tiles."""

import random
from collections import Counter

import numpy as np
import pytest

from navforge.market import Market
from navforge.operators import diversifiers, overlap
from navforge.operators.components import connected_components
from navforge.runtime import create_small_df
from tests.builders import day
from tests.support import assert_matches_sql, assert_rows_equal, rows


def test_overlaps_and_groups_are_independent_of_block_size(spark, odd_dir):
    market = Market(spark, odd_dir)
    overlaps_df = overlap.portfolio_overlap(market.holdings, market.funds, block_size=2)
    assert_matches_sql(overlaps_df, "portfolio_overlap", odd_dir)
    groups_df = overlap.overlap_groups(market.holdings, market.funds, block_size=2)
    assert_matches_sql(groups_df, "overlap_fund_groups", odd_dir)


def test_closest_portfolios_are_independent_of_block_size(spark, odd_dir):
    market = Market(spark, odd_dir)
    closest_df = overlap.closest_portfolios(market.holdings, market.funds, block_size=2)
    assert_matches_sql(closest_df, "closest_portfolios", odd_dir)


def test_groups_include_duplicates_and_transitive_links_within_fund_house_at_exact_threshold(
    spark,
):
    # In floating point, 500 weights of 0.1 do not sum to exactly 50.
    small_weights = {f"T{n}": 0.1 for n in range(500)}
    portfolios = {
        1: small_weights,
        2: small_weights,
        3: small_weights | {"A": 50.0},
        4: {"A": 60.0},
        5: {"A": 49.99},
        6: {"A": 49.99},
        7: small_weights,
        8: small_weights,
    }
    holdings_df = create_small_df(
        spark,
        [
            (code, day(0), stock, weight)
            for code in portfolios
            for stock, weight in portfolios[code].items()
        ],
        "amfi_code bigint, portfolio_date date, stock_symbol string, weight_pct double",
    )
    fund_houses = [
        (code, {7: "Other", 8: None}.get(code, "House")) for code in portfolios
    ]
    groups_df = overlap.overlap_groups(
        holdings_df,
        create_small_df(spark, fund_houses, "amfi_code bigint, fund_house string"),
    )
    singletons = [(code, code, 1, 0) for code in (5, 6, 7, 8)]
    assert rows(groups_df) == [
        (1, 1, 4, 2),
        (2, 1, 4, 2),
        (3, 1, 4, 3),
        (4, 1, 4, 1),
        *singletons,
    ]


def make_fund_family_holdings(spark, num_funds: int):
    """Return portfolio weights, a holdings DataFrame and a funds DataFrame for families of four funds.

    Each family shares its own stocks, and every fund holds small weights in a common set of stocks.
    """
    rng = random.Random(num_funds)
    portfolios = [
        {f"F{code // 4}-{n}": float(rng.randint(5, 30)) for n in range(4)}
        | {f"Common{n}": float(rng.randint(1, 4)) for n in range(3)}
        for code in range(num_funds)
    ]
    records = [
        (code, day(0), *holding)
        for code, weights in enumerate(portfolios)
        for holding in weights.items()
    ]
    schema = (
        "amfi_code bigint, portfolio_date date, stock_symbol string, weight_pct double"
    )
    return (
        portfolios,
        create_small_df(spark, records, schema),
        spark.range(num_funds).selectExpr("id amfi_code", "'H' fund_house"),
    )


@pytest.mark.parametrize("search", [overlap.overlap_groups, overlap.closest_portfolios])
def test_search_is_exact_and_prunes_most_pairs_in_large_house_of_dissimilar_funds(
    spark, monkeypatch, search
):
    def count_and_compare(shards_df, *args, original=overlap._compare_in_shards):
        pair_counts[num_funds] += (
            shards_df.groupBy("shard")
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
            .first()[0]
        )
        return original(shards_df, *args)

    pair_counts = Counter()
    monkeypatch.setattr(overlap, "_compare_in_shards", count_and_compare)
    for num_funds in (1200, 300):
        portfolios, holdings_df, funds_df = make_fund_family_holdings(spark, num_funds)
        result_df = search(holdings_df, funds_df, block_size=64)
    assert (
        pair_counts[1200] < 5 * pair_counts[300]
        and pair_counts[1200] < 0.1 * 1200**2 / 2
    )

    expected_closest, expected_link_counts = [], []
    for code, weights in enumerate(portfolios):
        overlaps = [
            (
                -sum(
                    min(weights[stock], other_weights.get(stock, 0))
                    for stock in weights
                ),
                n,
            )
            for n, other_weights in enumerate(portfolios)
        ]
        candidates = sorted(overlaps[:code] + overlaps[code + 1 :])
        expected_closest += [
            (code, rank, other_code, -neg_overlap)
            for rank, (neg_overlap, other_code) in enumerate(candidates[:3], 1)
        ]
        expected_link_counts.append(
            (code, sum(neg_overlap <= -50 for neg_overlap, _ in candidates))
        )
    if search is overlap.overlap_groups:
        assert rows(result_df, "amfi_code", "link_count") == expected_link_counts
    else:
        assert rows(result_df.drop("common_stocks")) == expected_closest


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 230)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 230), 999]
    ]
    assert (
        rows(connected_components(create_small_df(spark, edges, "a bigint, b bigint")))
        == expected
    )


@pytest.mark.parametrize("block_size", [4, 1000])
def test_diversifiers_match_brute_force_search(spark, monkeypatch, block_size):
    monkeypatch.setattr(diversifiers, "_FUNDS_PER_STRIP", 3)
    rng, min_days = np.random.default_rng(4), 20
    returns = rng.normal(0, 0.01, (18, 80)) + rng.normal(0, 0.01, 80) * rng.normal(
        0, 1, (18, 1)
    )
    returns[rng.random(returns.shape) < 0.1] = np.nan
    returns[0] = 0.0
    returns[1, :35] = 0.1
    returns[2, 35:] = np.nan
    returns[3, 15:] = np.nan
    returns[4] = returns[5] = -returns[6]
    returns[7] = 0.5 + returns[7] * 1e-4

    expected = []
    for code, fund_returns in enumerate(returns):
        candidates = []
        for other_code, other_returns in enumerate(returns):
            pair = np.stack([fund_returns, other_returns])[
                :, ~np.isnan(fund_returns + other_returns)
            ]
            if (
                other_code != code
                and pair.shape[1] >= min_days
                and np.ptp(pair, axis=1).all()
            ):
                candidates.append((other_code, pair.shape[1], np.corrcoef(pair)[0, 1]))
        candidates.sort(key=lambda candidate: (round(candidate[2], 9), candidate[0]))
        expected += [
            (code, rank, *candidate) for rank, candidate in enumerate(candidates[:3], 1)
        ]

    records = [
        (code, day(n), None if np.isnan(daily_return) else daily_return)
        for (code, n), daily_return in np.ndenumerate(returns)
    ]
    returns_df = create_small_df(
        spark, records, "amfi_code bigint, date date, daily_return double"
    )
    assert_rows_equal(
        diversifiers.find_best_diversifiers(
            returns_df, min_days=min_days, block_size=block_size
        ),
        expected,
    )
