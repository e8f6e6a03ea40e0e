"""The long-only efficient frontier (Markowitz, 1952) over all funds, solved by column generation.

The full covariance matrix is never built. However large the market, an efficient portfolio holds at most one more
fund than there are days, so each portfolio is solved in a single task on a small working set. A pass over all
funds then finds those that would improve it most, and these replace the zero-weight funds in the working set.
Once an iteration changes no portfolio, the frontier is optimal for the whole market.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, min_by, posexplode, struct

from navforge.models.arrays import to_list_array, to_matrix
from navforge.models.fund_risk import estimate_fund_risk
from navforge.models.long_only import TOLERANCE, optimise_weights
from navforge.operators.joins import union_all
from navforge.operators.ordering import top_n_per_group
from navforge.runtime import materialize, create_small_df

_ENTRANTS_PER_PASS = 500
_MIN_WEIGHT = 1e-9
_POINT_SCHEMA = "portfolio int, expected_return double, volatility double"
_HOLDING_SCHEMA = f"{_POINT_SCHEMA}, amfi_code bigint, weight double"
_SOLUTION_SCHEMA = f"{_POINT_SCHEMA}, appetite double, codes array<bigint>, weights array<double>, deviations array<double>"


def efficient_frontier(
    prices: DataFrame, funds: DataFrame | None = None, portfolios: int = 20
) -> DataFrame:
    """Compute optimal portfolios at evenly spaced volatilities, from minimum variance to maximum return.

    Returns one row per portfolio and holding. Return and volatility are annualised fractions, estimated by
    ``estimate_fund_risk``. Every priced fund is either a candidate or gets a row with a null portfolio and its
    exclusion reason in ``left_out``.
    """
    candidates, excluded = estimate_fund_risk(prices, funds)
    holdings = [
        (
            solution.portfolio,
            solution.expected_return,
            solution.volatility,
            code,
            weight,
        )
        for solution in _optimise_portfolios(materialize(candidates), portfolios)
        for code, weight in zip(solution.codes, solution.weights)
        if weight > _MIN_WEIGHT
    ]
    return union_all(
        [create_small_df(prices.sparkSession, holdings, _HOLDING_SCHEMA), excluded]
    )


def _optimise_portfolios(funds: DataFrame, portfolios: int) -> list[Row]:
    """Run column generation until convergence, starting from the lowest-volatility and highest-return funds."""
    fund_struct = struct("volatility", "amfi_code")
    min_volatility_fund, max_return_fund = funds.agg(
        F.min(fund_struct), min_by(fund_struct, struct(-col("mean"), fund_struct))
    ).first()
    if max_return_fund is None:
        return []

    def assign_to_all_portfolios(codes: Sequence[int]) -> list[tuple[int, int]]:
        return [
            (portfolio_id, code)
            for portfolio_id in range(1, portfolios + 1)
            for code in (*codes, max_return_fund.amfi_code)
        ]

    def to_members_df(members: list[tuple[int, int]]) -> DataFrame:
        return create_small_df(
            funds.sparkSession, members, "portfolio int, amfi_code bigint"
        )

    volatility_limits = np.linspace(
        min_volatility_fund.volatility, max_return_fund.volatility, portfolios
    )
    solutions, previous = (
        _solve_portfolios(
            funds,
            to_members_df(assign_to_all_portfolios([min_volatility_fund.amfi_code])),
            volatility_limits,
        ),
        None,
    )
    while previous is None or not np.allclose(
        _frontier_points(solutions), _frontier_points(previous), rtol=1e-8, atol=1e-10
    ):
        # Keep the minimum-variance portfolio's funds in every working set, so that every volatility limit is feasible.
        retained_members = assign_to_all_portfolios(solutions[0].codes) + [
            (solution.portfolio, code)
            for solution in solutions
            for code in solution.codes
        ]
        volatility_limits = np.linspace(
            round(solutions[0].volatility, 8), max_return_fund.volatility, portfolios
        )
        solutions, previous = (
            _solve_portfolios(
                funds,
                to_members_df(retained_members).union(
                    _find_improving_funds(funds, solutions)
                ),
                volatility_limits,
            ),
            solutions,
        )
    return solutions


def _frontier_points(solutions: Sequence[Row]) -> list[tuple[float, float]]:
    return [(solution.expected_return, solution.volatility) for solution in solutions]


def _solve_portfolios(
    funds: DataFrame, members: DataFrame, volatility_limits: np.ndarray
) -> list[Row]:
    """Optimise each portfolio over its ``members``, subject to its volatility limit. The first minimises variance."""

    def solve_group(working_set: pa.Table) -> pa.Table:
        portfolio_id = working_set["portfolio"][0].as_py()
        return _solve_portfolio(
            portfolio_id,
            working_set,
            volatility_limits[portfolio_id - 1] if portfolio_id > 1 else 0.0,
        )

    # Members are small enough to broadcast: just the current holdings plus the funds added in one pass.
    working_sets = funds.join(broadcast(members), "amfi_code").repartition(
        len(volatility_limits), "portfolio"
    )
    return sorted(
        working_sets.groupBy("portfolio")
        .applyInArrow(solve_group, _SOLUTION_SCHEMA)
        .collect()
    )


def _solve_portfolio(
    portfolio_id: int, working_set: pa.Table, volatility_limit: float
) -> pa.Table:
    codes, unique_indices = np.unique(working_set["amfi_code"], return_index=True)
    (funds,) = working_set.take(unique_indices).combine_chunks().to_batches()
    means = funds["mean"].to_numpy()
    deviations = to_matrix(funds["deviations"])
    risk_tolerance, weights = optimise_weights(means, deviations, volatility_limit)
    solution = {
        "portfolio": pa.array([portfolio_id], pa.int32()),
        "expected_return": [weights @ means],
        "volatility": [np.linalg.norm(weights @ deviations)],
        "appetite": [risk_tolerance],
        "codes": [codes[weights > 0]],
        "weights": [weights[weights > 0]],
        "deviations": [weights @ deviations],
    }
    return pa.table(solution)


def _find_improving_funds(funds: DataFrame, solutions: Sequence[Row]) -> DataFrame:
    """Return, for each portfolio, the funds with the most negative reduced cost (steepest descent of the objective)."""

    def compute_reduced_costs(means: pa.Array, deviations: pa.Array) -> pa.Array:
        deviation_matrix = to_matrix(deviations)
        reduced_costs = np.empty((len(means), len(solutions)))
        for column, solution in enumerate(solutions):
            marginal_risk = (
                deviation_matrix @ solution.deviations - solution.volatility**2
            )
            marginal_return = means.to_numpy() - solution.expected_return
            reduced_costs[:, column] = (
                marginal_risk - solution.appetite * marginal_return
            ) / (1 + solution.appetite)
        return to_list_array(reduced_costs)

    gradient = arrow_udf(compute_reduced_costs, "array<double>")("mean", "deviations")
    scored = funds.select("amfi_code", posexplode(gradient).alias("index", "slope"))
    improving = scored.filter(col("slope") < -TOLERANCE).withColumn(
        "portfolio", col("index") + 1
    )
    top_funds = top_n_per_group(
        improving, "portfolio", ["slope", "amfi_code"], _ENTRANTS_PER_PASS
    )
    return top_funds.select("portfolio", "amfi_code")
