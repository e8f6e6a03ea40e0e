"""Risk parity model portfolios built from each fund house's top-scoring funds."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    covar_samp,
    desc_nulls_last,
    expr,
    get,
    lit,
    when,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.models.arrays import to_list_array, to_symmetric_matrices
from navforge.operators.ordering import top_n_per_group
from navforge.operators.series import daily_returns
from navforge.runtime import materialize_as_parquet

# The unnormalised weights diverge if some combination of the funds has zero variance, so no solution exists.
_DIVERGENCE_THRESHOLD = 1e6
_MAX_NEWTON_STEPS = 500


def risk_parity_allocation(
    scores: DataFrame,
    prices: DataFrame,
    top_n: int = 5,
    min_history: int = 252,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute risk parity weights for the ``top_n`` highest-scoring funds of each fund house.

    Eligible funds have at least ``min_history`` returns and non-zero volatility. Covariances are computed over the
    days on which all of a house's selected funds have a return. Weight and volatility are null unless ``status`` is
    ``solved``. The other statuses are ``too_few_days``, ``no_solution`` if no weights give equal, positive risk
    contributions, and ``not_converged`` if the solver reached its iteration limit.

    Args:
        scores: One row per fund with ``fund_house``, ``price_count``, ``annualized_volatility`` and
            ``composite_score``.
    """
    candidates = scores.dropna(subset="fund_house").filter(
        (col("price_count") > min_history) & (col("annualized_volatility") > 0)
    )
    top_funds = top_n_per_group(
        candidates,
        "fund_house",
        [desc_nulls_last("composite_score"), "amfi_code"],
        top_n,
    )
    member_count = count("*").over(Window.partitionBy("fund_house")).alias("members")
    selected_funds = materialize_as_parquet(
        top_funds.select("fund_house", "amfi_code", "place", member_count)
    )

    # Spark pushes the semi join down to the scan, so prices of unselected funds are never shuffled.
    returns = daily_returns(prices.join(selected_funds, "amfi_code", "left_semi"))
    house_covariances = _compute_covariances(
        returns.join(selected_funds, "amfi_code"), top_n
    )
    result = arrow_udf(_solve_fund_houses, "status string, solution array<double>")(
        "covariances", "members"
    )
    has_enough_days = col("common_days") >= assumptions.min_returns
    solutions = house_covariances.withColumn(
        "result", when(has_enough_days, result)
    ).select("fund_house", "common_days", "result.*")
    return selected_funds.join(solutions, "fund_house", "left").select(
        "fund_house",
        "amfi_code",
        expr("coalesce(common_days, 0) AS common_days"),
        get("solution", "place").alias("weight"),
        (get("solution", 0) * assumptions.root_days).alias("portfolio_volatility"),
        coalesce("status", lit("too_few_days")).alias("status"),
    )


def _compute_covariances(returns: DataFrame, top_n: int) -> DataFrame:
    """Return each fund house's ``common_days`` and the upper triangle of its covariance matrix over those days."""
    return_cols = {rank: f"return_{rank}" for rank in range(1, top_n + 1)}
    pivot_exprs = [
        expr(f"max(if(place = {rank}, daily_return, NULL)) AS {name}")
        for rank, name in return_cols.items()
    ]
    upper_triangle = [
        covar_samp(*pair)
        for pair in combinations_with_replacement(return_cols.values(), 2)
    ]
    return (
        returns.groupBy("fund_house", "members", "date")
        .agg(count("daily_return").alias("priced"), *pivot_exprs)
        .filter("priced = members")
        .groupBy("fund_house", "members")
        .agg(
            count("*").alias("common_days"), array(*upper_triangle).alias("covariances")
        )
    )


def _solve_fund_houses(covariances: pa.Array, members: pa.Array) -> pa.Array:
    """Return each fund house's solver status and an array of its daily portfolio volatility followed by the weights."""
    matrices = to_symmetric_matrices(covariances)
    solutions = np.full((len(matrices), matrices.shape[1] + 1), np.nan)
    statuses = []
    for solution, matrix, fund_count in zip(solutions, matrices, members.to_pylist()):
        covariance = matrix[:fund_count, :fund_count]
        status, weights = _equal_risk_weights(covariance)
        statuses.append(status)
        if weights is not None:
            solution[: fund_count + 1] = (
                np.sqrt(weights @ covariance @ weights),
                *weights,
            )
    return pa.StructArray.from_arrays(
        [statuses, to_list_array(solutions)], ["status", "solution"]
    )


def _equal_risk_weights(covariance: np.ndarray) -> tuple[str, np.ndarray | None]:
    """Minimise x'Rx / 2 - sum(log x) for the correlation matrix R using damped Newton steps (Spinu, 2013)."""
    std_devs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and std_devs.all()):
        return "no_solution", None
    correlation = covariance / np.outer(std_devs, std_devs)
    x = np.ones(len(std_devs))
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = correlation @ x - 1 / x
        step = np.linalg.solve(correlation + np.diag(x**-2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        x -= step / (1 + decrement)
        if x.max() > _DIVERGENCE_THRESHOLD:
            return "no_solution", None
        if decrement < 1e-7:
            return "solved", x / std_devs / (x / std_devs).sum()
    return "not_converged", None
