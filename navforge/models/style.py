"""Returns-based style analysis (Sharpe, 1992), which models each fund as a weighted combination of market indices."""

from collections.abc import Mapping
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, count, expr

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.models.arrays import to_list_array, to_symmetric_matrices
from navforge.operators.series import pivot_index_returns, broadcast_join_by_date

# Maps each output weight column to its benchmark index.
STYLES = {
    "w_large": "NIFTY100",
    "w_mid": "MIDTIER120",
    "w_small": "SMALLTIER300",
    "w_bond": "LONGBOND12",
    "w_cash": "CASHLINE1",
}


def fit_style_weights(
    returns: DataFrame,
    benchmarks: DataFrame,
    styles: Mapping[str, str] = STYLES,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Fit each fund's index weights by least squares, constrained to be non-negative and sum to 1.

    Because the weights sum to 1, the residual is the weighted sum of the per-index residuals. The mean
    cross-products of those residuals are therefore sufficient statistics, and need only one aggregation.
    """
    index_returns = pivot_index_returns(benchmarks, styles).dropna()
    products = [
        f"avg((`{first}` - daily_return) * (`{second}` - daily_return))"
        for first, second in combinations_with_replacement(styles, 2)
    ]
    fitted = (
        broadcast_join_by_date(returns.dropna(subset="daily_return"), index_returns)
        .groupBy("amfi_code")
        .agg(
            count("*").alias("day_count"), array(*map(expr, products)).alias("products")
        )
        .filter(col("day_count") >= assumptions.min_returns)
        .withColumn("fit", arrow_udf(_solve_style_weights, "array<double>")("products"))
    )
    output_cols = [
        col("fit")[i].alias(name) for i, name in enumerate([*styles, "residual_rms"])
    ]
    return fitted.select("amfi_code", "day_count", *output_cols)


def _solve_style_weights(products: pa.Array) -> pa.Array:
    """Find the exact optimal weights and residual RMS by solving on every subset of the small set of indices."""
    gram_matrices = to_symmetric_matrices(products)
    fund_count, style_count, _ = gram_matrices.shape
    best_weights = np.zeros((fund_count, style_count))
    best_mse = np.full(fund_count, np.inf)
    for size in range(1, style_count + 1):
        for subset in map(list, combinations(range(style_count), size)):
            submatrices = gram_matrices[:, subset][:, :, subset]
            scale = np.maximum(
                np.trace(submatrices, axis1=1, axis2=2), np.finfo(float).tiny
            )[:, None, None]
            # Adding a constant to all entries preserves the optimum and, with the ridge term, keeps the system non-singular.
            raw_weights = np.linalg.solve(
                submatrices / scale + 1 + 1e-14 * np.eye(size),
                np.ones((fund_count, size, 1)),
            )[..., 0]
            weights = np.zeros((fund_count, style_count))
            weights[:, subset] = raw_weights / raw_weights.sum(axis=1, keepdims=True)
            mse = np.einsum("fi,fij,fj->f", weights, gram_matrices, weights)
            is_better = (weights >= 0).all(axis=1) & (mse < best_mse)
            best_weights[is_better], best_mse[is_better] = (
                weights[is_better],
                mse[is_better],
            )
    return to_list_array(np.column_stack([best_weights, np.sqrt(best_mse.clip(0))]))
