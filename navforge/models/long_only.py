"""Long-only mean-variance optimisation over a few hundred funds, run within a single efficient frontier task."""

import numpy as np

TOLERANCE = 1e-12

_LOG_RISK_TOLERANCE_BOUNDS = (-25.0, 15.0)
_BISECTION_STEPS = 36


def optimise_weights(
    means: np.ndarray, deviations: np.ndarray, volatility_limit: float
) -> tuple[float, np.ndarray]:
    """Find the maximum-return weights within ``volatility_limit``, or the minimum-variance weights if it is infeasible.

    The weights minimise variance / 2 - risk_tolerance * return, where the risk tolerance is found by bisection on a
    log scale. Returns the risk tolerance and the weights.
    """
    covariance = deviations @ deviations.T
    weights = (np.arange(len(means)) == means.argmax()).astype(float)
    low, high = _LOG_RISK_TOLERANCE_BOUNDS
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        weights = _solve_active_set(covariance, means, np.exp(middle), weights)
        is_feasible = (
            np.linalg.norm(weights @ deviations) <= volatility_limit + TOLERANCE
        )
        low, high = (middle, high) if is_feasible else (low, middle)
    return np.exp(low), _solve_active_set(covariance, means, np.exp(low), weights)


def _solve_active_set(
    covariance: np.ndarray,
    means: np.ndarray,
    risk_tolerance: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Run the active-set method: each step drops a fund whose weight reaches zero or adds the one with the lowest gradient."""
    weights = initial_weights.copy()
    support = np.flatnonzero(initial_weights)
    visited = set()
    # Stop when a set of funds repeats. Only rounding errors can cause cycling, so no further improvement is possible.
    while (support_key := frozenset(support)) not in visited:
        scaled_returns = risk_tolerance * (means - means[support].max())
        target_weights = _solve_equality_constrained(
            covariance[np.ix_(support, support)], scaled_returns[support]
        )
        negative_indices = np.flatnonzero(target_weights < 0)
        if len(negative_indices):
            step_sizes = weights[support[negative_indices]] / (
                weights[support[negative_indices]] - target_weights[negative_indices]
            )
            weights[support] = (
                weights[support]
                + step_sizes.min() * (target_weights - weights[support])
            ).clip(0)
            blocking_index = negative_indices[step_sizes.argmin()]
            weights[support[blocking_index]] = 0
            support = np.delete(support, blocking_index)
        else:
            visited.add(support_key)
            weights[support] = target_weights
            gradient = target_weights @ covariance[support] - scaled_returns
            if gradient.min() < gradient[support].min() - TOLERANCE * (
                1 + risk_tolerance
            ):
                support = np.append(support, gradient.argmin())
    return weights


def _solve_equality_constrained(
    covariance: np.ndarray, scaled_returns: np.ndarray
) -> np.ndarray:
    """Solve for the optimal weights that sum to 1, allowing negative weights.

    A small ridge term keeps the KKT system non-singular when funds are identical.
    """
    size = len(scaled_returns)
    kkt_matrix = np.ones((size + 1, size + 1))
    kkt_matrix[:size, :size] = covariance + 1e-14 * np.diag(1 + np.diag(covariance))
    kkt_matrix[size, size] = 0
    return np.linalg.solve(kkt_matrix, np.append(scaled_returns, 1))[:size]
