"""Forecast each fund's volatility using a GARCH(1,1) model with Student-t innovations (Bollerslev, 1987).

The next variance is ``omega + alpha * shock^2 + beta * variance``, with ``omega`` set so that the long-run variance
equals the fund's sample variance (variance targeting). The ``reaction`` and ``memory`` columns hold alpha and beta.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    unix_date,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.functions.dates import DAYS_PER_YEAR
from navforge.models.arrays import to_list_array

VAR_TAIL_PROBABILITY = 0.01

_FIT_FIELDS = (
    "reaction",
    "memory",
    "degrees_of_freedom",
    "log_likelihood",
    "converged",
    "next_variance",
    "tail_quantile",
)
_MAX_PERSISTENCE = 0.999
_MIN_DEGREES, _MAX_DEGREES = 2.1, 100.0
_INITIAL_PARAMS = np.array([[3.5, -2.5, -3.0], [2.0, -1.5, -3.0], [0.0, -2.5, -2.0]])
_MAX_STEPS = 500

# Gaps above this multiple of a fund's median gap are pricing interruptions, and are excluded from its mean interval.
_MAX_GAP_MULTIPLE = 7


def forecast_volatility(
    returns: DataFrame,
    horizon_days: float = DAYS_PER_YEAR / 12,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Fit a model per fund and forecast its volatility for the ``horizon_days`` calendar days after ``last_date``.

    One model step is the fund's own pricing interval, ``days_per_price``, so daily and weekly priced funds are
    forecast over the same period. If the fit has not ``converged``, the best parameters found are used.

    ``long_run_volatility`` and ``forecast_volatility`` are annualised, and ``horizon_volatility`` is the standard
    deviation of the return over the whole horizon. ``next_day_var`` is the one-step 99% value at risk (VaR).
    ``horizon_var`` applies the same quantile to the horizon volatility, which is conservative. A fund with
    constant returns has null model parameters and zero volatility.
    """
    series = sort_array(
        collect_list(struct(unix_date("date").alias("day"), "daily_return"))
    )
    fitted = (
        returns.dropna(subset="daily_return")
        .groupBy("amfi_code")
        .agg(
            count("*").alias("return_count"),
            F.max("date").alias("last_date"),
            avg("daily_return").alias("mean"),
            stddev_pop("daily_return").alias("deviation"),
            series.alias("series"),
        )
        .filter(col("return_count") >= assumptions.min_returns)
        .withColumn(
            "fit", arrow_udf(_fit_garch_batch, "array<double>")("series.daily_return")
        )
        .withColumn("days_per_price", arrow_udf(_mean_day_gaps, "double")("series.day"))
        .withColumns({name: col("fit")[i] for i, name in enumerate(_FIT_FIELDS)})
    )
    persistence = col("reaction") + col("memory")
    std_dev = col("deviation")
    mean = col("mean")
    horizon_steps = horizon_days / col("days_per_price")
    # The variance reverts to its long-run level geometrically, by a factor of the persistence per step.
    excess_variance = (
        (col("next_variance") - 1)
        * (1 - F.pow(persistence, horizon_steps))
        / (1 - persistence)
    )
    horizon_volatility = std_dev * sqrt(
        horizon_steps + coalesce(excess_variance, lit(0.0))
    )
    next_day_volatility = std_dev * sqrt(coalesce("next_variance", lit(1.0)))
    quantile = coalesce("tail_quantile", lit(0.0))
    return fitted.select(
        "amfi_code",
        "return_count",
        "last_date",
        *_FIT_FIELDS[:4],
        col("converged").cast("boolean"),
        "days_per_price",
        (std_dev * sqrt(DAYS_PER_YEAR / col("days_per_price"))).alias(
            "long_run_volatility"
        ),
        (horizon_volatility * math.sqrt(DAYS_PER_YEAR / horizon_days)).alias(
            "forecast_volatility"
        ),
        horizon_volatility.alias("horizon_volatility"),
        (quantile * next_day_volatility - mean).alias("next_day_var"),
        (quantile * horizon_volatility - mean * horizon_steps).alias("horizon_var"),
    )


def _mean_day_gaps(days: pa.Array) -> pa.Array:
    gaps_per_fund = (np.diff(fund_days.values) for fund_days in days)
    return pa.array(
        [
            gaps[gaps <= _MAX_GAP_MULTIPLE * np.median(gaps)].mean()
            for gaps in gaps_per_fund
        ],
        pa.float64(),
    )


def _fit_garch_batch(series: pa.Array) -> pa.Array:
    fits = np.full((len(series), len(_FIT_FIELDS)), np.nan)
    for fit, returns in zip(fits, series):
        values = returns.values.to_numpy()
        if np.ptp(values) > 0 and np.isfinite(values.std()):
            fit[:] = _fit_garch(values)
    return to_list_array(fits)


def _fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    """Fit by maximum likelihood using the BHHH algorithm (Berndt, Hall, Hall and Hausman, 1974) with step halving."""
    squared_shocks = ((returns - returns.mean()) / returns.std()) ** 2
    raw_params = _INITIAL_PARAMS[
        _log_densities(_INITIAL_PARAMS, squared_shocks).sum(axis=1).argmax()
    ]
    perturbations = 1e-6 * np.vstack([np.zeros(3), np.eye(3)])
    for _ in range(_MAX_STEPS):
        log_densities = _log_densities(raw_params + perturbations, squared_shocks)
        log_likelihood = log_densities[0].sum()
        scores = (log_densities[1:] - log_densities[0]) / 1e-6
        step = np.linalg.solve(scores @ scores.T + 1e-3 * np.eye(3), scores.sum(axis=1))
        step /= max(1.0, np.abs(step).max())
        while (
            gain := _log_densities(raw_params + step[None], squared_shocks).sum()
            - log_likelihood
        ) < 0 and step @ step > 1e-8:
            step /= 2
        if gain > 0:
            raw_params = raw_params + step
            log_likelihood = log_likelihood + gain
        if converged := gain < 1e-3:
            break
    alpha, beta, dof = _constrain_params(raw_params[None])
    next_variance = _conditional_variances(alpha, beta, squared_shocks)[0, -1]
    log_likelihood -= len(returns) * math.log(returns.std())
    params = alpha.item(), beta.item(), dof.item()
    return (
        *params,
        log_likelihood,
        converged,
        next_variance,
        _student_t_quantile(dof.item()),
    )


def _constrain_params(
    raw_params: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map rows of three unconstrained parameters to column vectors of alpha, beta and degrees of freedom."""
    persistence, alpha_share, dof_fraction = np.hsplit(1 / (1 + np.exp(-raw_params)), 3)
    persistence = persistence * _MAX_PERSISTENCE
    return (
        persistence * alpha_share,
        persistence * (1 - alpha_share),
        _MIN_DEGREES + dof_fraction * (_MAX_DEGREES - _MIN_DEGREES),
    )


def _conditional_variances(
    alpha: np.ndarray, beta: np.ndarray, squared_shocks: np.ndarray
) -> np.ndarray:
    """Return the conditional variance at each step and one step ahead, using a prefix scan of the linear recurrence."""
    variances = np.hstack(
        [np.ones_like(beta), 1 - alpha - beta + alpha * squared_shocks]
    )
    lag = 1
    while lag <= len(squared_shocks) and beta.max() ** lag > 1e-17:
        variances[:, lag:] += beta**lag * variances[:, :-lag]
        lag *= 2
    return variances


def _log_densities(raw_params: np.ndarray, squared_shocks: np.ndarray) -> np.ndarray:
    """Return the log density of every standardised shock for each row of parameters."""
    alpha, beta, dof = _constrain_params(raw_params)
    scaled_variances = _conditional_variances(alpha, beta, squared_shocks)[:, :-1] * (
        dof - 2
    )
    log_gamma_ratio = [
        [math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)] for nu in dof.ravel()
    ]
    return (
        log_gamma_ratio
        - np.log(np.pi * scaled_variances) / 2
        - (dof + 1) / 2 * np.log1p(squared_shocks / scaled_variances)
    )


def _student_t_quantile(dof: float) -> float:
    """Return the value that a unit-variance Student-t variable exceeds with probability ``VAR_TAIL_PROBABILITY``.

    Substituting t = sqrt(dof) * tan(angle) gives the angle a density proportional to cos(angle)^(dof - 1).
    """
    angles = np.linspace(0, np.pi / 2, 1025)
    cumulative_mass = np.cumsum(
        np.r_[0, np.cos((angles[1:] + angles[:-1]) / 2) ** (dof - 1)]
    )
    return math.sqrt(dof - 2) * math.tan(
        np.interp(
            1 - 2 * VAR_TAIL_PROBABILITY, cumulative_mass / cumulative_mass[-1], angles
        )
    )
