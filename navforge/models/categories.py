"""Predict a fund's category from its prices alone, to detect funds that do not behave as labelled.

The model is a regularised discriminant analysis (Friedman, 1989) with Student's t class distributions. Its
sufficient statistics are sums of products per category, so a single aggregation trains the models for all
cross-validation folds. Each fund gets an out-of-fold prediction.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    atanh,
    coalesce,
    col,
    count,
    element_at,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regr_slope,
    stddev_samp,
    xxhash64,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.functions.classes import PERFORMANCE_CATEGORIES
from navforge.functions.parsing import finite
from navforge.functions.statistics import correlation
from navforge.models.arrays import to_list_array, to_matrix, to_symmetric_matrices
from navforge.operators.scoring import with_performance_category
from navforge.operators.series import pivot_index_returns, broadcast_join_by_date
from navforge.runtime import materialize

# Benchmark indices used as factors for the correlation and beta features.
FACTORS = {
    "large": "NIFTY100",
    "mid": "MIDTIER120",
    "small": "SMALLTIER300",
    "wide": "WIDEMARKET520",
    "bond": "LONGBOND12",
}

FOLDS = 10

# Each category's covariance is shrunk towards the pooled covariance, keeping this weight on its own, plus a ridge term.
_OWN_SHARE, _RIDGE = 0.6, 1e-4
_DEGREES_OF_FREEDOM = 5


def predict_categories(
    returns: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each fund's label ``perf_cat``, its ``predicted_cat``, and the ``confidence`` of that prediction."""
    labels = with_performance_category(funds).select("amfi_code", "perf_cat")
    examples = materialize(
        _build_features(returns, benchmarks, assumptions).join(labels, "amfi_code")
    )
    moments = _compute_moments(examples, dimensions=1 + 2 * len(FACTORS))
    models = [
        _fit(np.delete(moments, fold, axis=0).sum(axis=0)) for fold in range(FOLDS)
    ]

    def predict_proba(folds: pa.Array, features: pa.Array) -> pa.Array:
        feature_matrix = to_matrix(features)
        probabilities = np.empty((len(folds), len(PERFORMANCE_CATEGORIES)))
        for fold, model in enumerate(models):
            held_out = folds.to_numpy() == fold
            probabilities[held_out] = _posterior(feature_matrix[held_out], *model)
        return to_list_array(probabilities)

    scored = examples.withColumn(
        "chances", arrow_udf(predict_proba, "array<double>")("fold", "features")
    )
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    return scored.select(
        "amfi_code",
        "perf_cat",
        element_at(lit(list(PERFORMANCE_CATEGORIES)), argmax_position).alias(
            "predicted_cat"
        ),
        array_max("chances").alias("confidence"),
    )


def category_accuracy(predictions: DataFrame) -> Row:
    """Return the number of ``funds``, the held-out ``accuracy``, and the majority-class ``baseline`` accuracy."""
    correct_count = expr("count_if(predicted_cat = perf_cat) AS hits")
    label_counts = predictions.groupBy("perf_cat").agg(
        count("*").alias("n"), correct_count
    )
    return label_counts.selectExpr(
        "sum(n) AS funds",
        "sum(hits) / sum(n) AS accuracy",
        "max(n) / sum(n) AS baseline",
    ).first()


def _build_features(
    returns: DataFrame, benchmarks: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Compute each fund's ``features`` (volatility, plus correlation and beta per factor) and assign its ``fold``."""

    def clip(value: Column, limit: float) -> Column:
        return greatest(
            least(coalesce(finite(value), lit(0.0)), lit(limit)), lit(-limit)
        )

    features = [clip(log(stddev_samp("daily_return") + 1e-5), 12.0)]
    for factor in FACTORS:
        features.append(atanh(clip(correlation("daily_return", factor), 0.999)))
        features.append(clip(regr_slope("daily_return", factor), 3.0))
    fold = pmod(xxhash64(F.min("nav"), F.max("nav"), count("*")), lit(FOLDS))
    return (
        broadcast_join_by_date(
            returns, pivot_index_returns(benchmarks, FACTORS), "left"
        )
        .groupBy("amfi_code")
        .agg(
            count("daily_return").alias("days"),
            array(*features).alias("features"),
            fold.alias("fold"),
        )
        .filter(col("days") >= assumptions.min_returns)
    )


def _compute_moments(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the Gram matrix of (1, features) per fold and category, which holds the count, sums and cross products."""
    terms = ["1D", *(f"features[{axis}]" for axis in range(dimensions))]
    sum_exprs = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    moments = np.zeros((FOLDS, len(PERFORMANCE_CATEGORIES), len(terms), len(terms)))
    for fold, category, upper_triangle in (
        examples.groupBy("fold", "perf_cat").agg(expr(f"array({sum_exprs})")).collect()
    ):
        moments[fold, PERFORMANCE_CATEGORIES.index(category)] = to_symmetric_matrices(
            pa.array([upper_triangle])
        )[0]
    return moments


def _fit(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each category's mean, precision matrix and log weight. Empty categories get a negligible weight."""
    counts = np.maximum(moments[:, 0, 0], 1e-100)
    means = moments[:, 0, 1:] / counts[:, None]
    class_covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(class_covariances, axis=0, weights=counts)
    covariances = (
        _OWN_SHARE * class_covariances
        + (1 - _OWN_SHARE) * pooled_covariance
        + _RIDGE * np.eye(means.shape[1])
    )
    return (
        means,
        np.linalg.inv(covariances),
        np.log(counts) - np.linalg.slogdet(covariances)[1] / 2,
    )


def _posterior(
    features: np.ndarray,
    means: np.ndarray,
    precisions: np.ndarray,
    log_weights: np.ndarray,
) -> np.ndarray:
    centred = features[:, None, :] - means
    squared_distances = np.einsum("fci,cij,fcj->fc", centred, precisions, centred)
    log_scores = log_weights - (_DEGREES_OF_FREEDOM + means.shape[1]) / 2 * np.log1p(
        squared_distances / _DEGREES_OF_FREEDOM
    )
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)
