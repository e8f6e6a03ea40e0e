"""Predict which active SIPs will stop."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    first,
    floor,
    lead,
    least,
    lit,
    log10,
    struct,
    when,
)

from navforge.operators.investors import (
    POSITION_KEY,
    filter_sip_instalments,
    months_before_latest,
)
from navforge.operators.joins import join_lookup
from navforge.runtime import materialize, materialize_as_parquet

# A plan counts as stopped after this many months without an instalment.
HORIZON = 3

# Default minimum share of training rows that a category needs to get its own coefficient.
MIN_SHARE = 0.002

_PROFILE_COLUMNS = (
    "payment_mode",
    "kyc_status",
    "age_group",
    "city_tier",
    "amount_band",
)
_FEATURES = [*_PROFILE_COLUMNS, "channel", "age_band", "missed_of_six"]
_REGULARISATION_STRENGTH = 5.0


def predict_stops(
    transactions: DataFrame, funds: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``stop_probability`` and the ``stopped`` label for each plan with an instalment in the cutoff month.

    A plan is an investor's recurring purchases in one fund. The cutoff is ``HORIZON`` months before the latest
    month. A logistic regression is trained on every earlier month whose outcome was known by the cutoff, with
    features from the plan's first instalment, its recent payment regularity and the fund's distribution channel.
    Transactions after the cutoff are used only for ``stopped``.

    Args:
        min_share: Categories that occur in a smaller share of the training rows are grouped together, which bounds
            the number of coefficients. No rows are dropped.
    """
    channels = funds.selectExpr("amfi_code", "plan AS channel")
    plan_months = materialize_as_parquet(
        join_lookup(_build_plan_months(transactions), channels, "amfi_code", "left")
    )
    # All features are categorical, so the training set aggregates to one weighted row per combination.
    training = materialize(
        plan_months.filter(col("month") <= -HORIZON)
        .groupBy(*_FEATURES, col("stopped").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("plans"))
    )
    probability = _fit_stop_probability(training, min_share).alias("stop_probability")
    return plan_months.filter("month = 0").select(*POSITION_KEY, "stopped", probability)


def evaluate_stop_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC and the predicted and actual stop rates for the holdout period."""
    scored = predictions.selectExpr("double(stopped) AS label", "stop_probability")
    stop_rates = scored.selectExpr(
        "avg(stop_probability) AS predicted_share", "avg(label) AS actual_share"
    ).first()
    has_both_classes = stop_rates.actual_share not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="stop_probability").evaluate(
            scored
        )
        if has_both_classes
        else None
    )
    return {"area_under_roc": auc, **stop_rates.asDict()}


def _build_plan_months(transactions: DataFrame) -> DataFrame:
    """Build point-in-time features and the label for each plan and ``month`` (offset from the cutoff) with an instalment.

    Profile columns come from the plan's first instalment. Each plan has at most one row per month, so window
    partitions stay bounded even for pooled accounts.
    """
    plan_window = Window.partitionBy(*POSITION_KEY).orderBy("month")
    age_months = col("month") - first("month").over(plan_window)
    return (
        filter_sip_instalments(transactions)
        .withColumn("month", HORIZON - months_before_latest(transactions))
        .withColumn("amount_band", floor(log10("amount_inr")))
        .groupBy(*POSITION_KEY, "month")
        .agg(F.min(struct("transaction_date", *_PROFILE_COLUMNS)).alias("profile"))
        .withColumn("profile", first("profile").over(plan_window))
        .select(
            *POSITION_KEY,
            "month",
            *(col("profile")[name].alias(name) for name in _PROFILE_COLUMNS),
            when(age_months == 0, 0)
            .when(age_months < 12, 1)
            .otherwise(2)
            .alias("age_band"),
            (
                least(age_months + 1, lit(6))
                - count("*").over(plan_window.rangeBetween(-5, 0))
            ).alias("missed_of_six"),
            coalesce(
                lead("month").over(plan_window) > col("month") + HORIZON, lit(True)
            ).alias("stopped"),
        )
    )


def _fit_stop_probability(training: DataFrame, min_share: float) -> Column:
    """Return the fitted stop probability as a column expression, or a smoothed base rate if a class is missing."""
    label_counts = dict(training.groupBy("label").agg(F.sum("plans")).collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (total + 2))
    indicators = _one_hot_encode(training, min_share * total)
    estimator = LogisticRegression(
        weightCol="plans",
        regParam=_REGULARISATION_STRENGTH / total,
        standardization=False,
    )
    model = estimator.fit(
        training.withColumn("features", array_to_vector(array(*indicators)))
    )
    terms = [
        float(coefficient) * indicator
        for coefficient, indicator in zip(model.coefficients, indicators)
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _one_hot_encode(training: DataFrame, min_count: float) -> list[Column]:
    """Return a 0/1 indicator column for each category with a weighted training count of at least ``min_count``."""
    levels = (
        training.select("plans", *(col(name).cast("string") for name in _FEATURES))
        .unpivot("plans", _FEATURES, "feature", "level")
        .dropna()
        .groupBy("feature", "level")
        .agg(F.sum("plans").alias("plans"))
        .filter(col("plans") >= min_count)
    )
    return [
        col(name).cast("string").eqNullSafe(level).cast("double")
        for name, level, _ in sorted(levels.collect())
    ]
