"""Categorical values in the fund data, with their normalisation and classification rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper, when

# Transaction types and KYC (know your customer) statuses.
TRANSACTION_TYPES = SIP, LUMPSUM, REDEMPTION = "SIP", "LUMPSUM", "REDEMPTION"
KYC_STATUSES = VERIFIED, PENDING = "Verified", "Pending"

# Peer groups for performance comparison. The first three are sub-categories in the fund master.
CAP_CATEGORIES = ("Large Cap", "Mid Cap", "Small Cap")
DEBT = "Debt"
HYBRID = "Hybrid"
OTHER_EQUITY = "Equity (Other)"
PERFORMANCE_CATEGORIES = (*CAP_CATEGORIES, DEBT, HYBRID, OTHER_EQUITY)

# Minimum score for each grade, and the fallback grade for all other funds.
GRADE_THRESHOLDS = (("A+", 90), ("A", 80), ("B+", 70), ("B", 60))
LOWEST_GRADE = "C"


def normalize_transaction_type(trimmed: Column) -> Column:
    """Map to one of ``TRANSACTION_TYPES``, ignoring case. Null and unknown values default to ``SIP``."""
    uppercased = upper(trimmed)
    return (
        when(uppercased == LUMPSUM, LUMPSUM)
        .when(uppercased == REDEMPTION, REDEMPTION)
        .otherwise(SIP)
    )


def normalize_kyc(trimmed: Column) -> Column:
    """Return ``VERIFIED`` for an exact match and ``PENDING`` for anything else, including null."""
    return when(trimmed == VERIFIED, VERIFIED).otherwise(PENDING)


def negative_flag(value: Column) -> Column:
    """Return 1 for a negative value and 0 for anything else, including null."""
    return when(value < 0, 1).otherwise(0)


def signed_amount() -> Column:
    """Return the transaction amount as a signed fund inflow, negative for redemptions."""
    amount = col("amount_inr")
    return when(col("transaction_type") == REDEMPTION, -amount).otherwise(amount)


def performance_category(category: Column, sub_category: Column) -> Column:
    """Map a fund's category and sub-category to its peer group for performance comparison."""
    return (
        when(category == DEBT, DEBT)
        .when(sub_category.isin(*CAP_CATEGORIES), sub_category)
        .when(category.contains(HYBRID) | sub_category.contains(HYBRID), HYBRID)
        .otherwise(OTHER_EQUITY)
    )


def grade(
    score: Column, floors: Sequence[tuple[str, float]] = GRADE_THRESHOLDS
) -> Column:
    """Return the highest grade whose threshold the unrounded score meets."""
    return coalesce(
        *(when(score >= threshold, name) for name, threshold in floors),
        lit(LOWEST_GRADE)
    )


def risk_profile(alpha: Column, beta: Column) -> Column:
    """Classify a fund's market risk profile from its alpha and beta."""
    return (
        when(beta > 1, "Aggressive")
        .when(beta.between(-0.1, 0.1) & (alpha > 0), "Market-Neutral")
        .when(beta < 0.8, "Defensive")
        .otherwise("Market-Like")
    )
