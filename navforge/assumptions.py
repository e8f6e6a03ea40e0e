"""Market assumptions used by the analytics."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from navforge.functions.classes import GRADE_THRESHOLDS

# Weight of each metric's percentile rank in the composite score.
SCORE_WEIGHTS = {
    "cagr_3y": 0.30,
    "sharpe_ratio": 0.25,
    "alpha": 0.20,
    "expense_ratio_pct": 0.15,
    "max_drawdown": 0.10,
}


@dataclass(frozen=True)
class Assumptions:
    """Parameters shared by all return and risk metrics.

    Attributes:
        risk_free_rate: Annual risk-free rate, as a fraction.
        trading_days: Number of trading days per year.
        market_index: Benchmark index used for alpha, beta and tracking error.
        min_returns: Minimum number of daily returns required to report a risk metric.
        score_weights: Weight of each metric in the composite score. The weights sum to 1.
        grade_floors: ``(grade, minimum score)`` pairs, ordered from best to worst.
    """

    risk_free_rate: float = 0.065
    trading_days: int = 252
    market_index: str = "NIFTY100"
    min_returns: int = 30
    score_weights: Mapping[str, float] = field(
        default_factory=SCORE_WEIGHTS.copy, hash=False
    )
    grade_floors: tuple[tuple[str, float], ...] = GRADE_THRESHOLDS

    @property
    def daily_risk_free(self) -> float:
        return self.risk_free_rate / self.trading_days

    @property
    def root_days(self) -> float:
        """Annualisation factor for a daily standard deviation."""
        return math.sqrt(self.trading_days)


DEFAULT_ASSUMPTIONS = Assumptions()
