"""Market-wide fund performance analysis, with shared intermediate results computed once and cached."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.operators import scoring
from navforge.operators.metrics import compute_fund_metrics, compute_year_end_metrics
from navforge.operators.panel import PANEL_INDICES, BenchmarkPanel
from navforge.runtime import materialize

_FUND_COLUMNS = ("amfi_code", "scheme_name", "fund_house")
_REQUIRED_METRICS = ("price_count", "last_date", "annualized_volatility")

# The columns of each per-fund result table.
RESULT_COLUMNS = {
    "fund_cagr": (
        *_FUND_COLUMNS,
        "category",
        "sub_category",
        "cagr_1y",
        "cagr_3y",
        "cagr_5y",
    ),
    "sharpe_ratios": (
        *_FUND_COLUMNS,
        "sub_category",
        "annualized_return",
        "annualized_volatility",
        "sharpe_ratio",
    ),
    "sortino_ratios": (*_FUND_COLUMNS, "downside_deviation", "sortino_ratio"),
    "alpha_beta": (*_FUND_COLUMNS, "alpha", "beta"),
    "max_drawdown": (*_FUND_COLUMNS, "max_drawdown", "peak_date", "trough_date"),
    "fund_scorecard": (
        *_FUND_COLUMNS,
        *(
            "category",
            "sub_category",
            "expense_ratio_pct",
            "cagr_3y",
            "sharpe_ratio",
            "alpha",
            "max_drawdown",
        ),
        *("composite_score", "grade"),
    ),
}


class PerformanceAnalysis:
    """Metrics, scorecard and comparisons for all funds.

    The prices are scanned once to build ``metrics``, a table with one row per fund that downstream results reuse.

    Args:
        score_only: Skip the expensive metrics that ``scorecard``, ``panel`` and ``tracking_error`` do not need.
    """

    def __init__(
        self,
        funds: DataFrame,
        prices: DataFrame,
        benchmarks: DataFrame,
        assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
        score_only: bool = False,
    ):
        self.funds = funds
        self.prices = prices
        self.benchmarks = benchmarks
        self.assumptions = assumptions
        self._score_only = score_only
        self._scored = list(assumptions.score_weights)

    @cached_property
    def metrics(self) -> DataFrame:
        """Names, categories, expense ratio and metrics for every fund, including funds without prices."""
        fund_attributes = self.funds.select(
            *_FUND_COLUMNS, "category", "sub_category", "expense_ratio_pct"
        )
        metrics_df = fund_attributes.join(
            compute_fund_metrics(self.prices, self.benchmarks, self.assumptions),
            "amfi_code",
            "left",
        )
        if self._score_only:
            required_cols = {
                *RESULT_COLUMNS["fund_scorecard"],
                *self._scored,
                *_REQUIRED_METRICS,
            }
            metrics_df = metrics_df.select(
                *(name for name in metrics_df.columns if name in required_cols)
            )
        return materialize(metrics_df)

    @cached_property
    def graded(self) -> DataFrame:
        """``metrics`` with score, grade and a ``scored`` struct of the values used to compute the score."""
        grades = scoring.compute_scores(
            self.metrics, assumptions=self.assumptions
        ).select(
            "amfi_code",
            struct(*self._scored).alias("scored"),
            "composite_score",
            "grade",
        )
        return materialize(self.metrics.join(grades, "amfi_code"))

    @cached_property
    def scorecard(self) -> DataFrame:
        """Each fund's score, grade and scoring metrics, with missing metrics imputed by the median."""
        imputed_df = self.graded.drop(*self._scored).select("*", "scored.*")
        return imputed_df.selectExpr(
            *dict.fromkeys([*RESULT_COLUMNS["fund_scorecard"], *self._scored])
        )

    @cached_property
    def panel(self) -> BenchmarkPanel:
        """The top five funds compared with the market indices over the last three years."""
        latest_date = self.metrics.agg(F.max("last_date")).first()[0]
        indices = dict(PANEL_INDICES)
        indices.setdefault(self.assumptions.market_index, self.assumptions.market_index)
        return BenchmarkPanel(
            self.prices, self.benchmarks, self.scorecard, latest_date, indices=indices
        )

    @cached_property
    def tracking_error(self) -> DataFrame:
        """The tracking error of the panel's funds."""
        return materialize(self.panel.tracking_error(self.assumptions))

    def results(self) -> dict[str, DataFrame]:
        """Return the six per-fund result tables, each limited to funds with enough prices for its metrics."""
        min_ratio_prices = self.assumptions.min_returns + 1
        min_prices = {
            "fund_cagr": 2,
            "sharpe_ratios": min_ratio_prices,
            "sortino_ratios": min_ratio_prices,
            "alpha_beta": 1,
            "max_drawdown": 2,
        }
        tables = {
            name: self.metrics.filter(col("price_count") >= min_count).select(
                *RESULT_COLUMNS[name]
            )
            for name, min_count in min_prices.items()
        }
        return tables | {"fund_scorecard": self.scorecard}

    def sharpe_vs_sortino(self) -> DataFrame:
        """Return the Sharpe and Sortino ratios of funds with enough price history."""
        eligible_df = self.metrics.filter(
            col("price_count") > self.assumptions.min_returns
        )
        return eligible_df.select(
            "amfi_code", "scheme_name", "sharpe_ratio", "sortino_ratio"
        )

    def graded_metrics(self) -> DataFrame:
        """Return each fund's names, score, grade and metrics, without median imputation."""
        return self.graded.drop(
            "category",
            "sub_category",
            "expense_ratio_pct",
            "price_count",
            "last_date",
            "scored",
        )

    def summary(self) -> DataFrame:
        """Return ``graded_metrics`` with the tracking error of the top five funds."""
        tracking_errors = self.tracking_error.select("amfi_code", "tracking_error_pct")
        return self.graded_metrics().join(tracking_errors, "amfi_code", "left")

    def category_medians(self) -> DataFrame:
        """Return the median CAGR per performance category and horizon."""
        return scoring.compute_category_median_cagr(
            self.metrics.filter("price_count >= 2")
        )

    def findings(self) -> DataFrame:
        """Return the ten key findings."""
        return scoring.findings(self.summary(), self.category_medians())

    def scorecard_by_year(self) -> DataFrame:
        """Return year-end scores and grades among the funds with prices that year, with the previous year's grade."""
        yearly_metrics = compute_year_end_metrics(
            self.prices, self.benchmarks, self.assumptions
        )
        score_inputs = yearly_metrics.join(
            self.funds.select("amfi_code", "expense_ratio_pct"), "amfi_code"
        )
        score_inputs = materialize(
            score_inputs.select("year", "amfi_code", *self._scored)
        )
        scored_df = scoring.compute_scores(score_inputs, ["year"], self.assumptions)
        previous_year_window = (
            Window.partitionBy("amfi_code").orderBy("year").rangeBetween(-1, -1)
        )
        previous_grade = (
            F.max("grade").over(previous_year_window).alias("previous_grade")
        )
        return scored_df.select(
            "year", "amfi_code", "composite_score", "grade", previous_grade
        )
