"""Fund scoring and ranking: the scorecard, leaderboards and headline findings.

The operators expect one row per fund, with fund-master columns and unrounded metrics. Ties are always broken
in favour of the lower fund code.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.functions.classes import GRADE_THRESHOLDS, grade, performance_category
from navforge.functions.text import format_metric, map_labels, short_label
from navforge.operators.joins import union_all
from navforge.operators.ordering import (
    compute_group_quantiles,
    fill_with_median,
    with_percentile_rank,
    top_n_per_group,
)

# Metrics where lower is better. Drawdowns are negative, so higher is better for them.
LOWER_IS_BETTER_METRICS = (
    "expense_ratio_pct",
    "annualized_volatility",
    "downside_deviation",
)

# The number of entries on each leaderboard. The drawdown leaderboard lists the worst drawdowns.
LEADERBOARD_SIZES = {
    "cagr_1y": 10,
    "cagr_3y": 10,
    "cagr_5y": 10,
    "sharpe_ratio": 20,
    "sortino_ratio": 5,
    "alpha": 5,
    "beta": 2,
    "max_drawdown": 10,
    "composite_score": 15,
}

# Each entry is (title, metric column, value prefix, whether to format the value as a percentage).
HIGHLIGHTS = (
    ("Best Risk-Adjusted Fund", "sharpe_ratio", "Sharpe", False),
    ("Highest Alpha Producer", "alpha", "Alpha", True),
    ("Lowest Maximum Drawdown", "max_drawdown", "Drawdown", True),
    ("Highest CAGR (3Y)", "cagr_3y", "CAGR", True),
)

# The display label of each CAGR period.
PERIOD_LABELS = {"cagr_1y": "1Y", "cagr_3y": "3Y", "cagr_5y": "5Y/Max"}

# Metrics whose top fund is reported as a finding, mapped to their display scale factors.
INSIGHT_SCALES = {
    "cagr_3y": 100,
    "sharpe_ratio": 1,
    "sortino_ratio": 1,
    "max_drawdown": 100,
    "alpha": 100,
    "beta": 1,
}


def compute_scores(
    funds: DataFrame,
    by: Sequence[str] = (),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each fund's ``composite_score`` from 0 to 100, its ``grade`` and the underlying metrics.

    Missing metrics are imputed with the median, so a short history is neither rewarded nor penalised. The score is
    the weighted sum of the fund's percentile ranks. If ``by`` is given, funds are ranked within those groups.
    """
    weights = assumptions.score_weights
    fund_count = funds.count()
    group_keys = [*by, "metric"]
    direction = when(col("metric").isin(*LOWER_IS_BETTER_METRICS), -1).otherwise(1)
    long_df = funds.unpivot([*by, "amfi_code"], list(weights), "metric", "value")
    long_df = fill_with_median(long_df, "value", group_keys, fund_count).withColumn(
        "merit", direction * col("value")
    )
    ranked_df = with_percentile_rank(long_df, "merit", group_keys, fund_count)

    def pivot_metric(metric: str, column: str) -> Column:
        return expr(f"max(if(metric = '{metric}', {column}, NULL))")

    score = (
        reduce(
            operator.add,
            (
                pivot_metric(metric, "percentile") * weight
                for metric, weight in weights.items()
            ),
        )
        * 100
    )
    scores = ranked_df.groupBy(*by, "amfi_code").agg(
        *(pivot_metric(metric, "value").alias(metric) for metric in weights),
        score.alias("composite_score"),
    )
    return scores.withColumn(
        "grade", grade(col("composite_score"), assumptions.grade_floors)
    )


def highlights(scorecard: DataFrame) -> DataFrame:
    """Return the scorecard's top fund for each entry in ``HIGHLIGHTS``, with its value formatted for display."""
    row_structs = []
    for title, column, prefix, as_percent in HIGHLIGHTS:
        top_fund = argmax_struct(col(column), "amfi_code", "scheme_name")
        formatted_value = format_metric(prefix, top_fund["value"], as_percent).alias(
            "value"
        )
        fund_columns = [
            top_fund[name].alias(name) for name in ("amfi_code", "scheme_name")
        ]
        row_structs.append(
            struct(lit(title).alias("metric"), *fund_columns, formatted_value)
        )
    return scorecard.select(inline(array(*row_structs))).dropna(subset="amfi_code")


def leaderboards(
    funds: DataFrame, sizes: Mapping[str, int] = LEADERBOARD_SIZES
) -> DataFrame:
    """Return the top N funds for each metric in ``sizes``, excluding funds with a null value."""
    long_df = funds.unpivot(
        ["amfi_code", "scheme_name"], list(sizes), "board", "value"
    ).dropna(subset="value")
    sort_keys = [expr("if(board = 'max_drawdown', value, -value)"), "amfi_code"]
    return (
        top_n_per_group(long_df, "board", sort_keys, max(sizes.values()))
        .filter(col("place") <= map_labels(col("board"), sizes))
        .select(
            "board",
            "place",
            "amfi_code",
            short_label(col("scheme_name")).alias("label"),
            "value",
        )
    )


def with_performance_category(funds: DataFrame) -> DataFrame:
    """Add ``perf_cat``, the fund's broad peer group."""
    return funds.withColumn(
        "perf_cat", performance_category(col("category"), col("sub_category"))
    )


def compute_category_median_cagr(fund_cagrs: DataFrame) -> DataFrame:
    """Compute the exact median CAGR per performance category and period, or null if no fund has a value."""
    group_keys = ["perf_cat", "period"]
    long_df = (
        with_performance_category(fund_cagrs)
        .unpivot("perf_cat", list(PERIOD_LABELS), "horizon", "value")
        .withColumn("period", map_labels(col("horizon"), PERIOD_LABELS))
    )
    medians = compute_group_quantiles(
        long_df, "value", [0.5], group_keys, fund_cagrs.count()
    )
    groups = long_df.select(*group_keys).distinct()
    return groups.join(medians, group_keys, "left").select(
        *group_keys, get("quantiles", 0).alias("median_cagr")
    )


def findings(funds: DataFrame, medians: DataFrame) -> DataFrame:
    """Return the ten headline findings. A finding with no candidate is still returned, with null values.

    Args:
        funds: Metrics without median imputation, plus score, grade and ``tracking_error_pct``.
        medians: The output of ``compute_category_median_cagr``.
    """

    def build_finding(column: str, scale: int = 1, direction: int = 1) -> Column:
        top_fund = argmax_struct(
            col(column) * direction, "amfi_code", "scheme_name", "grade"
        )
        return struct(
            lit(column).alias("finding"),
            top_fund["amfi_code"].alias("amfi_code"),
            top_fund["scheme_name"].alias("subject"),
            (top_fund["value"] * (direction * scale)).alias("value"),
            when(lit(column == "composite_score"), top_fund["grade"]).alias("grade"),
        )

    finding_structs = [
        build_finding(column, scale) for column, scale in INSIGHT_SCALES.items()
    ]
    finding_structs += [
        build_finding("composite_score"),
        build_finding("tracking_error_pct", direction=-1),
    ]
    best_funds = funds.select(inline(array(*finding_structs)))
    best_category = (
        medians.filter(col("period") == PERIOD_LABELS["cagr_3y"])
        .agg(argmax_struct(col("median_cagr"), "perf_cat").alias("winner"))
        .selectExpr(
            "'best_category' AS finding",
            "winner.perf_cat AS subject",
            "winner.value * 100 AS value",
        )
    )
    top_grade, _ = GRADE_THRESHOLDS[0]
    grade_count_df = funds.selectExpr(
        "'a_plus_funds' AS finding", f"double(count_if(grade = '{top_grade}')) AS value"
    )
    return union_all([best_funds, best_category, grade_count_df])


def argmax_struct(value: Column, key: str, *extra_columns: str) -> Column:
    """Aggregate to a struct of ``value``, ``key`` and ``extra_columns`` from the row with the max non-null value."""
    sort_key = when(value.isNotNull(), struct(-value, key))
    return min_by(struct(value.alias("value"), key, *extra_columns), sort_key)
