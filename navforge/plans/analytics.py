"""The analytics job: computes returns, metrics, the scorecard and findings for all funds and exports them as CSV."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.datasets import (
    ANALYTIC_INPUTS,
    BENCHMARKS,
    FUND_MASTER,
    NAV_HISTORY,
    Dataset,
)
from navforge.operators import scoring
from navforge.operators.distributions import ReturnDistribution, return_summary
from navforge.operators.joins import union_all
from navforge.operators.performance import RESULT_COLUMNS, PerformanceAnalysis
from navforge.operators.quality import profile
from navforge.operators.series import daily_returns, with_return_check
from navforge.runtime import cached, run_in_parallel, materialize, create_small_df
from navforge.sources.csv_files import (
    PLAIN,
    read_written_csv,
    write_csv,
    write_rounded_csv,
)
from navforge.sources.deliveries import read_cleaned

RETURNS_TABLE = "daily_returns"
EXPORT_TABLES = (RETURNS_TABLE, *RESULT_COLUMNS)

# Decimal places in the exports. Rounded values are never used in further calculations.
RETURN_PLACES = 6
METRIC_PLACES = 4
SCORE_PLACES = 2

log = logging.getLogger(__name__)


def run_analytics_from_folder(
    spark: SparkSession,
    cleaned_folder: str,
    output_folder: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    exports_only: bool = False,
    compression: str = PLAIN,
) -> DataFrame:
    """Read the cleaning job's output and pass it to ``run_analytics``."""
    inputs = run_in_parallel(
        spark,
        {
            dataset: partial(read_cleaned, spark, cleaned_folder, dataset)
            for dataset in ANALYTIC_INPUTS
        },
    )
    return run_analytics(inputs, output_folder, assumptions, exports_only, compression)


def run_analytics(
    cleaned_dfs: Mapping[Dataset, DataFrame],
    folder: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    exports_only: bool = False,
    compression: str = PLAIN,
) -> DataFrame:
    """Write all results to ``folder``, and return one row of unrounded metrics per fund.

    The input profile and the rounded ``EXPORT_TABLES`` are always written. Unless ``exports_only`` is set, the
    return distribution and fund comparison tables, including the ten findings, are written as well. Prices are
    partitioned by fund once and cached, and every step reuses that partitioning. ``compression`` applies only to
    the daily returns, the only export with as many rows as the price history.
    """
    spark = cleaned_dfs[FUND_MASTER].sparkSession
    with cached(daily_returns(cleaned_dfs[NAV_HISTORY])) as returns:
        load_steps = {
            dataset: partial(materialize, cleaned_dfs[dataset])
            for dataset in (FUND_MASTER, BENCHMARKS)
        }
        funds, benchmarks, _ = run_in_parallel(
            spark, load_steps | {NAV_HISTORY: returns.count}
        ).values()
        prices = returns.drop("daily_return")
        inputs = {
            **cleaned_dfs,
            FUND_MASTER: funds,
            NAV_HISTORY: prices,
            BENCHMARKS: benchmarks,
        }
        performance = PerformanceAnalysis(funds, prices, benchmarks, assumptions)
        steps = {
            "funds": partial(_write_fund_results, performance, folder, exports_only),
            "profile": lambda: write_csv(
                validate_inputs(inputs), f"{folder}/input_profile"
            ),
            "returns": partial(export_returns, returns, folder, compression),
        }
        if not exports_only:
            steps["distribution"] = partial(
                _write_distribution_results, returns, folder
            )
        run_in_parallel(spark, steps)
        return performance.summary()


def validate_inputs(cleaned_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Profile the inputs, one row per column, and log a warning for each dataset with duplicate rows."""
    report = profile({dataset.name: df for dataset, df in cleaned_dfs.items()})
    rows = report.collect()
    for name, duplicate_count in {
        row.dataset: row.duplicate_rows for row in rows if not row.passed
    }.items():
        log.warning("%s has %d duplicate rows", name, duplicate_count)
    return create_small_df(report.sparkSession, rows, report.schema)


def export_returns(returns: DataFrame, folder: str, compression: str = PLAIN) -> None:
    """Export the daily returns without repartitioning, and validate that only each fund's first return is null.

    Only null returns and each fund's earliest non-null return can violate this rule, so only those rows are
    shuffled for the check.
    """
    export_df = returns.select("date", "amfi_code", "nav", "daily_return")
    write_rounded_csv(
        export_df,
        f"{folder}/{RETURNS_TABLE}",
        {"daily_return": RETURN_PLACES},
        compression,
    )
    candidates = export_df.groupBy(
        "amfi_code", expr("if(daily_return IS NULL, date, NULL) AS null_on")
    ).agg(
        F.min("date").alias("date"),
        min_by("daily_return", "date").alias("daily_return"),
    )
    if invalid_count := with_return_check(candidates).filter("NOT is_sound").count():
        raise ValueError(
            f"{invalid_count} returns are null after a fund's first day, or not null on it"
        )


def export_result(rows: DataFrame, folder: str, name: str) -> None:
    """Export one per-fund result table, rounded for dashboards."""
    decimals = {
        column: SCORE_PLACES if column == "composite_score" else METRIC_PLACES
        for column in _get_double_columns(rows)
    }
    write_rounded_csv(rows, f"{folder}/{name}", decimals)


def export_results(performance: PerformanceAnalysis, folder: str) -> None:
    """Export all six per-fund result tables."""
    steps = {
        name: partial(export_result, df, folder, name)
        for name, df in performance.results().items()
    }
    run_in_parallel(performance.funds.sparkSession, steps)


def read_exported_values(performance: PerformanceAnalysis, folder: str) -> DataFrame:
    """Read back the output of ``export_results``, unpivoted to one row per export, fund and metric."""
    return union_all(
        read_written_csv(df, f"{folder}/{name}")
        .withColumn("export", lit(name))
        .unpivot(["export", "amfi_code"], _get_double_columns(df), "metric", "value")
        for name, df in performance.results().items()
    )


def _get_double_columns(rows: DataFrame) -> list[str]:
    return [column for column, sql_type in rows.dtypes if sql_type == "double"]


def _write_distribution_results(returns: DataFrame, folder: str) -> None:
    distribution = ReturnDistribution(returns)
    table_builders = {
        "return_summary": partial(return_summary, returns),
        "return_histogram": distribution.histogram,
        "return_box_stats": distribution.box_stats,
        "return_density": distribution.density,
        "return_qq": distribution.quantile_plot,
    }
    run_in_parallel(returns.sparkSession, _build_write_steps(table_builders, folder))


def _write_fund_results(
    performance: PerformanceAnalysis, folder: str, exports_only: bool
) -> None:
    """Grade the funds, then write all dependent tables in parallel."""
    graded_metrics = performance.graded_metrics()
    table_builders = {
        "category_median_cagr": performance.category_medians,
        "sharpe_vs_sortino": performance.sharpe_vs_sortino,
        "leaderboards": partial(scoring.leaderboards, graded_metrics),
        "scorecard_highlights": partial(scoring.highlights, performance.scorecard),
    }
    steps = {"exports": partial(export_results, performance, folder)}
    if not exports_only:
        steps |= _build_write_steps(table_builders, folder) | {
            "panel": partial(_write_panel_results, performance, folder)
        }
    run_in_parallel(graded_metrics.sparkSession, steps)


def _write_panel_results(performance: PerformanceAnalysis, folder: str) -> None:
    tracking_errors = performance.tracking_error
    table_builders = {
        "tracking_error": lambda: tracking_errors,
        "benchmark_growth": performance.panel.growth,
        "findings": performance.findings,
    }
    run_in_parallel(
        tracking_errors.sparkSession, _build_write_steps(table_builders, folder)
    )


def _build_write_steps(
    table_builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, Callable[[], None]]:
    """Return one step per table, which builds the table and writes it as CSV to ``folder/<name>``."""

    def write_table(name: str) -> None:
        write_csv(table_builders[name](), f"{folder}/{name}")

    return {name: partial(write_table, name) for name in table_builders}
