"""Nightly job: ingest landed prices and transaction files into a refreshed folder and recompute its results."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.datasets import BENCHMARKS, FUND_MASTER
from navforge.operators.constraints import broken_foreign_keys
from navforge.operators.joins import union_all
from navforge.operators.performance import PerformanceAnalysis
from navforge.operators.quality import row_counts
from navforge.operators.reports import REPORTS, answer, report_inputs
from navforge.plans.analytics import RETURNS_TABLE, export_result, export_returns
from navforge.plans.live_prices import apply_prices, rebuild_returns, restate_returns
from navforge.plans.loading import has_failed
from navforge.plans.refresh import STAGES
from navforge.plans.transaction_files import append_files
from navforge.runtime import (
    cached,
    run_in_parallel,
    materialize,
    release_shuffle_files,
    create_small_df,
    spread,
    temporary_tables,
)
from navforge.sources import folders
from navforge.sources.csv_files import PLAIN, read_first_fields, write_csv
from navforge.sources.deliveries import read_cleaned
from navforge.sources.price_responses import validate_responses, read_responses
from navforge.sources.transaction_files import read_files
from navforge.sources.warehouse import Warehouse
from navforge.star_schema import DIM_DATE, DIM_FUND, FACT_NAV, FACT_TRANSACTIONS

KEY_VIOLATIONS_CHECK = "broken_keys_of_landed_rows"

# Maps each output that landed data can change to the expression summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    FACT_NAV.name: "nav",
    FACT_TRANSACTIONS.name: "amount_inr",
    DIM_DATE: "day",
    "monthly_average_nav": "avg_nav",
    "transactions_by_state": "total_amount_inr",
    "investment_by_age_group": "avg_amount_inr",
    "redemptions_by_city_tier": "total_redemption_inr",
    RETURNS_TABLE: "daily_return",
    "fund_cagr": "cagr_3y",
    "sharpe_ratios": "sharpe_ratio",
    "sortino_ratios": "downside_deviation",
    "sharpe_vs_sortino": "sortino_ratio",
    "alpha_beta": "beta",
    "max_drawdown": "max_drawdown",
    "fund_scorecard": "composite_score * composite_score",
}

log = logging.getLogger(__name__)


class NightlyUpdate:
    """Incrementally update a ``folder`` containing the cleaned datasets and warehouse written by a ``Refresh``.

    The warehouse records ingested responses and files, with any rejection reason, and skips them on later runs.
    Each is recorded only after its rows are written, and results are always recomputed from the stored tables.
    Runs are therefore idempotent, and an interrupted run is completed by the next one.

    ``compression`` is the codec for the exported daily returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
        compression: str = PLAIN,
    ):
        cleaned_dir, warehouse_dir, self._reports, self._analytics = (
            f"{folder}/{stage.folder}" for stage in STAGES.values()
        )
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._assumptions = assumptions
        self._funds, self._benchmarks = (
            read_cleaned(spark, cleaned_dir, dataset)
            for dataset in (FUND_MASTER, BENCHMARKS)
        )
        self._compression = compression

    def run(self, landing_folder: str) -> DataFrame:
        """Ingest landed data and return each output's row counts before and after, plus its control total."""
        if not self.warehouse.returns.exists():
            rebuild_returns(self.warehouse)
        result_names = [
            name for name in CONTROL_TOTAL_COLUMNS if name not in self.warehouse.tables
        ]
        with temporary_tables(self.spark) as write_temp_table:
            if not all(
                folders.is_complete(self.spark, self._path(name))
                for name in result_names
            ):
                self._write_results(
                    self.warehouse.prices.read_settled(write_temp_table),
                    write_temp_table,
                )
            counts_before = self._row_counts(CONTROL_TOTAL_COLUMNS)
            release_shuffle_files(self.spark)
            ingestion_steps = {
                "prices": partial(self._take_prices, landing_folder, write_temp_table),
                "files": partial(self._take_files, landing_folder),
            }
            prices = run_in_parallel(self.spark, ingestion_steps)["prices"]
            steps = {
                "results": partial(self._write_results, prices, write_temp_table),
                "tables": partial(self._table_figures, prices),
                "keys": partial(self._check_keys, prices),
            }
            control_totals, stats_after, _ = run_in_parallel(self.spark, steps).values()
        stats_after |= {
            name: (count, control_totals[name])
            for name, count in self._row_counts(result_names).items()
        }
        rows = [
            (name, counts_before[name], *stats_after[name])
            for name in CONTROL_TOTAL_COLUMNS
        ]
        return create_small_df(
            self.spark,
            rows,
            "output string, rows_before long, rows_after long, control_total double",
        )

    def _take_prices(
        self, landing_folder: str, write_temp_table: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge new responses, restate the returns, and return all stored prices, prepared for repeated scans."""
        ledger = self.warehouse.responses
        new_responses = read_responses(self.spark, landing_folder).join(
            ledger.read(), "response_id", "left_anti"
        )
        with cached(validate_responses(new_responses)) as validated_responses:
            apply_prices(validated_responses, self._funds, self.warehouse)
            ledger.upsert(
                validated_responses.select(*ledger.types).dropDuplicates(ledger.key)
            )
        prices = self.warehouse.prices.read_settled(write_temp_table)
        restate_returns(self.warehouse, prices)
        return prices

    def _take_files(self, landing_folder: str) -> None:
        if has_failed(self.warehouse, FACT_TRANSACTIONS):
            log.warning(
                "Leaving the landed files for later: %s failed to load",
                FACT_TRANSACTIONS.name,
            )
        else:
            append_files(
                read_files(self.spark, landing_folder),
                self._funds,
                self.warehouse,
                need_investor=True,
            )

    def _check_keys(self, prices: DataFrame) -> None:
        tables = self.warehouse.tables
        dfs_to_check = {
            DIM_FUND: tables[DIM_FUND.name].read(),
            FACT_NAV: prices.filter(col("response_id").isNotNull()),
            FACT_TRANSACTIONS: self.warehouse.transactions.read(first=1),
        }
        violations = materialize(
            broken_foreign_keys(dfs_to_check, tables[DIM_DATE].read())
        )
        write_csv(violations, f"{self.warehouse.folder}/{KEY_VIOLATIONS_CHECK}")
        for table, count in violations.groupBy("table_name").sum("row_count").collect():
            log.warning("Landed rows of %s break %d foreign keys", table, count)

    def _write_results(
        self, prices: DataFrame, write_temp_table: Callable[[DataFrame], DataFrame]
    ) -> dict[str, float | None]:
        """Write the reports and analytics and return their control totals, collected during the writes."""
        report_names = [name for name in CONTROL_TOTAL_COLUMNS if name in REPORTS]
        tables = report_inputs(
            report_names, self.warehouse.register_views() | {FACT_NAV.name: prices}
        )
        prices_by_fund = spread(
            prices.selectExpr("amfi_code", "nav_date AS date", "nav"), ["amfi_code"]
        )
        performance = PerformanceAnalysis(
            self._funds, prices_by_fund, self._benchmarks, self._assumptions
        )
        metrics = performance.results() | {
            "sharpe_vs_sortino": performance.sharpe_vs_sortino()
        }
        results = metrics | {
            name: answer(name, tables.__getitem__) for name in report_names
        }
        results[RETURNS_TABLE] = self.warehouse.returns.read_settled(write_temp_table)
        observations = {name: Observation() for name in results}
        observed_dfs = {
            name: df.observe(observations[name], _control_total(name))
            for name, df in results.items()
        }
        steps = {
            name: partial(write_csv, observed_dfs[name], self._path(name))
            for name in report_names
        }
        steps |= {
            name: partial(export_result, observed_dfs[name], self._analytics, name)
            for name in metrics
        }
        steps[RETURNS_TABLE] = partial(
            export_returns,
            observed_dfs[RETURNS_TABLE],
            self._analytics,
            self._compression,
        )
        run_in_parallel(self.spark, steps)
        return {
            name: observation.get["total"] for name, observation in observations.items()
        }

    def _table_figures(self, prices: DataFrame) -> dict[str, tuple[int, float | None]]:
        """Compute the row count and control total of each output table in a single scan."""
        tables = {
            name: self.warehouse.tables[name].read()
            for name in (FACT_TRANSACTIONS.name, DIM_DATE)
        }
        table_stats = union_all(
            df.select(
                lit(name).alias("name"),
                F.count("*").alias("rows"),
                _control_total(name),
            )
            for name, df in (tables | {FACT_NAV.name: prices}).items()
        )
        return {name: (count, total) for name, count, total in table_stats.collect()}

    def _row_counts(self, names: Iterable[str]) -> dict[str, int]:
        def read_output(name: str) -> DataFrame:
            table = self.warehouse.tables.get(name)
            return (
                table.read()
                if table
                else read_first_fields(self.spark, self._path(name))
            )

        return row_counts({name: read_output(name) for name in names})

    def _path(self, result_name: str) -> str:
        return f"{self._reports if result_name in REPORTS else self._analytics}/{result_name}"


def _control_total(output_name: str) -> Column:
    return expr(f"sum(double({CONTROL_TOTAL_COLUMNS[output_name]})) AS total")
