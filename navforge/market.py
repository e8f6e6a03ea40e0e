"""Lazy DataFrame access to the raw and cleaned datasets in an input folder."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from navforge import datasets
from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.datasets import ANALYTIC_INPUTS, DATASETS, Dataset
from navforge.operators.cleaning import clean, clean_price_histories
from navforge.operators.dimensional import conform_date_column
from navforge.operators.performance import PerformanceAnalysis
from navforge.operators.series import daily_returns
from navforge.sources.deliveries import DEFAULT_CSV_OPTIONS, CsvOptions, read_raw
from navforge.star_schema import TABLES


class Market:
    """Provides operator inputs directly from a folder of raw tables or CSV files, without persisting anything.

    Args:
        csv: Read options for the datasets that are delivered as CSV files.
        check_columns: Whether to validate that each Parquet table has all expected columns before it is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        csv: CsvOptions = DEFAULT_CSV_OPTIONS,
        check_columns: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self._options = csv, check_columns
        self._raw: dict[Dataset, DataFrame] = {}
        self._cleaned: dict[Dataset, DataFrame] = {}

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return a dataset as delivered, before cleaning."""
        if dataset not in self._raw:
            self._raw[dataset] = read_raw(
                self.spark, self.folder, dataset, *self._options
            )
        return self._raw[dataset]

    def all_raw(
        self, selected_datasets: Iterable[Dataset] = DATASETS
    ) -> dict[Dataset, DataFrame]:
        """Return the raw DataFrame for each selected dataset."""
        return {dataset: self.raw(dataset) for dataset in selected_datasets}

    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's valid rows with typed columns."""
        if dataset not in self._cleaned:
            fund_master = (
                self.raw(datasets.FUND_MASTER) if dataset.of_known_funds else None
            )
            self._cleaned[dataset] = clean(self.raw(dataset), dataset, fund_master)
        return self._cleaned[dataset]

    def table(self, name: str) -> DataFrame:
        """Return the source rows for a star schema table, without a surrogate key."""
        table = {spec.name: spec for spec in TABLES}[name]
        return conform_date_column(self.cleaned(table.source), table)

    def analytic_inputs(self) -> dict[Dataset, DataFrame]:
        """Return the four cleaned input datasets of the analytics job."""
        return {
            dataset: (
                self.prices
                if dataset is datasets.NAV_HISTORY
                else self.cleaned(dataset)
            )
            for dataset in ANALYTIC_INPUTS
        }

    def performance(
        self, assumptions: Assumptions = DEFAULT_ASSUMPTIONS, score_only: bool = False
    ) -> PerformanceAnalysis:
        """Build the performance analysis for all funds."""
        return PerformanceAnalysis(
            self.funds, self.prices, self.benchmarks, assumptions, score_only
        )

    @property
    def funds(self) -> DataFrame:
        return self.cleaned(datasets.FUND_MASTER)

    @property
    def fund_codes(self) -> DataFrame:
        """The known fund codes. Duplicates are kept, which avoids a shuffle and does not affect membership tests."""
        return self.raw(datasets.FUND_MASTER).select("amfi_code")

    @cached_property
    def prices(self) -> DataFrame:
        """The cleaned price history, partitioned by fund and sorted by date within each fund."""
        return clean_price_histories(self.raw(datasets.NAV_HISTORY), self.fund_codes)

    @property
    def returns(self) -> DataFrame:
        return daily_returns(self.prices)

    @property
    def benchmarks(self) -> DataFrame:
        return self.cleaned(datasets.BENCHMARKS)

    @property
    def transactions(self) -> DataFrame:
        return self.cleaned(datasets.TRANSACTIONS)

    @property
    def holdings(self) -> DataFrame:
        return self.cleaned(datasets.HOLDINGS)
