"""Queries for the cleaned datasets and data quality checks on the raw data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from navforge import datasets
from navforge.market import Market
from navforge.operators import constraints, dimensional, quality
from navforge.operators.cleaning import (
    parse_dated_prices,
    expense_out_of_range,
    deduplicate_prices,
)
from navforge.operators.metrics import compute_fund_metrics
from navforge.operators.series import forward_fill
from navforge.plans.analytics import validate_inputs
from navforge.plans.cleaning import clean_datasets
from navforge.runtime import materialize, new_scratch_path
from navforge.star_schema import TABLES

log = logging.getLogger(__name__)


def clean_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and report, per dataset, what each rule removed, changed or flagged."""
    return clean_datasets(spark, data_dir, new_scratch_path(spark, "cleaned"))


def clean_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fund master, deduplicated to the first row received for each fund."""
    return Market(spark, data_dir).funds


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one positive NAV per known fund and valid date."""
    return Market(spark, data_dir).cleaned(datasets.NAV_HISTORY)


def clean_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets under management (AUM), one typed row per fund house and date."""
    return Market(spark, data_dir).cleaned(datasets.AUM)


def clean_sip_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry systematic investment plan (SIP) inflows, one typed row per month."""
    return Market(spark, data_dir).cleaned(datasets.SIP_INFLOWS)


def clean_category_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry net inflows, one typed row per month and category."""
    return Market(spark, data_dir).cleaned(datasets.CATEGORY_INFLOWS)


def clean_folio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry folio (investor account) counts, one typed row per reported month."""
    return Market(spark, data_dir).cleaned(datasets.FOLIO_COUNTS)


def clean_scheme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor metrics, one typed row per known fund. Out-of-range expense ratios are kept, with a warning."""
    vendor_metrics = materialize(
        Market(spark, data_dir).cleaned(datasets.SCHEME_PERFORMANCE)
    )
    out_of_range_count = vendor_metrics.filter(expense_out_of_range()).count()
    if out_of_range_count:
        log.warning(
            "%d funds have a supplied expense ratio outside the plausible range",
            out_of_range_count,
        )
    return vendor_metrics


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a known fund, positive amount and valid date, normalising types and statuses."""
    return Market(spark, data_dir).transactions


def clean_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock holdings with a known fund, a symbol and a valid date."""
    return Market(spark, data_dir).holdings


def clean_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark closing values, one typed row per index and date."""
    return Market(spark, data_dir).benchmarks


def nav_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill invalid NAVs with the fund's last valid NAV instead of dropping them."""
    market = Market(spark, data_dir)
    return forward_fill(
        deduplicate_prices(market.raw(datasets.NAV_HISTORY), market.fund_codes)
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date in the cleaned datasets with its calendar attributes."""
    return _build_date_dimension(Market(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw rows that would violate a star schema foreign key if loaded without cleaning."""
    market = Market(spark, data_dir)
    return constraints.foreign_key_violations(
        market.all_raw(), materialize(_build_date_dimension(market))
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate each primary key and NOT NULL constraint in the star schema."""
    return constraints.constraint_violations(Market(spark, data_dir).all_raw())


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parseable and unparseable values in each raw date and numeric column."""
    return quality.coercion_losses(Market(spark, data_dir).all_raw())


def orphan_fund_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund codes that are referenced by a dataset but missing from the fund master."""
    fund_datasets = [
        dataset for dataset in datasets.DATASETS if "amfi_code" in dataset.columns
    ]
    return quality.orphan_fund_codes(Market(spark, data_dir).all_raw(fund_datasets))


def validate_analytic_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, duplicate rows and per-column null counts of the four cleaned analytics inputs."""
    return validate_inputs(Market(spark, data_dir).analytic_inputs())


def nav_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's first and last NAV, longest gap, staleness and whether risk ratios can be computed."""
    market = Market(spark, data_dir)
    return quality.nav_coverage(market.prices, market.funds)


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later, conflicting prices that deduplication discards because it keeps the first row per fund and date."""
    market = Market(spark, data_dir)
    return quality.price_corrections(
        parse_dated_prices(market.raw(datasets.NAV_HISTORY), market.fund_codes)
    )


def supplied_figure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor returns and ratios shown in reports against those computed for the scorecard."""
    market = Market(spark, data_dir)
    computed_metrics = compute_fund_metrics(market.prices, market.benchmarks)
    return quality.supplied_figure_gaps(
        market.cleaned(datasets.SCHEME_PERFORMANCE), computed_metrics
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions after cleaning. The load keeps these, so they may be double-counted."""
    return quality.repeated_transactions(Market(spark, data_dir).transactions)


def _build_date_dimension(market: Market) -> DataFrame:
    return dimensional.build_date_dimension(
        {table: market.table(table.name) for table in TABLES if table.date_column}
    )
