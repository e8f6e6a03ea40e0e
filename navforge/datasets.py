"""Schemas, column parsers and row validation rules for the ten source datasets.

Readers, cleaners and quality checks are all driven by these definitions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from navforge.functions.classes import KYC_STATUSES, TRANSACTION_TYPES
from navforge.functions.parsing import (
    finite,
    normalize_month,
    parse_date,
    parse_integer,
    parse_number,
)
from navforge.functions.text import strip_text


@dataclass(frozen=True)
class ColumnType:
    """A column's raw type, cleaned type and parser. A ``lossy`` parser can turn a non-null value into null."""

    raw_type: str
    clean_type: str
    read: Callable[[Column], Column] = lambda value: value
    lossy: bool = False


CODE = ColumnType("bigint", "bigint")
AMOUNT = ColumnType("double", "double", finite)
RAW_TEXT = ColumnType("string", "string")
TEXT = ColumnType("string", "string", strip_text)
NUMBER = ColumnType("string", "double", parse_number, lossy=True)
INTEGER = ColumnType(
    "string", "int", lambda text: parse_integer(text, "int"), lossy=True
)
DATE = ColumnType("string", "date", parse_date, lossy=True)
PADDED_DATE = ColumnType(
    "string", "date", lambda text: parse_date(strip_text(text)), lossy=True
)
MONTH = ColumnType("string", "string", normalize_month, lossy=True)


def categorical_text(values: tuple[str, ...]) -> ColumnType:
    """Return a variant of ``TEXT`` that skips trimming for the expected ``values``, which cover most rows."""
    return ColumnType(
        "string",
        "string",
        lambda text: when(text.isin(*values), text).otherwise(strip_text(text)),
    )


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source dataset definition. Every raw row also has ``arrival_no``, a unique arrival sequence number.

    Attributes:
        name: Table or file name.
        columns: Type and parser for each column, in schema order.
        key: Deduplication key. Only the earliest row to arrive is kept for each key. Without a key,
            duplicates are retained and cleaned rows keep their ``arrival_no``.
        identifying: Required columns. A row is dropped if any of them is missing or cannot be parsed.
        positive: Column that must be finite and greater than zero, or the row is dropped.
        of_known_funds: Whether to drop rows whose ``amfi_code`` is not in the fund master.
        flags: Integer flag columns added during cleaning.
    """

    name: str
    columns: Mapping[str, ColumnType]
    key: tuple[str, ...] = ()
    identifying: tuple[str, ...] = ()
    positive: str | None = None
    of_known_funds: bool = False
    flags: tuple[str, ...] = ()

    @property
    def raw_types(self) -> dict[str, str]:
        return {"arrival_no": "bigint"} | {
            name: col_type.raw_type for name, col_type in self.columns.items()
        }

    @property
    def clean_types(self) -> dict[str, str]:
        arrival_types = {} if self.key else {"arrival_no": "bigint"}
        column_types = {
            name: col_type.clean_type for name, col_type in self.columns.items()
        }
        return arrival_types | column_types | dict.fromkeys(self.flags, "int")

    @cached_property
    def readers(self) -> dict[str, Column]:
        """Parsing expression for each raw column."""
        return {
            name: col_type.read(col(name).cast(col_type.raw_type))
            for name, col_type in self.columns.items()
        }

    def __repr__(self) -> str:
        return f"Dataset({self.name})"


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())


FUND_MASTER = Dataset(
    "fund_master",
    {
        "amfi_code": CODE,
        "fund_house": TEXT,
        "scheme_name": TEXT,
        "category": TEXT,
        "sub_category": TEXT,
        "plan": TEXT,
        "launch_date": PADDED_DATE,
        "benchmark": TEXT,
        "expense_ratio_pct": NUMBER,
        "exit_load_pct": NUMBER,
        "min_sip_amount": NUMBER,
        "min_lumpsum_amount": NUMBER,
        "fund_manager": TEXT,
        "risk_category": TEXT,
        "sebi_category_code": TEXT,
    },
    key=("amfi_code",),
    identifying=("amfi_code",),
)

NAV_HISTORY = Dataset(
    "nav_history",
    {"amfi_code": CODE, "date": DATE, "nav": AMOUNT},
    key=("amfi_code", "date"),
    identifying=("date",),
    positive="nav",
    of_known_funds=True,
)

AUM = Dataset(
    "aum_by_fund_house",
    {
        "date": DATE,
        "fund_house": TEXT,
        "aum_lakh_crore": NUMBER,
        "aum_crore": NUMBER,
        "num_schemes": INTEGER,
    },
    key=("date", "fund_house"),
    identifying=("date", "fund_house"),
)

SIP_INFLOWS = Dataset(
    "monthly_sip_inflows",
    {
        "month": MONTH,
        "sip_inflow_crore": NUMBER,
        "active_sip_accounts_crore": NUMBER,
        "new_sip_accounts_lakh": NUMBER,
        "sip_aum_lakh_crore": NUMBER,
        "yoy_growth_pct": NUMBER,
    },
    key=("month",),
    identifying=("month",),
)

CATEGORY_INFLOWS = Dataset(
    "category_inflows",
    {"month": MONTH, "category": TEXT, "net_inflow_crore": NUMBER},
    key=("month", "category"),
    identifying=("month", "category"),
)

FOLIO_COUNTS = Dataset(
    "industry_folio_count",
    {
        "month": MONTH,
        "total_folios_crore": NUMBER,
        "equity_folios_crore": NUMBER,
        "debt_folios_crore": NUMBER,
        "hybrid_folios_crore": NUMBER,
        "others_folios_crore": NUMBER,
    },
    key=("month",),
    identifying=("month",),
)

SCHEME_PERFORMANCE = Dataset(
    "scheme_performance",
    {
        "amfi_code": CODE,
        "scheme_name": RAW_TEXT,
        "fund_house": RAW_TEXT,
        "category": RAW_TEXT,
        "plan": RAW_TEXT,
        "return_1yr_pct": NUMBER,
        "return_3yr_pct": NUMBER,
        "return_5yr_pct": NUMBER,
        "benchmark_3yr_pct": NUMBER,
        "alpha": NUMBER,
        "beta": NUMBER,
        "sharpe_ratio": NUMBER,
        "sortino_ratio": NUMBER,
        "std_dev_ann_pct": NUMBER,
        "max_drawdown_pct": NUMBER,
        "aum_crore": NUMBER,
        "expense_ratio_pct": NUMBER,
        "morningstar_rating": INTEGER,
        "risk_grade": RAW_TEXT,
    },
    key=("amfi_code",),
    of_known_funds=True,
    flags=("negative_sharpe_flag",),
)

TRANSACTIONS = Dataset(
    "investor_transactions",
    {
        "investor_id": RAW_TEXT,
        "transaction_date": DATE,
        "amfi_code": CODE,
        "transaction_type": categorical_text(TRANSACTION_TYPES),
        "amount_inr": AMOUNT,
        "state": RAW_TEXT,
        "city": RAW_TEXT,
        "city_tier": RAW_TEXT,
        "age_group": RAW_TEXT,
        "gender": RAW_TEXT,
        "annual_income_lakh": NUMBER,
        "payment_mode": RAW_TEXT,
        "kyc_status": categorical_text(KYC_STATUSES),
    },
    identifying=("transaction_date",),
    positive="amount_inr",
    of_known_funds=True,
)

HOLDINGS = Dataset(
    "portfolio_holdings",
    {
        "amfi_code": CODE,
        "stock_symbol": TEXT,
        "stock_name": TEXT,
        "sector": TEXT,
        "weight_pct": NUMBER,
        "market_value_cr": NUMBER,
        "current_price_inr": NUMBER,
        "portfolio_date": DATE,
    },
    identifying=("stock_symbol", "portfolio_date"),
    of_known_funds=True,
)

BENCHMARKS = Dataset(
    "benchmark_indices",
    {"date": DATE, "index_name": TEXT, "close_value": NUMBER},
    key=("date", "index_name"),
    identifying=("date", "index_name"),
)

DATASETS = (
    FUND_MASTER,
    NAV_HISTORY,
    AUM,
    SIP_INFLOWS,
    CATEGORY_INFLOWS,
    FOLIO_COUNTS,
    SCHEME_PERFORMANCE,
    TRANSACTIONS,
    HOLDINGS,
    BENCHMARKS,
)

ANALYTIC_INPUTS = (FUND_MASTER, NAV_HISTORY, SCHEME_PERFORMANCE, BENCHMARKS)
