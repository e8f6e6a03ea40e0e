"""Star schema definition: two dimension tables, four fact tables and five market tables, with their constraints."""

from dataclasses import dataclass

from navforge import datasets
from navforge.datasets import DATE, MONTH, Dataset

DIM_DATE = "dim_date"
DIM_DATE_TYPES = {
    "date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "month_name": "string",
}


@dataclass(frozen=True)
class TableSpec:
    """Specification of a warehouse table loaded from one cleaned dataset.

    Attributes:
        name: Table name in the warehouse.
        source: Source dataset. If it is restricted to known funds, ``amfi_code`` is a foreign key to ``dim_fund``.
        not_null: Non-key source columns with a NOT NULL constraint.
        date_column: Warehouse name of the source date or month column, a foreign key to ``dim_date``.
        id_column: Surrogate primary key, generated for datasets without a natural key.
    """

    name: str
    source: Dataset
    not_null: tuple[str, ...] = ()
    date_column: str | None = None
    id_column: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        """All non-nullable source columns, including the key."""
        return self.source.key + self.not_null

    @property
    def source_date(self) -> str | None:
        """The source column that ``date_column`` is derived from."""
        return next(
            (
                name
                for name, column_type in self.source.columns.items()
                if column_type in (DATE, MONTH)
            ),
            None,
        )

    @property
    def types(self) -> dict[str, str]:
        """Mapping of warehouse column names to SQL types."""
        types = {self.id_column: "bigint"} if self.id_column else {}
        for name, sql_type in self.source.clean_types.items():
            types |= (
                {self.date_column: "date"}
                if name == self.source_date
                else {name: sql_type}
            )
        return types


DIM_FUND = TableSpec(
    "dim_fund", datasets.FUND_MASTER, not_null=("fund_house", "scheme_name")
)
FACT_NAV = TableSpec(
    "fact_nav", datasets.NAV_HISTORY, not_null=("nav",), date_column="nav_date"
)
FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    datasets.TRANSACTIONS,
    not_null=(
        "investor_id",
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
    ),
    date_column="transaction_date",
    id_column="transaction_id",
)

TABLES = (
    DIM_FUND,
    FACT_NAV,
    TableSpec("fact_performance", datasets.SCHEME_PERFORMANCE),
    FACT_TRANSACTIONS,
    TableSpec("fact_aum", datasets.AUM, date_column="date"),
    TableSpec(
        "portfolio_holdings",
        datasets.HOLDINGS,
        not_null=("amfi_code", "stock_symbol", "stock_name", "portfolio_date"),
        date_column="portfolio_date",
        id_column="holding_id",
    ),
    TableSpec("monthly_sip_inflows", datasets.SIP_INFLOWS, date_column="month_date"),
    TableSpec("category_inflows", datasets.CATEGORY_INFLOWS, date_column="month_date"),
    TableSpec("industry_folio_count", datasets.FOLIO_COUNTS, date_column="month_date"),
    TableSpec(
        "benchmark_indices",
        datasets.BENCHMARKS,
        not_null=("close_value",),
        date_column="date",
    ),
)

STORED_TYPES = {table.name: table.types for table in TABLES} | {
    DIM_DATE: DIM_DATE_TYPES
}
