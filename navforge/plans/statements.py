"""Statement job: write monthly statements for every investor."""

from pyspark.sql import DataFrame, SparkSession

from navforge.market import Market
from navforge.operators.statements import build_monthly_statements
from navforge.sources.stored_tables import StoredTable


def write_statements(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite the Parquet statements in ``output_folder`` and return the written table."""
    market = Market(spark, raw_folder)
    statements = build_monthly_statements(
        market.transactions, market.prices, market.funds
    )
    output_table = StoredTable(spark, output_folder, dict(statements.dtypes))
    output_table.replace(statements)
    return output_table.read()
