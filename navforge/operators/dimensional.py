"""Transformations from cleaned datasets to star schema tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from navforge.datasets import MONTH
from navforge.functions.dates import date_parts, month_start
from navforge.operators.joins import union_all
from navforge.operators.ordering import add_row_numbers_by_key
from navforge.star_schema import TableSpec


def conform_date_column(df: DataFrame, table: TableSpec) -> DataFrame:
    """Rename the source date column to the table's date column, converting a month to its first day."""
    if table.date_column is None:
        return df
    if table.source.columns[table.source_date] is MONTH:
        df = df.withColumn(table.source_date, month_start(col(table.source_date)))
    return df.withColumnRenamed(table.source_date, table.date_column)


def with_surrogate_key(
    df: DataFrame, table: TableSpec, block_sizes: DataFrame | None = None
) -> DataFrame:
    """Add the table's surrogate key, if it has one, numbered consecutively from 1 in arrival order."""
    return (
        add_row_numbers_by_key(df, "arrival_no", table.id_column, block_sizes)
        if table.id_column
        else df
    )


def build_date_dimension(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per distinct date in the conformed tables, with its calendar attributes."""
    dates = union_all(
        df.select(col(table.date_column).alias("date"))
        for table, df in tables.items()
        if table.date_column
    )
    return dates.distinct().dropna().select("date", *date_parts(col("date")))
