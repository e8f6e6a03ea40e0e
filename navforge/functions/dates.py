"""Date arithmetic expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    datediff,
    dayofmonth,
    lit,
    quarter,
    weekday,
    year,
)

DAYS_PER_YEAR = 365.25


def month_start(month: Column) -> Column:
    """Convert a ``yyyy-MM`` string to the first day of that month."""
    return concat(month, lit("-01")).try_cast("date")


def month_index(date: Column) -> Column:
    """Return a sequential month index, in which consecutive calendar months differ by one."""
    return year(date) * 12 + F.month(date)


def month_name(date: Column) -> Column:
    """Return the full English month name, regardless of the system locale."""
    return date_format(date, "MMMM")


def years_before(date: Column, years: int) -> Column:
    """Subtract calendar years from a date. 29 February becomes the 28th in non-leap years."""
    return add_months(date, -12 * years)


def years_between(start: Column, end: Column) -> Column:
    """Return the fractional years between two dates, using the average year length."""
    return datediff(end, start) / DAYS_PER_YEAR


def date_parts(date: Column) -> list[Column]:
    """Return the date dimension columns. ``day_of_week`` ranges from 0 (Monday) to 6 (Sunday)."""
    return [
        year(date).alias("year"),
        quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        dayofmonth(date).alias("day"),
        weekday(date).alias("day_of_week"),
        (weekday(date) >= 5).cast("int").alias("is_weekend"),
        month_name(date).alias("month_name"),
    ]
