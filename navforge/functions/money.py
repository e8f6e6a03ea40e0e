"""Exact sums and means of monetary amounts, and rounding for exports.

Amounts are stored as doubles but represent decimal values. Floating-point summation depends on row order,
which can change the last digits of a sum and the rounding of a mean. These aggregates return the exact
decimal result regardless of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, struct

# Components of an exact sum, mapped to the SQL aggregate function that merges each one.
_SUBTOTAL_AGGREGATES = {
    "size": "sum",
    "units": "try_sum",
    "ticks": "sum",
    "others": "try_sum",
}


def exact_sum(column: str, digits: int | None = None, over: str = "") -> Column:
    """Sum a double column with decimal precision. Return null if all values are null.

    Args:
        column: Name of the column.
        digits: Number of decimal places to round to, with ties rounded away from zero.
        over: SQL window specification, to compute a running sum instead of a grouped aggregate.
    """
    sum_sql = _ExactSumSql(f"`{column}`", f"OVER ({over})" if over else "")
    if digits is None:
        return expr(
            f"coalesce({sum_sql.of_short_values}, double({sum_sql.decimal}), {sum_sql.approximate})"
        )
    return _round_with_fallback(sum_sql.decimal, sum_sql.approximate, digits)


def exact_mean(column: str, digits: int) -> Column:
    """Average a double column's non-null values with decimal precision, rounding like ``exact_sum``."""
    col_sql = f"`{column}`"
    return _round_with_fallback(
        f"try_divide({_ExactSumSql(col_sql).decimal}, count({col_sql}))",
        f"avg({col_sql})",
        digits,
    )


def subtotal(column: str) -> Column:
    """Build a partial aggregate of a double column that can be merged across groups into an exact sum or mean."""
    col_sql = f"`{column}`"
    sum_sql = _ExactSumSql(col_sql)
    fields = dict(zip(_SUBTOTAL_AGGREGATES, sum_sql._parts())) | {
        "approximate": sum_sql.approximate,
        "count": f"count({col_sql})",
    }
    return struct(*(expr(sql).alias(name) for name, sql in fields.items()))


def sum_of_subtotals(column: str, digits: int) -> Column:
    """Merge a column of ``subtotal`` structs into the ``exact_sum`` of the underlying values."""
    sum_sql = _SubtotalSumSql(f"`{column}`")
    return _round_with_fallback(sum_sql.decimal, sum_sql.approximate, digits)


def mean_of_subtotals(column: str, digits: int) -> Column:
    """Merge a column of ``subtotal`` structs into the ``exact_mean`` of the underlying values."""
    sum_sql = _SubtotalSumSql(f"`{column}`")
    count_sql = f"sum(`{column}`.count)"
    return _round_with_fallback(
        f"try_divide({sum_sql.decimal}, {count_sql})",
        f"try_divide({sum_sql.approximate}, {count_sql})",
        digits,
    )


def exact_difference(minuend: str, subtrahend: str) -> Column:
    """Subtract one double column from another with decimal precision, so that 0.3 - 0.1 is 0.2."""
    left, right = f"`{minuend}`", f"`{subtrahend}`"
    decimal_sql = (
        f"try_cast({left} AS decimal(37,18)) - try_cast({right} AS decimal(37,18))"
    )
    return expr(
        f"coalesce(({_to_fixed_point_sql(left)} - {_to_fixed_point_sql(right)}) / 1e4, double({decimal_sql}), {left} - {right})"
    )


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places by scaling in double precision and rounding half to even."""
    return rint(value * 10.0**digits) / 10.0**digits


def format_decimal(column: str, digits: int) -> Column:
    """Format a rounded double column without scientific notation, e.g. 0.0005 instead of 5.0E-4."""
    col_sql = f"`{column}`"
    decimal_sql = f"if(abs({col_sql}) < 1e-3 OR abs({col_sql}) >= 1e7, try_cast({col_sql} AS decimal(38,{digits})), NULL)"
    return expr(f"coalesce(string({decimal_sql}), string({col_sql}))")


@dataclass(frozen=True)
class _ExactSumSql:
    """SQL builder for the exact sum of a double ``value``, as an aggregate or over a ``window``.

    Casting between double and decimal goes through a string and costs more than the rest of a typical query.
    Nearly all values have at most four decimal places, so they are summed in fixed point as two 64-bit integers
    (whole units and ten-thousandths). Only the remaining values are cast to decimal.
    """

    value: str
    window: str = ""

    @property
    def approximate(self) -> str:
        return f"sum({self.value}) {self.window}"

    @property
    def decimal(self) -> str:
        """SQL for the decimal sum; null if the values are too large for decimal arithmetic."""
        abs_sum, whole_sum, fraction_sum, fallback_sum = self._parts()
        return f"if({abs_sum} < 1e18, coalesce({whole_sum} + {fraction_sum} * 0.0001, 0) + coalesce({fallback_sum}, 0), NULL)"

    @property
    def of_short_values(self) -> str:
        """SQL for the double nearest the exact sum, avoiding decimal arithmetic; null unless it fits in fixed point."""
        abs_sum, whole_sum, fraction_sum, fallback_sum = self._parts()
        return f"if({abs_sum} < 1e11 AND {fallback_sum} IS NULL, ({whole_sum} * 1e4 + {fraction_sum}) / 1e4, NULL)"

    def _parts(self) -> list[str]:
        fixed_point = _to_fixed_point_sql(self.value)
        fallback = (
            f"if({fixed_point} IS NULL, try_cast({self.value} AS decimal(38,18)), NULL)"
        )
        agg_exprs = (
            f"sum(abs({self.value}))",
            f"try_sum({fixed_point} div 10000)",
            f"sum({fixed_point} % 10000)",
            f"try_sum({fallback})",
        )
        return [f"{agg_expr} {self.window}" for agg_expr in agg_exprs]


class _SubtotalSumSql(_ExactSumSql):
    """Variant of ``_ExactSumSql`` where ``value`` is a ``subtotal`` struct of partial sums."""

    @property
    def approximate(self) -> str:
        return f"sum({self.value}.approximate) {self.window}"

    def _parts(self) -> list[str]:
        return [
            f"{agg_func}({self.value}.{name}) {self.window}"
            for name, agg_func in _SUBTOTAL_AGGREGATES.items()
        ]


def _to_fixed_point_sql(value: str) -> str:
    """Return SQL for ``value`` in integer ten-thousandths; null if it is too large or has over four decimal places."""
    return f"if(abs({value}) < 1e11 AND rint({value} * 1e4) / 1e4 = {value}, bigint(rint({value} * 1e4)), NULL)"


def _round_with_fallback(decimal_sql: str, approximate_sql: str, digits: int) -> Column:
    return expr(
        f"coalesce(double(round({decimal_sql}, {digits})), round({approximate_sql}, {digits}))"
    )
