"""Strict parsing of numbers and dates. Invalid input becomes null instead of raising an error.

Spark's casts alone are too lenient for raw data: they accept ``1d`` and ``NaN`` as numbers and
``2024-1-5 noon`` as a date. Every cast here is therefore guarded by a format check.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    ltrim,
    nanvl,
    octet_length,
    regexp_extract_all,
    rint,
    substring,
    when,
)

ISO_DATE = "yyyy-MM-dd"

_NUMBER_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\p{IsWhite_Space}*+\z"
_MAX_EXACT_DOUBLE_INT = 2.0**53


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Multiplying by zero turns infinities into NaN for ``nanvl``."""
    return nanvl(value * 0 + value, lit(None))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, ignoring surrounding whitespace."""
    return finite(_extract_numeric_text(text).try_cast("double"))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse a whole number that fits in ``sql_type``. Values such as ``101.0`` are accepted."""
    numeric_text = _extract_numeric_text(text)
    as_double = numeric_text.try_cast("double")
    as_decimal = numeric_text.try_cast("decimal(38,18)")
    needs_decimal = F.abs(as_double) >= _MAX_EXACT_DOUBLE_INT
    return when(
        ~needs_decimal & (as_double == rint(as_double)), as_double.try_cast(sql_type)
    ).when(needs_decimal & (as_decimal % 1 == 0), as_decimal.try_cast(sql_type))


def parse_date(text: Column, *layouts: str) -> Column:
    """Parse a valid date (year 1 or later) that exactly matches a format in ``layouts`` (ISO by default).

    A format consists of ``yyyy``, ``MM``, ``dd`` and separators. The result does not depend on the session's
    time zone or parser policy.
    """
    return coalesce(
        *(
            _parse_date_format(text, date_format)
            for date_format in layouts or [ISO_DATE]
        )
    )


def normalize_month(text: Column) -> Column:
    """Normalise a month string or ISO date to ``yyyy-MM``; null if invalid."""
    date_text = when(length(text) == 7, concat(text, lit("-01"))).otherwise(text)
    return when(parse_date(date_text).isNotNull(), substring(text, 1, 7))


def evaluate_once(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression into it. It cannot push a
    filter below the generator that produces the filtered column.
    """
    return explode(array(value))


def _extract_numeric_text(text: Column) -> Column:
    """Extract text that is safe to cast. Plain numbers, the common case, skip the regex as their cast is strict."""
    is_plain = ltrim(text, lit("0123456789.-")) == ""
    return when(is_plain, text).otherwise(
        get(regexp_extract_all(text, lit(_NUMBER_PATTERN), 1), 0)
    )


def _parse_date_format(text: Column, date_format: str) -> Column:
    if date_format == ISO_DATE:
        return _parse_iso_date(text)
    if sorted(re.findall("y+|M+|d+|[A-Za-z]", date_format)) != ["MM", "dd", "yyyy"]:
        raise ValueError(
            f"The date layout {date_format} must consist of yyyy, MM, dd and separators"
        )
    pattern = re.sub("[yMd]", r"\\d", re.escape(date_format))
    fields = [
        substring(text, date_format.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    ]
    return when(
        text.rlike(rf"\A{pattern}\z") & (fields[0] != "0000"),
        concat_ws("-", *fields).try_cast("date"),
    )


def _parse_iso_date(text: Column) -> Column:
    """Parse an ISO date without a regex, which would cost more than the scan itself on the largest tables.

    Checking the length, both hyphens and the last digit is enough: the cast rejects non-digits elsewhere.
    """

    def byte_at(position: int) -> Column:
        return substring(text.cast("binary"), position, 1)

    is_iso_format = (
        (octet_length(text) == 10)
        & (byte_at(5) == b"-")
        & (byte_at(8) == b"-")
        & byte_at(10).between(b"0", b"9")
    )
    return when(is_iso_format & (text >= "0001"), text.try_cast("date"))
