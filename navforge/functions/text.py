"""String cleaning and label formatting."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    create_map,
    format_string,
    length,
    lit,
    nullif,
    substring,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Tokens that represent a missing value in source CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def strip_text(text: Column) -> Column:
    """Trim leading and trailing whitespace; return null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def null_if_missing(text: Column, tokens: Collection[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text) if tokens else text


def short_label(text: Column, width: int = 25, always: bool = False) -> Column:
    """Truncate a chart label to ``width`` code points, appending "..." if it was longer or ``always`` is set."""
    truncated = concat(substring(text, 1, width), lit("..."))
    return (
        truncated if always else when(length(text) > width, truncated).otherwise(text)
    )


def map_labels(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small dictionary; return null if it is not found."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def format_metric(label: str, value: Column, percent: bool) -> Column:
    """Format a metric, e.g. ``Sharpe 1.20``. With ``percent``, show a fraction as a percentage: ``Alpha 7.50%``."""
    if percent:
        return format_string("%s %.2f%%", lit(label), value * 100)
    return format_string("%s %.2f", lit(label), value)
