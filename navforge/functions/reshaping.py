"""Expressions for unpivoting columns into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def explode_structs(structs: Iterable[str]) -> Column:
    """Generate one row per comma-separated list of aliased SQL expressions, which may be aggregates."""
    structs_sql = ", ".join(f"struct({fields})" for fields in structs)
    return expr(f"inline(array({structs_sql}))")
