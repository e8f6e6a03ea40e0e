"""Predefined queries. Each takes a SparkSession and a raw data folder and returns a DataFrame.

Queries only compose sources, operators and jobs. Any output is written to a new folder
under ``spark.checkpoint.dir``; to choose the location, call the underlying job in ``navforge.plans`` or
``navforge.streaming``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from navforge.queries import (
    cleaning,
    investors,
    models,
    performance,
    reports,
    returns,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            reports,
            returns,
            performance,
            investors,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
