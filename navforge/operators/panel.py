"""Comparison of the top-scoring funds with market indices over recent years.

A panel holds a few series over a few years, so it stays small regardless of market size. The filter on the
selected funds is pushed down to the price scan.
"""

import datetime
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    first,
    lit,
    map_from_entries,
    map_keys,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.functions.dates import years_before
from navforge.functions.text import map_labels, short_label
from navforge.operators.series import last_non_null, pct_change, expanding_window
from navforge.runtime import materialize, create_small_df

# Benchmark indices included in the panel, mapped to their display names.
PANEL_INDICES = {"NIFTY50": "Nifty 50 Index", "NIFTY100": "Nifty 100 Index"}

_SERIES_SCHEMA = (
    "series_no int, amfi_code bigint, scheme_name string, index_name string"
)


class BenchmarkPanel:
    """Time series of the top ``fund_count`` funds by score, numbered from 1, followed by the indices.

    The period starts ``years`` before ``latest_date``. The panel includes the dates in that period on which at
    least one fund and at least one index have a row.
    """

    def __init__(
        self,
        prices: DataFrame,
        benchmarks: DataFrame,
        scorecard: DataFrame,
        latest_date: datetime.date | None,
        fund_count: int = 5,
        years: int = 3,
        indices: Mapping[str, str] = PANEL_INDICES,
    ):
        self._fund_count = fund_count
        self._indices = indices
        self._index_numbers = {
            name: series_no for series_no, name in enumerate(indices, fund_count + 1)
        }
        ranked_df = scorecard.orderBy(desc_nulls_last("composite_score"), "amfi_code")
        top_funds = dict(
            enumerate(ranked_df.select("amfi_code", "scheme_name").take(fund_count), 1)
        )
        self._series = [
            (series_no, *fund, None) for series_no, fund in top_funds.items()
        ]
        self._series += [
            (series_no, None, None, name)
            for name, series_no in self._index_numbers.items()
        ]

        fund_numbers = {
            fund.amfi_code: series_no for series_no, fund in top_funds.items()
        }
        series_df = _select_numbered_series(
            benchmarks, "index_name", "close_value", self._index_numbers
        )
        if fund_numbers:
            series_df = series_df.unionByName(
                _select_numbered_series(prices, "amfi_code", "nav", fund_numbers)
            )
        in_period = col("date") >= years_before(lit(latest_date).cast("date"), years)
        values_by_series = map_from_entries(collect_list(struct("series_no", "value")))
        self._days = materialize(
            series_df.filter(in_period)
            .groupBy("date")
            .agg(values_by_series.alias("cells"))
        )

    def wide(self) -> DataFrame:
        """Return one row per panel date and one column per series, without rebasing or filling gaps."""
        names = [
            f"fund_{series_no}" for series_no in range(1, self._fund_count + 1)
        ] + list(map(str.lower, self._indices))
        columns = [
            try_element_at("cells", lit(series_no)).alias(name)
            for series_no, name in enumerate(names, 1)
        ]
        return self._panel_days().select("date", *columns).orderBy("date")

    def growth(self, base: float = 100.0) -> DataFrame:
        """Rebase each series to ``base`` on the first panel date. Gaps stay null."""
        start_value = first("value").over(expanding_window("series_no"))
        label = coalesce(
            short_label(col("scheme_name"), 20, always=True),
            map_labels(col("index_name"), self._indices),
        )
        return (
            self._long()
            .withColumn("growth", try_divide("value", start_value) * base)
            .join(self._present_series(), "series_no")
            .select("date", "series_no", "amfi_code", label.alias("label"), "growth")
        )

    def tracking_error(
        self, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
    ) -> DataFrame:
        """Compute each fund's annualized tracking error against the market index, in percent, sorted ascending.

        Gaps are forward-filled. Only dates on which every series has a return are used, so that all funds
        are compared over the same dates.
        """
        date_window = Window.partitionBy("date")
        is_market = col("series_no") == self._index_numbers[assumptions.market_index]
        tracking_errors = (
            self._long()
            .withColumn("value", last_non_null("value", "series_no"))
            .withColumn("gain", pct_change("value", "series_no"))
            .withColumn(
                "active",
                col("gain") - F.max(when(is_market, col("gain"))).over(date_window),
            )
            .withColumn(
                "is_common", bool_and(col("gain").isNotNull()).over(date_window)
            )
            .filter("is_common")
            .groupBy("series_no")
            .agg(
                count("*").alias("day_count"),
                (stddev_samp("active") * assumptions.root_days * 100).alias(
                    "tracking_error_pct"
                ),
            )
        )
        return (
            self._present_series()
            .dropna(subset="amfi_code")
            .join(tracking_errors, "series_no", "left")
            .selectExpr(
                "amfi_code",
                "scheme_name",
                "coalesce(day_count, 0) AS day_count",
                "tracking_error_pct",
            )
            .orderBy(asc_nulls_last("tracking_error_pct"), "amfi_code")
            .limit(self._fund_count)
        )

    @cached_property
    def _present(self) -> list[int]:
        """The ``series_no`` of each series with at least one row in the period."""
        return (
            self._days.select(explode(map_keys("cells")).alias("number"))
            .agg(collect_set("number"))
            .first()[0]
        )

    def _present_series(self) -> DataFrame:
        rows = [series for series in self._series if series[0] in self._present]
        return create_small_df(self._days.sparkSession, rows, _SERIES_SCHEMA)

    def _panel_days(self) -> DataFrame:
        series_numbers = map_keys("cells")
        return self._days.filter(
            (array_min(series_numbers) <= self._fund_count)
            & (array_max(series_numbers) > self._fund_count)
        )

    def _long(self) -> DataFrame:
        """Unpivot to one row per panel date and series with data, with a null ``value`` for gaps."""
        exploded_df = self._panel_days().withColumn(
            "series_no", explode(lit(self._present).cast("array<int>"))
        )
        return exploded_df.select(
            "date", "series_no", try_element_at("cells", "series_no").alias("value")
        )


def _select_numbered_series(
    df: DataFrame, key_col: str, value_col: str, series_numbers: Mapping
) -> DataFrame:
    filtered_df = df.filter(col(key_col).isin(*series_numbers))
    return filtered_df.select(
        map_labels(col(key_col), series_numbers).alias("series_no"),
        "date",
        col(value_col).alias("value"),
    )
