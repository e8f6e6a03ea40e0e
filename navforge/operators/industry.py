"""Industry-wide metrics and fund house market shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from navforge.functions.dates import month_start
from navforge.functions.money import exact_sum
from navforge.operators.joins import union_all
from navforge.operators.scoring import argmax_struct
from navforge.operators.series import (
    pct_change,
    history_window,
    broadcast_join_by_date,
    number_distinct_dates,
)
from navforge.runtime import materialize


def build_monthly_overview(
    sip: DataFrame, categories: DataFrame, folios: DataFrame, aum: DataFrame
) -> DataFrame:
    """Return one row of industry metrics per month that occurs in any of the four cleaned datasets.

    Inflows apply only to the month they are reported for. Folio counts and each fund house's AUM are snapshots,
    which are forward-filled until the next report. No row uses a value dated after its month.
    """
    first_day = month_start(col("month"))
    no_reporter = lit("")
    sources = [
        (sip, "sip", no_reporter, first_day, "sip_inflow_crore"),
        (categories, "inflow", col("category"), first_day, "net_inflow_crore"),
        (folios, "folios", no_reporter, first_day, "total_folios_crore"),
        (aum, "assets", col("fund_house"), col("date"), "aum_crore"),
    ]
    reports = materialize(
        union_all(
            df.select(lit(metric), reporter, date, value).toDF(
                "figure", "reporter", "date", "value"
            )
            for df, metric, reporter, date, value in sources
        ).withColumn("month_date", trunc("date", "month"))
    )
    is_snapshot = col("figure").isin("folios", "assets")
    reported_months = reports.withColumns(
        {"value": when(~is_snapshot, col("value")), "is_reported": lit(True)}
    )
    filled_snapshots = _forward_fill_monthly(
        reports.filter(is_snapshot), reports.agg(F.max("month_date"))
    )
    metric_columns = {
        metric: when(col("figure") == metric, col("value")) for _, metric, *_ in sources
    }
    return (
        union_all([reported_months, filled_snapshots])
        .withColumns(metric_columns)
        .groupBy("month_date")
        .agg(
            F.max("sip").alias("sip_inflow_crore"),
            exact_sum("inflow").alias("net_inflow_crore"),
            argmax_struct(col("inflow"), "reporter")["reporter"].alias("top_category"),
            F.max("folios").alias("total_folios_crore"),
            exact_sum("assets").alias("aum_crore"),
            count("assets").alias("house_count"),
            bool_or("is_reported").alias("is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def compute_market_shares(aum: DataFrame) -> DataFrame:
    """Compute each fund house's share of industry AUM on its report dates, and its growth since its previous report.

    As in ``build_monthly_overview``, a fund house that misses a date is forward-filled in the total. Reports
    without positive AUM are excluded from the output.
    """
    non_null_aum = aum.dropna(subset="aum_crore").select(
        "date", "fund_house", "aum_crore"
    )
    dates = materialize(number_distinct_dates(non_null_aum))
    valid_until = (
        coalesce(lead("step").over(history_window("fund_house")), lit(dates.count()))
        - 1
    )
    intervals = broadcast_join_by_date(non_null_aum, dates).withColumn(
        "until", valid_until
    )
    filled_aum = intervals.withColumn("step", explode(sequence("step", "until")))
    totals = (
        filled_aum.groupBy("step")
        .agg(exact_sum("aum_crore").alias("total"))
        .join(dates, "step")
    )
    reports = non_null_aum.filter("aum_crore > 0")
    share = try_divide("aum_crore", "total").alias("market_share")
    growth = pct_change("aum_crore", "fund_house").alias("growth")
    return broadcast_join_by_date(reports, totals).select(
        *reports.columns, share, growth
    )


def _forward_fill_monthly(reports: DataFrame, last_month: DataFrame) -> DataFrame:
    """Forward-fill each reporter's latest non-null value as of each month end, through ``last_month``."""
    next_report_month = lead("month_date").over(
        Window.partitionBy("figure", "reporter").orderBy("date")
    )
    return (
        reports.dropna(subset="value")
        .withColumn(
            "until", coalesce(add_months(next_report_month, -1), last_month.scalar())
        )
        .filter("month_date <= until")
        .withColumn(
            "age", expr("explode(sequence(0, int(months_between(until, month_date))))")
        )
        .select("figure", "value", add_months("month_date", "age").alias("month_date"))
    )
