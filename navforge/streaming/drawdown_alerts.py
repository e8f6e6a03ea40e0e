"""Generate fund drawdown alerts from the raw price stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    max_by,
    size,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from navforge.datasets import NAV_HISTORY
from navforge.operators.cleaning import parse_dated_prices, deduplicate_keep_first
from navforge.runtime import run_in_parallel, materialize
from navforge.sources.stored_tables import BatchTable, StoredTable
from navforge.streaming import runner

ALERT_LEVELS_PCT = (10, 20)

_ALERT_TYPES = {
    "amfi_code": "bigint",
    "peak_date": "date",
    "level_pct": "int",
    "alert_date": "date",
    "arrival_no": "bigint",
    "drawdown": "double",
}
_PRICE_TYPES = NAV_HISTORY.clean_types | {"arrival_no": "bigint"}


class DrawdownAlerts:
    """Sink that stores one alert per fund, peak and drawdown level, triggered by the first price to breach that level.

    Micro-batches must be in arrival order. A price is accepted only if its date is later than every date already
    seen for the fund, so late and duplicate rows are ignored and alerts are never retracted.

    The state per fund is three prices: the peak, the trough since that peak, and the latest. Prepending them to the
    next batch produces the same alerts as the full history would. State writes alternate between two directories,
    so a replayed batch can still read the state it started from.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        levels_pct: Sequence[int] = ALERT_LEVELS_PCT,
    ):
        self._folder = base_path
        self._levels = list(levels_pct)
        self._alerts = BatchTable(spark, f"{base_path}/alerts", _ALERT_TYPES)
        self._states = [
            StoredTable(spark, f"{base_path}/state/{parity}", _PRICE_TYPES)
            for parity in ("even", "odd")
        ]

    def follow(
        self,
        raw_prices: DataFrame,
        funds: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that generates alerts from raw price rows."""
        valid_df = parse_dated_prices(raw_prices, funds).filter("nav IS NOT NULL")
        return runner.start(
            valid_df, self._write, f"{self._folder}/progress", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all alerts generated so far."""
        return self._alerts.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_state_df = (
            self._states[(batch_id - 1) % 2].read().withColumn("is_new", lit(False))
        )
        new_prices_df = deduplicate_keep_first(batch_df, NAV_HISTORY.key).select(
            *_PRICE_TYPES, lit(True).alias("is_new")
        )
        per_fund_df = materialize(
            _compute_alerts_and_state(
                _get_accepted_prices(prev_state_df.unionByName(new_prices_df)),
                self._levels,
            )
        )
        alerts_df = per_fund_df.select("amfi_code", inline("alerts")).withColumn(
            "level_pct", explode("levels")
        )
        next_state_df = per_fund_df.select("amfi_code", inline("state"))
        write_tasks = {
            "alerts": lambda: self._alerts.write_batch(batch_id, alerts_df),
            "state": lambda: self._states[batch_id % 2].replace(next_state_df),
        }
        run_in_parallel(batch_df.sparkSession, write_tasks)


def _get_accepted_prices(prices_df: DataFrame) -> DataFrame:
    """Drop late and duplicate prices, then add each fund's running ``peak``, ``peak_date`` and ``earlier_low``.

    ``earlier_low`` is the lowest preceding price since the peak. ``may_be_state`` flags the few rows that are
    candidates for the next state.
    """
    arrival_window = Window.partitionBy("amfi_code").orderBy("is_new", "arrival_no")
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    since_peak_window = (
        Window.partitionBy("amfi_code", "peak_date")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_new_max(column: str) -> Column:
        return coalesce(col(column) > F.max(column).over(preceding_window), lit(True))

    return (
        prices_df.withColumn("is_accepted", is_new_max("date"))
        .filter("is_accepted")
        .withColumns(
            {
                "is_peak": is_new_max("nav"),
                "peak": F.max("nav").over(running_window),
                "last_peak": F.max("nav").over(full_window),
                "last_date": F.max("date").over(full_window),
            }
        )
        .withColumn(
            "peak_date", F.max(when(col("is_peak"), col("date"))).over(running_window)
        )
        .withColumn("earlier_low", F.min("nav").over(since_peak_window))
        .withColumn(
            "may_be_state",
            expr(
                "date = last_date OR peak = last_peak AND (is_peak OR nav < earlier_low)"
            ),
        )
    )


def _compute_alerts_and_state(
    accepted_df: DataFrame, levels_pct: list[int]
) -> DataFrame:
    """Return one row per fund with its new ``alerts`` and its next ``state``."""
    nav = col("nav")
    earlier_low = col("earlier_low")

    def is_first_breach(level_pct: Column) -> Column:
        threshold = (100 - level_pct) / 100 * col("peak")
        return (nav < threshold) & (earlier_low >= threshold)

    breached_levels = F.filter(lit(levels_pct), is_first_breach)
    triggers_alert = col("is_new") & (nav < earlier_low) & (size(breached_levels) > 0)
    alert_fields = map(
        expr,
        ["peak_date", "date AS alert_date", "arrival_no", "nav / peak - 1 AS drawdown"],
    )
    alert = struct(*alert_fields, breached_levels.alias("levels"))

    price = struct("date", "nav", "arrival_no")
    date_tiebreaker = -unix_date("date")
    peak = max_by(price, struct("peak_date", nav, date_tiebreaker))
    trough = max_by(price, struct("peak_date", -nav, date_tiebreaker))
    candidates_df = accepted_df.filter(triggers_alert | col("may_be_state"))
    return candidates_df.groupBy("amfi_code").agg(
        collect_list(when(triggers_alert, alert)).alias("alerts"),
        array_distinct(array(peak, trough, max_by(price, "date"))).alias("state"),
    )
