"""Clean raw datasets using the rules declared in ``navforge.datasets``."""

import operator
from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from navforge.datasets import (
    NAV_HISTORY,
    SCHEME_PERFORMANCE,
    SIP_INFLOWS,
    TRANSACTIONS,
    Dataset,
)
from navforge.functions.classes import (
    KYC_STATUSES,
    negative_flag,
    normalize_kyc,
    normalize_transaction_type,
)
from navforge.operators.joins import join_lookup
from navforge.runtime import spread, task_count

# Drop rules remove a row. Quality checks are only counted.
DROP_RULES = ("orphans", "bad_keys", "duplicates", "non_positive", "missing_values")
QUALITY_CHECKS = (
    "null_growth",
    "negative_sharpe",
    "expense_out_of_range",
    "kyc_coerced",
)
AUDIT_COUNTS = ("rows_in", "rows_out", *DROP_RULES, *QUALITY_CHECKS)

# The plausible range of an annual expense ratio, in percent. Values outside it are counted but kept.
EXPENSE_RANGE = (0.0, 5.0)

# Funds with more raw price rows than this are treated as skewed and deduplicated before the shuffle by fund.
MAX_ROWS_PER_FUND = 100_000

_VALID_NAV_EXPR = "if(nav > 0, nav, NULL) AS nav"


def parse_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim and cast the dataset's columns without dropping rows or filling in defaults."""
    return raw.withColumns(dataset.readers)


def deduplicate_keep_first(
    df: DataFrame, key: Sequence[str], order_col: str = "arrival_no"
) -> DataFrame:
    """Keep the row with the lowest ``order_col``, which must be unique, per key, and add the key's row count as ``copies``.

    This uses an aggregation, so duplicates are combined map-side before the shuffle.
    """
    value_exprs = [
        f"min_by(`{name}`, {order_col}) AS `{name}`"
        for name in df.columns
        if name not in (*key, order_col)
    ]
    return df.groupBy(*key).agg(
        *map(
            expr,
            [*value_exprs, f"min({order_col}) AS {order_col}", "count(*) AS copies"],
        )
    )


def filter_known_funds(df: DataFrame, master: DataFrame) -> DataFrame:
    """Keep the rows whose ``amfi_code`` exists in the fund master, which may be raw or cleaned."""
    return join_lookup(df, master.select("amfi_code"), "amfi_code", "left_semi")


def clean(
    raw: DataFrame, dataset: Dataset, master: DataFrame | None = None
) -> DataFrame:
    """Return the valid, typed rows of a raw dataset. ``master`` is required if ``dataset.of_known_funds`` is set.

    For a dataset without a key, ``raw`` may be a stream, and its extra columns are passed through ahead of the declared ones.
    """
    rows = parse_columns(raw, dataset)
    if dataset.key:
        rows = deduplicate_keep_first(rows, dataset.key)
        if dataset.of_known_funds:
            # Deduplication removes the skew, and per-fund windows can reuse this join's shuffle.
            rows = rows.join(master.select("amfi_code"), "amfi_code", "left_semi")
    elif dataset.of_known_funds:
        rows = filter_known_funds(rows, master)
    for drop_condition in _build_drop_conditions(dataset).values():
        rows = rows.filter(~drop_condition)
    return _select_output_columns(rows, dataset, raw.columns)


def clean_with_audit(
    raw: DataFrame, dataset: Dataset, master: DataFrame | None = None
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the same rows as ``clean``, and a function that returns the ``AUDIT_COUNTS`` once they are written.

    The counts are observed during the write, so no second pass is needed. Each dropped row is counted once, under
    the first rule that it violates.
    """
    rows = parse_columns(raw, dataset)
    rows = (
        deduplicate_keep_first(rows, dataset.key)
        if dataset.key
        else rows.withColumn("copies", lit(1))
    )
    rules = _build_drop_conditions(dataset)
    if dataset.of_known_funds:
        known_funds = master.select("amfi_code", lit(True).alias("is_known")).distinct()
        rows = join_lookup(rows, known_funds, "amfi_code", "left")
        rules = {"orphans": col("is_known").isNull()} | rules
    verdict = coalesce(
        *(when(condition, rule) for rule, condition in rules.items()), lit("kept")
    )
    observation = Observation()
    audited = rows.withColumn("verdict", verdict).observe(
        observation, *_build_audit_aggregates(dataset)
    )

    def get_audit_counts() -> dict[str, int]:
        observed = observation.get
        return {name: observed.get(name) or 0 for name in AUDIT_COUNTS}

    return (
        _select_output_columns(
            audited.filter("verdict = 'kept'"), dataset, raw.columns
        ),
        get_audit_counts,
    )


def clean_price_histories(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return the same prices as ``clean``, partitioned by fund and sorted by date so per-fund windows need no shuffle."""
    return deduplicate_prices(raw, master).filter("nav IS NOT NULL")


def deduplicate_prices(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Keep the first row to arrive per known fund and valid date, with an invalid ``nav`` set to null.

    One shuffle by fund and one sort serve both the deduplication and all downstream per-fund operations. The
    task count scales with the input size, which keeps per-task memory bounded.
    """
    rows = _deduplicate_skewed_funds(
        parse_columns(raw, NAV_HISTORY).filter("amfi_code IS NOT NULL")
    )
    rows = spread(rows, ["amfi_code"], task_count(raw))
    previous_date = lag("date").over(
        Window.partitionBy("amfi_code").orderBy("date", "arrival_no")
    )
    # Null dates sort first, so their previous date is also null and they are dropped along with the duplicates.
    return (
        rows.withColumn("is_copy", col("date").eqNullSafe(previous_date))
        .filter("NOT is_copy")
        .join(master.select("amfi_code"), "amfi_code", "left_semi")
        .selectExpr("amfi_code", "date", _VALID_NAV_EXPR)
    )


def parse_dated_prices(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return all price rows with a known fund and valid date, with an invalid ``nav`` set to null. Supports streaming."""
    rows = filter_known_funds(
        parse_columns(raw, NAV_HISTORY).filter("date IS NOT NULL"), master
    )
    return rows.selectExpr("amfi_code", "date", _VALID_NAV_EXPR, "arrival_no")


def expense_out_of_range() -> Column:
    """Return whether ``expense_ratio_pct`` is outside ``EXPENSE_RANGE``."""
    return ~col("expense_ratio_pct").between(*EXPENSE_RANGE)


def _deduplicate_skewed_funds(prices: DataFrame) -> DataFrame:
    """Deduplicate by date each fund with more than ``MAX_ROWS_PER_FUND`` rows, leaving other funds unchanged.

    Even a trillion rows contain at most ten million such funds, so their codes are broadcast. Usually there are
    none, and Spark then prunes the deduplication branch at run time, having scanned only ``amfi_code`` for it.
    """
    row_counts = prices.groupBy("amfi_code").count()
    skewed_funds = broadcast(
        row_counts.filter(f"count > {MAX_ROWS_PER_FUND}").select("amfi_code")
    )
    deduplicated = deduplicate_keep_first(
        prices.join(skewed_funds, "amfi_code", "left_semi"), NAV_HISTORY.key
    ).drop("copies")
    return prices.join(skewed_funds, "amfi_code", "left_anti").unionByName(deduplicated)


@cache
def _build_drop_conditions(dataset: Dataset) -> dict[str, Column]:
    """Return the conditions that drop a parsed row, keyed by rule name in order of precedence."""
    key_rules, value_rules = {}, {}
    if dataset.identifying:
        key_rules = {
            "bad_keys": reduce(
                operator.or_, (col(name).isNull() for name in dataset.identifying)
            )
        }
    if dataset.positive:
        value = col(dataset.positive)
        value_rules = {"missing_values": value.isNull(), "non_positive": value <= 0}
    # Values are validated after deduplication, so an invalid first price drops that day even if a later one is valid.
    return key_rules | value_rules if dataset.key else value_rules | key_rules


@cache
def _build_derived_columns(dataset: Dataset) -> dict[str, Column]:
    if dataset is TRANSACTIONS:
        return {
            "transaction_type": normalize_transaction_type(col("transaction_type")),
            "kyc_status": normalize_kyc(col("kyc_status")),
        }
    if dataset is SCHEME_PERFORMANCE:
        return {"negative_sharpe_flag": negative_flag(col("sharpe_ratio"))}
    return {}


def _select_output_columns(
    rows: DataFrame, dataset: Dataset, raw_columns: Sequence[str]
) -> DataFrame:
    passthrough_cols = (
        []
        if dataset.key
        else [name for name in raw_columns if name not in dataset.columns]
    )
    return rows.withColumns(_build_derived_columns(dataset)).selectExpr(
        *passthrough_cols, *dataset.columns, *dataset.flags
    )


@cache
def _build_audit_aggregates(dataset: Dataset) -> list[Column]:
    """Build the audit aggregates. Each input row has a ``verdict`` and represents ``copies`` raw rows."""
    count_exprs = [
        "sum(copies) AS rows_in",
        "count_if(verdict = 'kept') AS rows_out",
        "sum(if(verdict = 'orphans', copies, 0)) AS orphans",
        "sum(if(verdict = 'bad_keys', copies, 0)) AS bad_keys",
        "sum(if(verdict IN ('orphans', 'bad_keys'), 0, copies - 1)) AS duplicates",
        "count_if(verdict = 'non_positive') AS non_positive",
        "count_if(verdict = 'missing_values') AS missing_values",
    ]
    return [
        *map(expr, count_exprs),
        *(
            count_if(check).alias(name)
            for name, check in _build_quality_checks(dataset).items()
        ),
    ]


def _build_quality_checks(dataset: Dataset) -> dict[str, Column]:
    verdict = col("verdict")
    is_valid = verdict == "kept"
    if dataset is SIP_INFLOWS:
        return {"null_growth": is_valid & col("yoy_growth_pct").isNull()}
    if dataset is SCHEME_PERFORMANCE:
        return {
            "negative_sharpe": is_valid & (col("sharpe_ratio") < 0),
            "expense_out_of_range": is_valid & expense_out_of_range(),
        }
    if dataset is TRANSACTIONS:
        # KYC coercion takes precedence over date validation, so rows with an invalid date are counted too.
        is_standard_status = coalesce(col("kyc_status").isin(*KYC_STATUSES), lit(False))
        return {"kyc_coerced": verdict.isin("kept", "bad_keys") & ~is_standard_status}
    return {}
