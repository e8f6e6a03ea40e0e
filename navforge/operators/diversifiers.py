"""Market-wide search for each fund's least correlated funds."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    size,
    struct,
    unix_date,
)

from navforge.functions.money import round_half_even
from navforge.operators.ordering import top_n_per_group
from navforge.operators.tiles import compare_in_tiles, split_tile
from navforge.runtime import materialize, get_shuffle_partitions

FUNDS_PER_BLOCK = 4096

# Correlations equal to this many decimal places are tied, so that floating-point noise cannot affect the ranking.
RANKING_DECIMALS = 9

_MIN_FUNDS_PER_BLOCK = 128
_FUNDS_PER_STRIP = 512
_CANDIDATE_SCHEMA = pa.schema(
    {
        "amfi_code": pa.int64(),
        "other_code": pa.int64(),
        "common_days": pa.int64(),
        "correlation": pa.float64(),
    }
)


def find_best_diversifiers(
    returns: DataFrame,
    count: int = 3,
    min_days: int = 252,
    block_size: int = FUNDS_PER_BLOCK,
) -> DataFrame:
    """Return each fund's ``count`` least correlated funds, using only the days on which both have a return.

    Two funds are comparable if they have at least ``min_days`` common days and neither is constant on those days.
    All pairs are compared, so the cost is quadratic. The computation runs as matrix products in tiles, which
    emit only their best candidates for each fund.
    """
    series = (
        returns.dropna(subset="daily_return")
        .groupBy("amfi_code")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "daily_return")).alias(
                "series"
            )
        )
        .selectExpr("amfi_code", "series.day AS days", "series.daily_return AS returns")
    )
    has_variance = array_min("returns") < array_max("returns")
    series = materialize(series.filter((size("days") >= min_days) & has_variance))
    fund_count = series.count()
    blocks_for_parallelism = min(
        math.isqrt(2 * get_shuffle_partitions(series.sparkSession)),
        fund_count // _MIN_FUNDS_PER_BLOCK,
    )
    block_count = max(math.ceil(fund_count / block_size), blocks_for_parallelism, 1)
    candidates = compare_in_tiles(
        series,
        lit(block_count),
        partial(_find_tile_candidates, count, min_days),
        "amfi_code bigint, other_code bigint, common_days bigint, correlation double",
    )
    order_by = [round_half_even(col("correlation"), RANKING_DECIMALS), "other_code"]
    top_candidates = top_n_per_group(candidates, "amfi_code", order_by, count)
    return top_candidates.select(
        "amfi_code", "place", "other_code", "common_days", "correlation"
    )


def _find_tile_candidates(count: int, min_days: int, tile: pa.Table) -> pa.Table:
    """Find the best candidates in a tile. To bound memory, only two strips are held as dense matrices at a time."""
    keys = tile.drop_columns(["days", "returns"]).append_column(
        "row", pa.array(np.arange(len(tile)))
    )
    funds, left_end, right_start = split_tile(keys)
    codes = funds["amfi_code"].to_numpy()
    series = _TileReturns(tile, funds["row"].to_pylist())
    candidates = [_CANDIDATE_SCHEMA.empty_table()]
    for left in _split_into_strips(0, left_end):
        left_terms = series.terms(left)
        for right in _split_into_strips(max(right_start, left.start + 1), len(funds)):
            days, correlation = _compute_pairwise_correlations(
                left_terms, series.terms(right), min_days
            )
            correlation[np.r_[left][:, None] >= np.r_[right]] = np.inf
            candidates += _select_lowest_correlations(
                codes[left], codes[right], days, correlation, count
            )
            candidates += _select_lowest_correlations(
                codes[right], codes[left], days.T, correlation.T, count
            )
    return pa.concat_tables(candidates).combine_chunks()


def _split_into_strips(start: int, end: int) -> list[slice]:
    return [
        slice(offset, min(offset + _FUNDS_PER_STRIP, end))
        for offset in range(start, end, _FUNDS_PER_STRIP)
    ]


class _TileReturns:
    """Zero-copy views of the returns of a tile's funds, in the order of ``rows``."""

    def __init__(self, tile: pa.Table, rows: Sequence[int]):
        columns = tile["days"], tile["returns"]
        self._days, self._returns = (
            [column[row].values.to_numpy() for row in rows] for column in columns
        )
        # Centring on the median keeps the sums small, and makes a mostly flat fund's usual return exactly zero.
        self._medians = [np.median(returns) for returns in self._returns]
        self._first_day = min(days.min() for days in self._days)
        is_used = np.zeros(
            max(days.max() for days in self._days) - self._first_day + 1, bool
        )
        for days in self._days:
            is_used[days - self._first_day] = True
        self._column_of_day = np.cumsum(is_used) - 1

    def terms(self, strip: slice) -> np.ndarray:
        """Return three fund-by-day matrices, all 0 on missing days: a presence mask, centred returns and their squares."""
        has_return, centred, squares = terms = np.zeros(
            (3, strip.stop - strip.start, self._column_of_day[-1] + 1)
        )
        for row, fund_index in enumerate(range(strip.start, strip.stop)):
            columns = self._column_of_day.take(self._days[fund_index] - self._first_day)
            has_return[row][columns] = 1
            centred[row][columns] = (
                self._returns[fund_index] - self._medians[fund_index]
            )
        np.square(centred, out=squares)
        return terms


def _compute_pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's common day count and correlation. The correlation is infinite if the pair is not comparable."""
    (has_x, x, xx), (has_y, y, yy) = left, right
    # Five of the six products need only the calendar of at least one side, so compute them once per distinct calendar.
    (calendars_x, inverse_x), (calendars_y, inverse_y) = _find_unique_calendars(
        has_x
    ), _find_unique_calendars(has_y)
    days = (calendars_x @ calendars_y.T)[np.ix_(inverse_x, inverse_y)]
    sum_x, sum_sq_x = ((values @ calendars_y.T)[:, inverse_y] for values in (x, xx))
    sum_y, sum_sq_y = ((calendars_x @ values.T)[inverse_x] for values in (y, yy))
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x * sum_x / days
        sq_dev_y = sum_sq_y - sum_y * sum_y / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_comparable = (days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    # Catastrophic cancellation makes a small variance indistinguishable from zero, so recompute those pairs directly.
    is_unstable = is_comparable & (
        (sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y)
    )
    for i, j in zip(*np.nonzero(is_unstable)):
        pair = np.stack([x[i], y[j]])[:, has_x[i] * has_y[j] > 0]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return days, np.where(
        is_comparable & np.isfinite(correlation), correlation.clip(-1, 1), np.inf
    )


def _find_unique_calendars(has_return: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a binary matrix, and each input row's index among them."""
    packed = pa.array(map(bytes, np.packbits(has_return > 0, axis=1)), pa.binary())
    inverse = packed.dictionary_encode().indices.to_numpy()
    return has_return[np.unique(inverse, return_index=True)[1]], inverse


def _select_lowest_correlations(
    codes: np.ndarray,
    others: np.ndarray,
    days: np.ndarray,
    correlation: np.ndarray,
    count: int,
) -> Iterator[pa.Table]:
    """Yield each row's ``count`` lowest correlations. ``others`` is sorted ascending, so the lowest code wins a tie."""
    rounded = np.ascontiguousarray(correlation.round(RANKING_DECIMALS))
    for _ in range(count):
        columns = rounded.argmin(axis=1)
        rows = np.flatnonzero(np.isfinite(rounded[np.arange(len(codes)), columns]))
        indices = rows, columns[rows]
        rounded[indices] = np.inf
        yield pa.table(
            [
                codes[rows],
                others[indices[1]],
                days[indices].astype(np.int64),
                correlation[indices],
            ],
            _CANDIDATE_SCHEMA,
        )
