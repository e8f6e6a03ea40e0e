"""Portfolio overlap between funds of the same fund house."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from navforge.operators.components import connected_components
from navforge.operators.joins import join_fund_attributes, join_lookup
from navforge.operators.ordering import top_n_per_group
from navforge.operators.overlap_candidates import (
    shard_by_prefix_filter,
    find_shared_stocks,
    shard_by_rare_stock,
    shard_by_fund_house,
)
from navforge.operators.portfolios import get_latest_holdings, aggregate_stock_weights
from navforge.operators.tiles import (
    compare_in_tiles,
    build_shared_key_matrix,
    split_tile,
)
from navforge.runtime import materialize

# Minimum overlap percentage at which two portfolios are treated as near-duplicates.
LINK_OVERLAP_PCT = 50.0

FUNDS_PER_BLOCK = 1024
_SHARDS_PER_BLOCK = 8

# Rounding a sum of weights to this many decimal places removes floating-point error and recovers the decimal sum.
_WEIGHT_DECIMALS = 10


def portfolio_overlap(
    holdings: DataFrame, funds: DataFrame, block_size: int = FUNDS_PER_BLOCK
) -> DataFrame:
    """Compute the common stock count and sum of minimum weights for each pair of same-house funds sharing a stock.

    A few stocks appear in most portfolios, so a self-join on stock would shuffle every pair many times.
    Instead, each pair is aggregated within a tile and emitted as a single row.
    """
    schema = "fund_house string, code_a bigint, code_b bigint, common_stocks bigint, overlap_pct double"
    shards = shard_by_fund_house(materialize(_collect_portfolios(holdings, funds)))
    return _compare_in_shards(shards, block_size, _list_tile_pairs, schema)


def closest_portfolios(
    holdings: DataFrame,
    funds: DataFrame,
    count: int = 3,
    block_size: int = FUNDS_PER_BLOCK,
) -> DataFrame:
    """Return each fund's top ``count`` funds by overlap within its fund house, breaking ties by lowest code.

    Unlike ``portfolio_overlap``, the output grows linearly with the number of funds. In fund houses larger than one
    block, matches on rare stocks set an overlap threshold per fund, and only pairs that could reach it are compared.
    """

    def find_top_matches(shards: DataFrame) -> DataFrame:
        schema = "amfi_code bigint, other_code bigint, common_stocks bigint, overlap_pct double"
        candidates = _compare_in_shards(
            shards, block_size, partial(_find_closest_in_tile, count), schema
        )
        return top_n_per_group(
            candidates, "amfi_code", [desc("overlap_pct"), "other_code"], count
        )

    def add_thresholds(
        large_house_df: DataFrame, shared_stocks: DataFrame, shard_size: int
    ) -> DataFrame:
        nth_matches = find_top_matches(
            shard_by_rare_stock(large_house_df, shared_stocks, shard_size)
        ).filter(col("place") == count)
        thresholds = materialize(
            nth_matches.selectExpr("amfi_code", "overlap_pct AS needed")
        )
        return shared_stocks.join(thresholds, "amfi_code", "left").fillna(
            {"needed": 0.0}
        )

    shards = _build_candidate_shards(
        materialize(_collect_portfolios(holdings, funds)), block_size, add_thresholds
    )
    return find_top_matches(shards).select(
        "amfi_code", "place", "other_code", "common_stocks", "overlap_pct"
    )


def overlap_groups(
    holdings: DataFrame,
    funds: DataFrame,
    min_overlap: float = LINK_OVERLAP_PCT,
    block_size: int = FUNDS_PER_BLOCK,
) -> DataFrame:
    """Group funds into connected components, linking pairs that overlap by at least ``min_overlap``.

    The full edge list is never materialized, as it is quadratic in the size of a cluster of similar funds.
    Identical portfolios are deduplicated before comparison, and each tile emits only a fund's link count and the
    lowest code reachable within the tile. In fund houses larger than one block, only pairs that could reach
    ``min_overlap`` are compared.
    """
    linkable_funds = _find_linkable_funds(
        _collect_portfolios(holdings, funds), min_overlap
    )
    compare = partial(_find_tile_links, min_overlap)
    schema = "original bigint, reaches bigint, links bigint"
    shards = _build_candidate_shards(
        linkable_funds.filter("amfi_code = original"),
        block_size,
        lambda large_house_df, shared_stocks, shard_size: shared_stocks.withColumn(
            "needed", lit(min_overlap)
        ),
    )
    tile_links = materialize(_compare_in_shards(shards, block_size, compare, schema))
    components = connected_components(
        tile_links.select("original", "reaches")
    ).withColumnRenamed("node", "original")
    link_counts = (
        tile_links.groupBy("original")
        .agg(F.sum("links").alias("links"))
        .join(components, "original", "left")
    )
    group_assignments = join_lookup(
        linkable_funds, link_counts, "original", "left"
    ).selectExpr(
        "amfi_code",
        "coalesce(root, original) AS group_code",
        "coalesce(links, 0) + copies - 1 AS link_count",
    )
    group_sizes = group_assignments.groupBy("group_code").agg(
        F.count("*").alias("group_size")
    )
    return (
        holdings.select("amfi_code")
        .distinct()
        .join(
            join_lookup(group_assignments, group_sizes, "group_code"),
            "amfi_code",
            "left",
        )
        .selectExpr(
            "amfi_code",
            "coalesce(group_code, amfi_code) AS group_code",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(link_count, 0) AS link_count",
        )
    )


def _collect_portfolios(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Return one row per fund with a known fund house, with arrays of its ``stocks`` and their ``weights``."""
    sorted_holdings = sort_array(collect_list(struct("stock_symbol", "weight"))).alias(
        "held"
    )
    portfolios = (
        aggregate_stock_weights(get_latest_holdings(holdings))
        .groupBy("amfi_code")
        .agg(sorted_holdings)
    )
    portfolios = portfolios.selectExpr(
        "amfi_code", "held.stock_symbol AS stocks", "held.weight AS weights"
    )
    return join_fund_attributes(
        portfolios, funds.dropna(subset="fund_house"), "fund_house"
    )


def _find_linkable_funds(portfolios: DataFrame, min_overlap: float) -> DataFrame:
    """Return the funds whose total weight is at least ``min_overlap``.

    ``original`` is the lowest code among identical portfolios and ``copies`` their count, including the fund itself.
    """
    total_weight = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
    digest = sha2(to_json(struct("fund_house", "stocks", "weights")), 256)
    linkable_funds = materialize(
        portfolios.filter(
            F.round(total_weight, _WEIGHT_DECIMALS) >= min_overlap
        ).withColumn("digest", digest)
    )
    canonical_funds = linkable_funds.groupBy("digest").agg(
        F.min("amfi_code").alias("original"), F.count("*").alias("copies")
    )
    return materialize(
        join_lookup(linkable_funds, canonical_funds, "digest").drop("digest")
    )


def _build_candidate_shards(
    portfolios: DataFrame,
    block_size: int,
    add_thresholds: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> DataFrame:
    """Assign one shard to each small fund house and split large ones by prefix filtering.

    ``add_thresholds`` adds the minimum overlap, ``needed``, to the shared stocks of the large fund houses.
    """
    large_houses = materialize(
        portfolios.groupBy("fund_house").count().filter(col("count") > block_size)
    )
    if large_houses.isEmpty():
        return shard_by_fund_house(portfolios)
    small_house_df, large_house_df = (
        join_lookup(portfolios, large_houses, "fund_house", how)
        for how in ("left_anti", "left_semi")
    )
    large_house_df = materialize(large_house_df)
    shard_size = max(block_size // _SHARDS_PER_BLOCK, 2)
    pruned_shards = shard_by_prefix_filter(
        large_house_df,
        add_thresholds(large_house_df, find_shared_stocks(large_house_df), shard_size),
        shard_size,
    )
    return materialize(shard_by_fund_house(small_house_df).unionByName(pruned_shards))


def _compare_in_shards(
    funds: DataFrame,
    block_size: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    shard_key = ["fund_house", "shard"]
    with_block_count_df = join_lookup(
        funds,
        funds.groupBy(shard_key).agg(ceil(F.count("*") / block_size).alias("blocks")),
        shard_key,
    )
    return compare_in_tiles(
        with_block_count_df, col("blocks"), compare, schema, by=shard_key
    )


class _TilePairs(NamedTuple):
    """A tile's funds, plus the row indices, common stock count and overlap of each pair sharing a stock.

    Pairs already covered by an earlier shard are excluded.
    """

    funds: pa.Table
    left: np.ndarray
    right: np.ndarray
    common: np.ndarray
    overlap: np.ndarray


def _compute_tile_overlaps(tile: pa.Table) -> _TilePairs:
    funds, left_end, right_start = split_tile(tile)
    row_ids, stock_ids, weights = build_shared_key_matrix(
        funds["stocks"], funds["weights"]
    )
    common_counts = np.zeros((left_end, len(funds)), np.int64)
    overlap = np.zeros(common_counts.shape)
    for stock_entries in np.split(
        np.argsort(stock_ids), np.cumsum(np.bincount(stock_ids))[:-1]
    ):
        left_entries = stock_entries[row_ids[stock_entries] < left_end]
        right_entries = stock_entries[row_ids[stock_entries] >= right_start]
        pair_index = np.ix_(row_ids[left_entries], row_ids[right_entries])
        common_counts[pair_index] += 1
        overlap[pair_index] += np.minimum.outer(
            weights[left_entries], weights[right_entries]
        )
    row_ids, shard_ids, _ = build_shared_key_matrix(
        funds["earlier_shards"], funds["earlier_shards"]
    )
    shard_membership = np.zeros((len(funds), shard_ids.max(initial=-1) + 1), np.float32)
    shard_membership[row_ids, shard_ids] = 1
    common_counts[shard_membership[:left_end] @ shard_membership.T > 0] = 0
    left, right = np.nonzero(np.triu(common_counts, 1))
    pair_overlaps = overlap[left, right]
    is_roundable = pair_overlaps < 1e5
    pair_overlaps[is_roundable] = pair_overlaps[is_roundable].round(_WEIGHT_DECIMALS)
    return _TilePairs(funds, left, right, common_counts[left, right], pair_overlaps)


def _list_tile_pairs(tile: pa.Table) -> pa.Table:
    funds, left, right, common_counts, overlap = _compute_tile_overlaps(tile)
    codes = funds["amfi_code"].to_numpy()
    return pa.table(
        {
            "fund_house": pa.repeat(funds["fund_house"][0], len(left)),
            "code_a": np.minimum(codes[left], codes[right]),
            "code_b": np.maximum(codes[left], codes[right]),
            "common_stocks": common_counts,
            "overlap_pct": overlap,
        }
    )


def _find_closest_in_tile(count: int, tile: pa.Table) -> pa.Table:
    """Return each fund's top ``count`` matches by overlap within the tile."""
    funds, left, right, common_counts, overlap = _compute_tile_overlaps(tile)
    codes = funds["amfi_code"].to_numpy()
    fund_codes = codes[np.r_[left, right]]
    other_codes = codes[np.r_[right, left]]
    common_counts = np.tile(common_counts, 2)
    overlap = np.tile(overlap, 2)
    order = np.lexsort((other_codes, -overlap, fund_codes))
    ranks = np.arange(len(order)) - np.searchsorted(
        fund_codes[order], fund_codes[order]
    )
    matches = pa.table(
        {
            "amfi_code": fund_codes,
            "other_code": other_codes,
            "common_stocks": common_counts,
            "overlap_pct": overlap,
        }
    )
    return matches.take(order[ranks < count])


def _find_tile_links(min_overlap: float, tile: pa.Table) -> pa.Table:
    """Return each fund's link count (``links``) and lowest reachable code (``reaches``) within the tile."""
    funds, left, right, _, overlap = _compute_tile_overlaps(tile)
    is_link = overlap >= min_overlap
    source = np.r_[left[is_link], right[is_link]]
    target = np.r_[right[is_link], left[is_link]]
    codes = funds["amfi_code"].to_numpy()
    link_counts = np.bincount(
        source, funds["copies"].to_numpy()[target], len(funds)
    ).astype(np.int64)
    component_labels = codes.copy()
    while (component_labels[source] != component_labels[target]).any():
        np.minimum.at(component_labels, source, component_labels[target])
    return pa.table(
        {"original": codes, "reaches": component_labels, "links": link_counts}
    )
