"""Tiled all-pairs fund comparison that avoids materialising a row per pair.

Funds are hashed into blocks of bounded size. A tile is a pair of blocks, or a block paired with itself. One task
compares a tile's blocks as matrices and emits only the requested rows. Each pair of funds belongs to exactly one
tile, so a group of any size can be processed by as many tasks as it has tiles.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from navforge.runtime import get_shuffle_partitions


def compare_in_tiles(
    funds: DataFrame,
    num_blocks: Column,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to the rows of each tile.

    Args:
        funds: One row per ``amfi_code``.
        num_blocks: The number of blocks in the row's group.
        compare: Takes a tile, which can be split with ``split_tile``, and returns rows matching ``schema``.
        by: Grouping columns. Funds are compared only within the same group.
    """

    # Spark infers the calling convention from the function signature, which a partial does not expose.
    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile)

    block_id = pmod(xxhash64("amfi_code"), num_blocks)
    tile_keys = [*by, "left_block", "right_block"]
    tiled_df = (
        funds.withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    repartitioned_df = tiled_df.repartition(
        get_shuffle_partitions(funds.sparkSession), *tile_keys
    )
    return repartitioned_df.groupBy(*tile_keys).applyInArrow(compare_tile, schema)


def split_tile(tile: pa.Table) -> tuple[pa.Table, int, int]:
    """Return a tile's funds sorted by block and code, the left block's end index and the right block's start index.

    The tile's pairs consist of a left row ``i`` and a right row ``j > i``.
    """
    funds = tile.sort_by(
        [("block", "ascending"), ("amfi_code", "ascending")]
    ).combine_chunks()
    if funds["left_block"][0] == funds["right_block"][0]:
        return funds, len(funds), 0
    split_idx = pc.sum(pc.equal(funds["block"], funds["left_block"])).as_py()
    return funds, split_idx, split_idx


def build_shared_key_matrix(
    keys: pa.ChunkedArray, values: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert per-fund key and value lists to a sparse fund-by-key matrix in COO format (rows, columns, values).

    Keys that belong to only one fund cannot contribute to any pair, so they are dropped.
    """
    row_idx = pc.list_parent_indices(keys).to_numpy()
    key_codes = (
        pc.list_flatten(keys).combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(key_codes) > 1
    mask = is_shared[key_codes]
    return (
        row_idx[mask],
        (np.cumsum(is_shared) - 1)[key_codes[mask]],
        pc.list_flatten(values).to_numpy()[mask],
    )
