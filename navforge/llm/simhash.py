"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is 1 if it is set in the XXH64 hashes
of more than half of the text's shingles, counting repeats. A text shorter than a shingle is treated as one shingle.
Null texts and texts with no words have fingerprint 0, which is matched like any other fingerprint.

Fingerprints are deduplicated before the search, then partitioned into shards of bounded size so that every
near-duplicate pair shares at least one shard. Each shard is searched with its own ``GrayIndex`` and emits at most
one edge per fingerprint. Spark then computes connected components over these edges.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from navforge.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from navforge.llm.gray_index import GrayIndex
from navforge.llm.kernels import apply_text_kernel, temp_column_name
from navforge.llm.words import WHITE_SPACE, Words, build_word_translation
from navforge.operators.components import connected_components
from navforge.operators.joins import join_lookup, union_all
from navforge.runtime import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Average number of fingerprints per shard, and the largest cell assigned to a shard without being split.
SHARD_SIZE = 8192

_WORD_TRANSLATION = build_word_translation(WHITE_SPACE)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a long column."""
    return apply_text_kernel(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning ``doc_id``, ``fingerprint``, ``root`` and ``component_id``.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    ``root`` is the group's minimum fingerprint. ``component_id`` is its minimum ``doc_id``, and is null only if
    every id in the group is null.
    """
    hashed_docs = materialize_as_parquet(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    deduped = materialize_as_parquet(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = group_fingerprints(deduped.select("fingerprint"), max_distance, shard_size)
    with_roots = join_lookup(deduped, roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_components = join_lookup(
        hashed_docs, join_lookup(with_roots, component_ids, "root"), "fingerprint"
    )
    return with_components.select("doc_id", "fingerprint", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum ``doc_id`` from each near-duplicate group, preserving all columns."""
    groups = materialize_as_parquet(
        find_near_duplicates(docs, shingle_words, max_distance)
    )
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), F.min("component_id").alias("component_id")
    )
    deduped = join_lookup(
        docs,
        id_stats.filter("rows = 1 AND doc_id = component_id").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    deduped = deduped.select(docs["*"])
    ambiguous_ids = id_stats.filter("rows > 1 OR doc_id IS NULL").select(
        struct("doc_id").alias("name")
    )
    if ambiguous_ids.isEmpty():
        return deduped
    # A null or duplicate doc_id does not identify a single row, so add the fingerprint to the join key.
    canonical = groups.filter("doc_id <=> component_id").withColumn(
        "name", struct("doc_id")
    )
    canonical = join_lookup(canonical, ambiguous_ids, "name", "left_semi").groupBy(
        "root", "doc_id"
    )
    canonical = canonical.agg(F.min("fingerprint").alias("fingerprint"))
    key = temp_column_name()
    keyed_docs = docs.withColumn(
        key, struct("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    matched = join_lookup(
        keyed_docs,
        canonical.select(struct("doc_id", "fingerprint").alias(key)),
        key,
        "left_semi",
    )
    return deduped.union(matched.dropDuplicates([key]).drop(key))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Map distinct ``fingerprint`` values to their group's minimum, ``root``, omitting the roots themselves."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")

    def find_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
        members = index.fingerprints.view(np.int64)
        roots = index.components(max_distance).view(np.int64)
        return pa.table({"fingerprint": members, "root": roots}).filter(
            members != roots
        )

    shards = _assign_shards(fingerprints, max_distance, shard_size).groupBy(
        "mask", "shard"
    )
    edges = materialize_as_parquet(
        shards.applyInArrow(find_edges, "fingerprint long, root long")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Replicate each ``fingerprint`` to every (``mask``, ``shard``) partition that must search it.

    When the bits are split into ``max_distance + 1`` bands, a near-duplicate pair matches on at least one band.
    Fingerprints that match under a mask form a cell, and cells are hash-partitioned into shards. An oversized cell
    is split recursively on its remaining bits until it fits in ``shard_size`` or too few bits remain to split it.
    """
    rows, mask_counts, assignments = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        {0: fingerprints.count()},
        [],
    )
    while mask_counts:
        child_masks = {
            mask: _refine_mask(mask, max_distance + 1) for mask in mask_counts
        }
        n_shards = max(1, math.ceil(max(mask_counts.values()) / shard_size))
        mask_map = create_map(
            *(lit(value) for item in child_masks.items() for value in item)
        )
        rows = rows.select(
            "fingerprint",
            explode(mask_map.cast("map<long, array<long>>")[col("mask")]).alias("mask"),
        )
        rows = rows.withColumn("cell", col("fingerprint").bitwiseAND(col("mask")))
        is_splittable = bit_count(bitwise_not("mask")) > max_distance
        oversized = materialize_as_parquet(
            rows.groupBy("mask", "cell")
            .count()
            .filter(is_splittable & (col("count") > shard_size))
        )
        mask_counts = dict(oversized.groupBy("mask").sum("count").collect())
        leaf_rows = (
            join_lookup(rows, oversized, ["mask", "cell"], "left_anti")
            if mask_counts
            else rows
        )
        assignments.append(
            leaf_rows.select(
                "fingerprint",
                "mask",
                pmod(xxhash64("cell"), lit(n_shards)).alias("shard"),
            )
        )
        if mask_counts:
            rows = materialize_as_parquet(
                join_lookup(rows, oversized, ["mask", "cell"], "left_semi").distinct()
            )
    return union_all(assignments)


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``n_bands`` bands and return ``mask | band`` for each, as signed int64."""
    unset_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    return [
        mask | int(np.bitwise_or.reduce(band))
        for band in np.array_split(unset_bits, n_bands)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(texts, _WORD_TRANSLATION)
    widths = np.minimum(np.diff(words.bounds), shingle_words)
    n_shingles = np.where(widths > 0, np.diff(words.bounds) - widths + 1, 0)
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    text_idx = parent_indices(sizes_to_offsets(n_shingles))
    spans = map(
        slice,
        memoryview(words.starts[first_word]),
        memoryview(words.starts[first_word + widths[text_idx]] - 1),
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word)
    )
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
        ).view("<i8")
    )
