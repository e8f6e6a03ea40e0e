"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
``window_words`` consecutive words from a benchmark item; a shorter item forms a single window, and an item with
no words has none. A document word is a hit if it falls within an occurrence of any window.

The windows are broadcast as a hash set. Tasks hash every n-gram in their documents and verify each match against
the window's text, so hash collisions do not affect the result. The documents are never shuffled. A benchmark
larger than ``max_broadcast_bytes`` is split into partitions of that size, with one document scan per partition.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from navforge.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    distinct,
    from_list_array,
    parent_indices,
    concat_ranges,
)
from navforge.llm.kernels import apply_text_kernel, temp_column_name, with_struct_fields
from navforge.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    run_hashes,
    build_word_translation,
)
from navforge.runtime import materialize_as_parquet

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The resulting windows are about ``window_words + 5`` times as large.
MAX_BROADCAST_BYTES = 4 << 20

_FILTER_SLOTS_PER_WINDOW = 16
_WORD_TRANSLATION = build_word_translation(NOT_ALPHANUMERIC)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted zero-based word positions) and the ``item_ids`` of matching items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The IDs are deduplicated and sorted as strings. An item
    with a null ID contributes to ``hit_words`` but is omitted from ``item_ids``.
    """
    result_col, is_first = temp_column_name(), True
    for items in _parts(benchmark, max_broadcast_bytes):
        scan = _build_scan_column(items, window_words)
        if is_first:
            docs = docs.withColumn(result_col, scan)
            is_first = False
        else:
            partial_col = temp_column_name()
            docs = materialize_as_parquet(docs).withColumn(partial_col, scan)
            docs = docs.withColumn(
                result_col, _merge_scan_results(col(result_col), col(partial_col))
            ).drop(partial_col)
    return with_struct_fields(docs, col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows with no hits, unchanged. ``options`` are passed to ``find_contamination``."""
    scanned = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return scanned.filter(size("hit_words") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all rows with spans of hit words removed from ``text``. Other texts, including nulls, are unchanged."""
    scanned = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    cleaned_text = when(size("hit_words") == 0, col("text")).otherwise(
        apply_text_kernel(_remove_hit_words, "string", col("hit_words"))
    )
    return scanned.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows of one ``width``, sorted by hash, with the indices of the ``items`` that contain each.

    ``occupied`` is a prefilter on the leading hash bits that rejects most document n-grams in a single lookup.
    """

    width: int
    hashes: np.ndarray
    phrases: pa.BinaryArray
    items: pa.ListArray
    occupied: np.ndarray
    shift: int

    @classmethod
    def of(
        cls, words: Words, width: int, first: np.ndarray, item_indices: np.ndarray
    ) -> "_WindowSet":
        hashes = run_hashes(words.hashes(), width)[first]
        order = np.argsort(hashes, kind="stable")
        phrase_batches = [
            words.phrases(batch, width)
            for batch in np.array_split(first[order], 1 + len(first) // 10_000)
        ]
        phrases = pa.concat_arrays(phrase_batches).dictionary_encode()
        window_indices = phrases.indices.to_numpy()
        window_hashes = np.empty(len(phrases.dictionary), np.uint64)
        window_hashes[window_indices] = hashes[order]
        prefix_bits = (len(window_hashes) * _FILTER_SLOTS_PER_WINDOW).bit_length()
        occupied = np.zeros(1 << prefix_bits, bool)
        occupied[window_hashes >> (64 - prefix_bits)] = True
        items = _collect_distinct_by_group(
            window_indices, item_indices[order], len(window_hashes)
        )
        return cls(
            width, window_hashes, phrases.dictionary, items, occupied, 64 - prefix_bits
        )

    def occurrences(
        self, words: Words, word_hashes: np.ndarray, remaining: np.ndarray
    ) -> tuple:
        """Return the start word index and window index of every verified match."""
        hashes = run_hashes(word_hashes, self.width)
        starts = np.flatnonzero(
            self.occupied.take((hashes >> self.shift).view(np.int64))
            & (remaining >= self.width)
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, window_indices = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        is_match = pc.equal(
            words.phrases(starts, self.width), self.phrases.take(window_indices)
        ).to_numpy(zero_copy_only=False)
        return starts[is_match], window_indices[is_match]


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items so each partition has at most ``max_bytes`` of text plus its longest item."""
    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    )
    items = materialize_as_parquet(items.filter("text <> ''").distinct())
    text_bytes, num_partitions = octet_length("text"), 1
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
        partition_sizes = items.groupBy(partition_id).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("size")
        )
        largest_size = partition_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [
                items.filter(partition_id == index) for index in range(num_partitions)
            ]
        num_partitions = math.ceil(num_partitions * largest_size / max_bytes)


def _build_scan_column(items: DataFrame, window_words: int) -> Column:
    """Build a struct column with the results of matching ``text`` against the windows of ``items``."""
    table = items.toArrow()
    words = Words.split(table["text"].combine_chunks(), _WORD_TRANSLATION)
    item_ids = table["item_id"].drop_null().unique().sort()
    # Items with a null ID get a sentinel index one past the last valid index.
    item_indices = (
        pc.index_in(table["item_id"], item_ids)
        .fill_null(len(item_ids))
        .to_numpy()[words.texts()]
    )
    widths = np.minimum(np.diff(words.bounds), window_words)[words.texts()]
    starts_by_width = {
        width: np.flatnonzero((widths == width) & (words.remaining() >= width))
        for width in distinct(widths)
    }
    window_sets = [
        _WindowSet.of(words, int(width), starts, item_indices[starts])
        for width, starts in starts_by_width.items()
    ]
    broadcast_sets = items.sparkSession.sparkContext.broadcast(
        [vars(window_set) for window_set in window_sets]
    )
    return apply_text_kernel(
        lambda texts: _scan_texts(
            texts, [_WindowSet(**fields) for fields in broadcast_sets.value], item_ids
        ),
        "n_words long, hit_words array<int>, item_ids array<string>",
    )


def _scan_texts(
    texts: pa.Array, window_sets: list[_WindowSet], item_ids: pa.Array
) -> pa.StructArray:
    words = Words.split(texts, _WORD_TRANSLATION)
    hashes = words.hashes()
    remaining = words.remaining()
    text_indices = words.texts()
    is_hit = np.zeros(len(words), bool)
    text_item_pairs = [np.zeros((2, 0), np.int64)]
    for window_set in window_sets:
        starts, window_indices = window_set.occurrences(words, hashes, remaining)
        is_hit[starts[:, None] + np.arange(window_set.width)] = True
        window_indices, text_offsets = from_list_array(
            _collect_distinct_by_group(text_indices[starts], window_indices, len(texts))
        )
        item_indices, window_offsets = from_list_array(
            window_set.items.take(window_indices)
        )
        text_item_pairs.append(
            np.stack([parent_indices(window_offsets[text_offsets]), item_indices])[
                :, item_indices < len(item_ids)
            ]
        )
    hit_indices = np.flatnonzero(is_hit)
    matched_items = _collect_distinct_by_group(*np.hstack(text_item_pairs), len(texts))
    return to_struct_array(
        n_words=np.diff(words.bounds),
        hit_words=to_list_array(
            (hit_indices - words.bounds[text_indices[hit_indices]]).astype(np.int32),
            np.searchsorted(hit_indices, words.bounds),
        ),
        item_ids=to_list_array(
            item_ids.take(matched_items.values), matched_items.offsets
        ),
    )


def _collect_distinct_by_group(
    group_ids: np.ndarray, value: np.ndarray, count: int
) -> pa.ListArray:
    """Return the sorted distinct values for each of ``count`` groups."""
    pairs = distinct(group_ids.astype(np.int64) << 32 | value)
    return to_list_array(
        pairs.astype(np.int32), np.searchsorted(pairs, np.arange(count + 1) << 32)
    )


def _merge_scan_results(left: Column, right: Column) -> Column:
    merged_arrays = [
        array_sort(array_union(left[name], right[name])).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return struct(left["n_words"].alias("n_words"), *merged_arrays)


def _remove_hit_words(texts: pa.Array, hit_words: pa.ListArray) -> pa.Array:
    """Remove the hit words from each text, along with the separators between consecutive hits."""
    words, (positions, offsets) = Words.split(
        texts, _WORD_TRANSLATION
    ), from_list_array(hit_words)
    hit_indices = positions + words.bounds[parent_indices(offsets)]
    starts = words.raw_starts[hit_indices]
    sizes = words.lengths()[hit_indices]
    consecutive_hits = np.flatnonzero(
        (np.diff(hit_indices) == 1) & (np.diff(positions) == 1)
    )
    sizes[consecutive_hits] = np.diff(starts)[consecutive_hits]
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[concat_ranges(starts, sizes)] = False
    keep_mask[words.raw_bounds[1:] - 1] = False
    return to_binary_array(
        words.raw[keep_mask], sizes_to_offsets(keep_mask)[words.raw_bounds]
    ).cast(pa.string())
