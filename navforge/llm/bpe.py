"""Byte-level BPE tokenization from a rank table, with merges implemented as Spark higher-order functions.

Merges run only on distinct words. The most frequent words in the corpus, up to a fixed byte budget, are
encoded once and broadcast as a cache. Each task then packs a block of documents into one row, storing the
block's uncached distinct words as byte arrays and the documents as word indices. Spark encodes those words
within the row and concatenates the tokens, so the documents are never shuffled.
"""

import base64
import heapq
import json
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from navforge.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_binary_array,
    replace_at_indices,
)
from navforge.llm.chunks import SPLIT_PATTERN, Chunks
from navforge.llm.kernels import iter_blocks, sanitized_text
from navforge.llm.selection import select_most_frequent
from navforge.runtime import materialize_as_parquet

BLOCK_BYTES = 4 << 20
MAX_BROADCAST_WORD_BYTES = 8 << 20
_BYTE_EXPANSION_BLOCK_BYTES = 1 << 19

# Each fold step copies the word, so longer words use a heap-based merge that gives the same result.
MAX_FOLD_WORD_BYTES = 256

# Each cell of the fold state packs three bit fields of this width, which limits the maximum token ID.
_FIELD_BITS = 20
_NO_MERGE = _FIELD_MASK = (1 << _FIELD_BITS) - 1
_POSITION_INCREMENT = 1 << _FIELD_BITS
_BUCKET_STRIDE = 1021

_MERGE_INPUT_SCHEMA = "others array<array<int>>, rank_map array<string>"
_PACKED_BLOCK_SCHEMA = f"known array<array<int>>, {_MERGE_INPUT_SCHEMA}, docs array<struct<doc_id: long, words: array<int>>>"

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(
    docs: DataFrame, ranks: Ranks, max_cache_bytes: int = MAX_BROADCAST_WORD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, ignoring other columns. Null or empty text yields no IDs.

    Each match of ``SPLIT_PATTERN`` is a word. A word in the vocabulary is emitted as a single token. Otherwise,
    the adjacent pair that forms the lowest-ranked token is merged (leftmost on ties) until no merge applies.
    ``max_cache_bytes`` limits the size of the frequent words that are broadcast and does not affect the result.
    """
    if max(ranks.values()) >= _NO_MERGE or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"The vocabulary needs a token for every byte, and ranks below {_NO_MERGE}."
        )
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    sc = docs.sparkSession.sparkContext
    merged_ids = _merge_words(col("others"), col("rank_map"), ranks)
    # Attach the rank map to each block. As a literal, it would add megabytes to every plan copy and plan string.
    rank_map = sc.broadcast(_build_rank_map(ranks))
    word_cache = sc.broadcast(
        _build_word_cache(texts, ranks, rank_map, merged_ids, max_cache_bytes)
    )
    # The broadcast is now on disk, but Arrow's memory pool would otherwise retain the table's memory for reuse.
    pa.default_memory_pool().release_unused()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, size=BLOCK_BYTES):
            yield _pack_block(block, word_cache.value, ranks, rank_map.value)

    def assemble_documents(word_tokens: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = flatten(
                transform(doc["words"], lambda word_index: word_tokens[word_index])
            )
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("docs", assemble_document)

    return texts.mapInArrow(pack_blocks, _PACKED_BLOCK_SCHEMA).select(
        inline(_let(concat("known", merged_ids), assemble_documents))
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token IDs to bytes. Null input returns null; an out-of-range ID raises an error."""
    base64_tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    # Only strings can be concatenated in one step. Casting between string and binary preserves the bytes.
    vocabulary = from_json(_json_literal(base64_tokens), "array<binary>")
    decoded = concat_ws(
        "", transform(ids, lambda token_id: vocabulary[token_id].cast("string"))
    )
    return when(ids.isNotNull(), decoded).cast("binary")


def _build_word_cache(
    texts: DataFrame,
    ranks: Ranks,
    rank_map: Broadcast,
    merged_ids: Column,
    max_bytes: int,
) -> pa.Table:
    """Return ``word`` and ``ids`` for all tokens, plus up to ``max_bytes`` of the words found in the most blocks."""
    tokens = pa.array(list(ranks), pa.binary())
    byte_ids = _build_byte_id_lookup(ranks)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_words = [
                _pretokenize(block["text"])[1].values.dictionary
                for block in iter_blocks([batch], size=BLOCK_BYTES)
            ]
            words, counts = pc.value_counts(
                pa.chunked_array(block_words, pa.binary())
            ).flatten()
            yield pa.record_batch({"word": words, "count": counts}).filter(
                pc.invert(pc.is_in(words, tokens))
            )

    def expand_to_byte_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"] for batch in batches], pa.binary()
        ).combine_chunks()
        for block in iter_blocks(
            [pa.record_batch({"word": words})], "word", _BYTE_EXPANSION_BLOCK_BYTES
        ):
            yield _to_single_row_batch(
                word=block["word"],
                others=_words_to_byte_ids(block["word"], byte_ids),
                rank_map=rank_map.value,
            )

    words = texts.mapInArrow(count_words, "word binary, count long").filter(
        length("word") <= MAX_FOLD_WORD_BYTES
    )
    repeated_words = materialize_as_parquet(
        words.groupBy("word").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    frequent_words = select_most_frequent(
        repeated_words, max_bytes, cost=length("word")
    ).select("word")
    merge_input = frequent_words.mapInArrow(
        expand_to_byte_ids, f"word array<binary>, {_MERGE_INPUT_SCHEMA}"
    )
    encoded = merge_input.select(
        inline(arrays_zip("word", merged_ids)).alias("word", "ids")
    ).toArrow()
    vocabulary = pa.table(
        [tokens, [[rank] for rank in ranks.values()]], schema=encoded.schema
    )
    return pa.concat_tables([vocabulary, encoded]).combine_chunks()


def _build_rank_map(ranks: Ranks) -> pa.Array:
    """Build a single JSON string that maps each mergeable token pair to the rank of the merged token.

    Spark map lookups are linear scans, so the pairs are hashed into small buckets. The bucket and the right token
    uniquely determine the left token.
    """
    buckets = [{} for _ in range(_bucket_count(ranks))]
    for token, rank in ranks.items():
        for left, right in (
            (ranks.get(token[:split_at]), ranks.get(token[split_at:]))
            for split_at in range(1, len(token))
        ):
            if left is not None and right is not None:
                buckets[(left ^ right * _BUCKET_STRIDE) & (len(buckets) - 1)][
                    right
                ] = rank
    return pa.array([json.dumps(buckets, separators=(",", ":"))])


def _bucket_count(ranks: Ranks) -> int:
    return 1 << max(ranks.values()).bit_length()


def _merge_words(words: Column, rank_map: Column, ranks: Ranks) -> Column:
    """Apply the merges from ``_build_rank_map`` to each of ``words``, given as arrays of byte token IDs."""
    bucket_mask = _bucket_count(ranks) - 1

    def apply_merges(buckets: Column) -> Column:
        def lookup_rank(left: Column, right: Column) -> Column:
            return buckets[
                left.bitwiseXOR(right * _BUCKET_STRIDE).bitwiseAND(bucket_mask)
            ][right]

        return transform(words, lambda word: _merge_by_fold(word, lookup_rank))

    return _let(
        from_json(rank_map[0], "array<map<string, int>>").cast("array<map<int, int>>"),
        apply_merges,
    )


def _merge_by_fold(
    word: Column, lookup_rank: Callable[[Column, Column], Column]
) -> Column:
    """Apply BPE merges to one word, one pair per fold step.

    The state holds one cell per token: an integer that packs the rank of its merge with the next token, its position
    and its token ID. The minimum cell therefore identifies both the next merge and its position. This avoids calling
    ``array_position``, which ends each search by throwing an exception when used inside a lambda.
    """

    def pack_cell(token: Column, next_token: Column, position: Column) -> Column:
        rank = coalesce(lookup_rank(token, next_token), lit(_NO_MERGE)).cast("long")
        return shiftleft(
            shiftleft(rank, _FIELD_BITS).bitwiseOR(position), _FIELD_BITS
        ).bitwiseOR(token)

    def unpack_token(cell: Column) -> Column:
        return cell.bitwiseAND(_FIELD_MASK).cast("int")

    def apply_next_merge(cells: Column, _: Column) -> Column:
        def merge_at(merge_position: Column) -> Column:
            merged_token = shiftright(cells[merge_position], 2 * _FIELD_BITS).cast(
                "int"
            )

            def update_cell(cell: Column, position: Column) -> Column:
                return (
                    when(position > merge_position, cell - _POSITION_INCREMENT)
                    .when(position < merge_position - 1, cell)
                    .when(
                        position == merge_position,
                        pack_cell(
                            merged_token,
                            unpack_token(get(cells, merge_position + 2)),
                            position,
                        ),
                    )
                    .otherwise(pack_cell(unpack_token(cell), merged_token, position))
                )

            return transform(
                array_remove(cells, cells[merge_position + 1]), update_cell
            )

        min_cell = array_min(cells)
        min_cell_position = (
            shiftright(min_cell, _FIELD_BITS).bitwiseAND(_FIELD_MASK).cast("int")
        )
        return when(min_cell >= _NO_MERGE << 2 * _FIELD_BITS, cells).otherwise(
            _let(min_cell_position, merge_at)
        )

    initial_cells = transform(
        word,
        lambda token, position: pack_cell(token, get(word, position + 1), position),
    )
    return aggregate(
        word,
        initial_cells,
        apply_next_merge,
        lambda cells: transform(cells, unpack_token),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return element_at(transform(array(value), body), 1)


def _json_literal(value: list) -> Column:
    """Serialize a large constant as a JSON literal so that it is sent to the JVM as a single string."""
    return lit(json.dumps(value, separators=(",", ":")))


def _pack_block(
    block: pa.RecordBatch, word_cache: pa.Table, ranks: Ranks, rank_map: pa.Array
) -> pa.RecordBatch:
    """Pack a block into one row whose documents index into the concatenation of ``known`` and ``others``."""
    chunks, chunk_words = _pretokenize(block["text"])
    words = chunk_words.values.dictionary
    cached_indices = pc.index_in(word_cache["word"], words)
    long_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > MAX_FOLD_WORD_BYTES
    )
    long_word_ids = pa.array(
        [_merge_by_heap(word, ranks) for word in words.take(long_indices).tolist()],
        word_cache["ids"].type,
    )
    encoded_indices = np.concatenate(
        [cached_indices.drop_null().to_numpy(), long_indices]
    )
    pending_indices = np.delete(np.arange(len(words)), encoded_indices)
    packed_indices = np.empty(len(words), np.int32)
    packed_indices[np.concatenate([encoded_indices, pending_indices])] = np.arange(
        len(words)
    )
    chunk_word_indices = to_list_array(
        packed_indices[chunk_words.values.indices], chunk_words.offsets
    )
    return _to_single_row_batch(
        known=pa.concat_arrays(
            [*word_cache["ids"].filter(cached_indices.is_valid()).chunks, long_word_ids]
        ),
        others=_words_to_byte_ids(
            words.take(pending_indices), _build_byte_id_lookup(ranks)
        ),
        rank_map=rank_map,
        docs=to_struct_array(
            doc_id=block["doc_id"], words=chunks.assemble(chunk_word_indices)
        ),
    )


def _pretokenize(texts: pa.Array) -> tuple[Chunks, pa.ListArray]:
    """Return the texts' chunks and the dictionary-encoded words of each distinct chunk. Most chunks are one word."""
    chunks = Chunks.split(texts)
    split_words = regex.compile(SPLIT_PATTERN).findall
    indices_to_split = np.flatnonzero(
        pc.invert(pc.match_substring_regex(chunks.distinct, r"^ ?\pL+$"))
    )
    split_chunks = pa.array(
        [
            split_words(chunk)
            for chunk in chunks.distinct.take(indices_to_split).tolist()
        ],
        pa.list_(pa.string()),
    )
    words = replace_at_indices(
        to_list_array(chunks.distinct, np.arange(len(chunks.distinct) + 1)),
        indices_to_split,
        split_chunks,
    )
    return chunks, to_list_array(
        words.values.cast(pa.binary()).dictionary_encode(), words.offsets
    )


def _build_byte_id_lookup(ranks: Ranks) -> np.ndarray:
    return np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)


def _words_to_byte_ids(words: pa.Array, byte_ids: np.ndarray) -> pa.ListArray:
    data, offsets = from_binary_array(words)
    return to_list_array(byte_ids[data], offsets)


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word in O(n log n). ``ends`` and ``prev_starts`` form a linked list of tokens by start offset."""
    size, heap = len(word), []
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and ends[start] < size
            and (pair := word[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, ends[start], ends[ends[start]]))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]
