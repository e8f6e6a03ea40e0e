"""Document tokenization using a Hugging Face ``tokenizers`` file."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from navforge.llm.arrays import to_binary_array, to_list_array, from_list_array
from navforge.llm.chunks import Chunks
from navforge.llm.kernels import iter_blocks, sanitized_text

BLOCK_BYTES = 4 << 20

# Capacity of each worker's LRU cache of token ids by chunk. Each entry takes about 40 bytes.
REMEMBERED_CHUNKS = 800_000
_MAX_CACHED_CHUNK_LENGTH = 48
_CACHE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.list_(pa.uint32())})

# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"
_SPACE_PREFIXED_WORD_PATTERN = r"^ [\pL\pM\pN\pP\pS]+$"
_WORDS_PER_CALL = 200


def tokenize(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int | None = None
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids``, a binary column of little-endian uint32 token ids.

    If given, ``end_id`` is appended to each document, so a null or empty text yields only that id. No other special
    tokens are added, and special token strings in the input are encoded as plain text. Other columns are ignored.
    """
    # Each worker deserialises a broadcast once, so an encoder cached in its value is reused across tasks.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["definition"])
        for block in iter_blocks(batches, size=BLOCK_BYTES):
            ids, offsets = from_list_array(
                broadcast.value["encoder"].encode(block["text"])
            )
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": to_binary_array(ids.view(np.uint8), 4 * offsets),
                }
            )

    return docs.select(col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize_batches, "doc_id long, ids binary"
    )


class _CachingEncoder:
    """Tokenizer wrapper that keeps an LRU cache of encoded chunks if the tokenizer uses GPT-2 pre-tokenization."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _uses_gpt2_pretokenizer(json.loads(definition))
        self._remembered = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)
        vocabulary = self._tokenizer.get_vocab()
        self._spaced_ids = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE_SYMBOL)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_chunk:
            return self._encode_each(texts)
        chunks = Chunks.split(texts)
        return chunks.assemble(self._look_up(chunks.distinct))

    def _look_up(self, chunks: pa.StringArray) -> pa.ListArray:
        chunk_indices = pc.index_in(self._remembered["chunk"], chunks)
        hits = chunk_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        is_word = pc.match_substring_regex(
            chunks.take(misses), _SPACE_PREFIXED_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        id_arrays = [
            self._remembered["ids"].filter(chunk_indices.is_valid()),
            self._encode_words(chunks.take(word_misses)),
            self._encode_each(chunks.take(other_misses)),
        ]
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([hits, word_misses, other_misses]))
        )
        is_cacheable = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_CHUNK_LENGTH)
        recent = pa.record_batch([chunks, ids], schema=_CACHE_SCHEMA).filter(
            is_cacheable
        )
        self._remembered = pa.concat_batches(
            [recent, self._remembered.filter(chunk_indices.is_null())]
        )[:REMEMBERED_CHUNKS]
        return ids

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in concatenated batches to amortise the tokenizer's per-call overhead.

        Each word's only space is its first character, so the ids can be split back at space-prefixed tokens.
        """
        word_batches = to_list_array(
            words, [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        )
        ids, _ = from_list_array(self._encode_each(pc.binary_join(word_batches, "")))
        return to_list_array(
            ids, np.append(np.flatnonzero(np.isin(ids, self._spaced_ids)), len(ids))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Only the batch API can skip computing offsets. Passing one text per batch keeps each task on a single core.
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids for text in texts.tolist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _uses_gpt2_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE whose only preprocessing is splitting on ``SPLIT_PATTERN``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["model"].get("type", "BPE") == "BPE"
        and _SPACE_SYMBOL in definition["model"]["vocab"]
    )
