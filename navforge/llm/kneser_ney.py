"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998), trained on Spark.

Text is normalised to lowercase letters and marks. Each run of other characters collapses to one space, and every
text ends with a space. Symbols are 16 bits, so an n-gram packs into a long with its last symbol in the lowest bits:
masking gives its suffixes and shifting gives its context. A model stores one sorted array of n-gram hashes per
order and uses binary search for lookups.

N-grams are never pruned. Models too large to ship to every task stay in a DataFrame, and each block of texts is
joined to only the entries it needs. Both paths give the same results.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from navforge.llm.arrays import to_code_points, distinct, splitmix64
from navforge.llm.kernels import (
    iter_blocks,
    apply_text_kernel,
    temp_column_name,
    sanitized_text,
)
from navforge.llm.words import SPACE
from navforge.operators.joins import join_lookup, union_all
from navforge.runtime import materialize_as_parquet, create_small_df

ORDER = 4
SYMBOL_BITS = 16
BLOCK_BYTES = 1 << 20

# Join key for model entries. Per ``language``, ``value`` is an n-gram's discounted probability or a backoff weight.
_ENTRY_KEY = ["order", "is_context", "gram"]

# Letters outside the Basic Multilingual Plane are mapped into the surrogate range, which holds no real characters.
_SURROGATES = range(0xD800, 0xE000)


@cache
def symbol_table() -> np.ndarray:
    """Return the lookup table from code point to symbol."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint16)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            code = ord(character.lower()[0])
            table[ord(character)] = (
                code
                if code >> SYMBOL_BITS == 0
                else _SURROGATES[code % len(_SURROGATES)]
            )
    return table


def extract_ngrams(
    texts: pa.Array, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the per-text offsets. Every text yields at least one n-gram.

    Each text is left-padded with a space, preceded by the symbol 0.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    encoded = symbols.take(code_points)
    drop_indices = np.flatnonzero((encoded == SPACE) & (np.roll(encoded, 1) == SPACE))
    is_blank = np.diff(np.searchsorted(drop_indices, offsets)) == np.diff(offsets)
    drop_indices = np.delete(
        drop_indices, np.searchsorted(drop_indices, offsets[:-1][is_blank])
    )
    encoded = np.delete(encoded, drop_indices)
    offsets = offsets - np.searchsorted(drop_indices, offsets)
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint16), encoded]).astype(">u2")
    ngrams = np.ndarray(len(encoded), ">u8", padded, strides=(2,)).astype(np.uint64)
    for position in range(1, ORDER):
        pad_indices = offsets[:-1][np.diff(offsets) >= position] + position - 1
        bits = position * SYMBOL_BITS
        ngrams[pad_indices] = ngrams[pad_indices] & ((1 << bits) - 1) | SPACE << bits
    return ngrams, offsets


def count_ngrams(texts: DataFrame, group_col: str) -> DataFrame:
    """Return the ``count`` per ``group_col`` and ``gram``. ``group_col`` and ``text`` must be non-null strings."""
    symbols = texts.sparkSession.sparkContext.broadcast(symbol_table())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch[group_col].unique():
                blocks = iter_blocks([batch.filter(pc.equal(batch[group_col], key))])
                block_counts = [
                    pc.value_counts(
                        extract_ngrams(block["text"], symbols.value)[0].view(np.int64)
                    )
                    for block in blocks
                ]
                grouped = pa.Table.from_struct_array(
                    pa.concat_arrays(block_counts)
                ).group_by("values", use_threads=False)
                ngrams, counts = grouped.aggregate([("counts", "sum")]).columns
                yield from pa.table(
                    {
                        group_col: pa.repeat(key, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                ).to_batches()

    partial_counts = texts.select(group_col, "text").mapInArrow(
        count_partition, f"{group_col} string, gram long, count long"
    )
    return partial_counts.groupBy(group_col, "gram").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class SortedHashes:
    """A lookup table from n-grams to floats. The hash function is injective, so there are no collisions."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "SortedHashes":
        sort_indices = np.argsort(splitmix64(ngrams))
        return cls(
            splitmix64(ngrams)[sort_indices], values[sort_indices].astype(np.float32)
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up the value for each n-gram hash, returning ``default`` for missing keys."""
        if not len(self.hashes):
            return np.full(len(hashes), default, self.values.dtype)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """Discounted n-gram probabilities and context backoff weights for each language index and order.

    The entries are either all in memory (``tables``) or all in a DataFrame (``stored``).
    """

    languages: list[str]
    tables: dict[tuple[int, int], tuple[SortedHashes, SortedHashes]]
    stored: DataFrame | None = None

    @classmethod
    def fit(cls, counts: DataFrame, max_entries: int) -> "CharacterModels":
        """Fit one model per ``lang`` from the full output of ``count_ngrams``.

        Models with up to ``max_entries`` n-grams in total are collected to the driver; larger ones stay in ``stored``.
        """
        counts_by_order = [counts.withColumn("order", lit(ORDER))]
        for order in range(ORDER - 1, 0, -1):
            suffix = (
                col("gram").bitwiseAND((1 << order * SYMBOL_BITS) - 1).alias("gram")
            )
            counts_by_order.append(
                counts_by_order[-1]
                .groupBy("lang", suffix)
                .count()
                .withColumn("order", lit(order))
            )
        ngrams = materialize_as_parquet(
            union_all(counts_by_order).withColumn(
                "context", shiftrightunsigned("gram", SYMBOL_BITS)
            )
        )
        discount = expr(
            "(count_if(count = 1) + 1) / (count_if(count = 1) + 2 * count_if(count = 2) + 2)"
        )
        summary = (
            ngrams.groupBy("lang", "order")
            .agg(discount.alias("discount"), count("*").alias("size"))
            .collect()
        )
        languages = sorted({row.lang for row in summary})
        discount_rows = [
            (row.lang, row.order, languages.index(row.lang), row.discount)
            for row in summary
        ]
        discounts = create_small_df(
            counts.sparkSession,
            discount_rows,
            "lang string, order int, language int, discount double",
        )
        entries = _build_model_entries(
            ngrams.join(broadcast(discounts), ["lang", "order"])
        )
        if sum(row.size for row in summary) > max_entries:
            return cls(languages, {}, materialize_as_parquet(entries))
        return cls.of(languages, entries.toArrow())

    @classmethod
    def of(cls, languages: list[str], entries: pa.Table) -> "CharacterModels":
        """Build in-memory models from ``entries``."""
        groups = entries.to_pandas().groupby(["language", "order"])
        return cls(
            languages, {key: _build_lookup_tables(group) for key, group in groups}
        )

    def apply(
        self,
        docs: DataFrame,
        output_col: str,
        kernel: Callable[..., pa.StructArray],
        schema: str,
        *extra_cols: Column,
    ) -> DataFrame:
        """Add the struct ``output_col`` by calling ``kernel`` with the models, a block of texts and ``extra_cols``."""
        if self.stored is None:
            return docs.withColumn(
                output_col,
                apply_text_kernel(
                    partial(kernel, self), schema, *extra_cols, size=BLOCK_BYTES
                ),
            )
        languages = self.languages
        row_col = temp_column_name()
        block_col = temp_column_name()
        inputs = {"text": sanitized_text()} | {
            temp_column_name(): column for column in extra_cols
        }
        names = list(inputs)

        def apply_to_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
            result = kernel(
                CharacterModels.of(languages, entries),
                *(texts[name].combine_chunks() for name in names),
            )
            return pa.table({row_col: texts[row_col], output_col: result})

        # A block's ID is the ID of its first row. Materialize both so they stay stable across passes.
        block_id = apply_text_kernel(
            lambda _, ids: pa.repeat(ids[0], len(ids)),
            "long",
            col(row_col),
            size=BLOCK_BYTES,
        )
        docs = materialize_as_parquet(
            docs.withColumn(row_col, monotonically_increasing_id()).withColumn(
                block_col, block_id
            )
        )
        texts = docs.select(
            row_col,
            col(block_col).alias("block"),
            *(inputs[name].alias(name) for name in names),
        )
        entries = join_lookup(_lookup_keys_by_block(texts), self.stored, _ENTRY_KEY)
        cogrouped = texts.groupBy("block").cogroup(entries.groupBy("block"))
        return docs.join(
            cogrouped.applyInArrow(
                apply_to_block, f"{row_col} long, `{output_col}` struct<{schema}>"
            ),
            row_col,
        ).drop(row_col, block_col)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, with one row per language."""
        if self.stored is not None:
            entries = self.stored.join(
                self.stored.sparkSession.createDataFrame(_build_lookup_keys(ngrams)),
                _ENTRY_KEY,
            )
            return self.of(self.languages, entries.toArrow()).probabilities(ngrams)
        result = np.full((len(self.languages), len(ngrams)), 0.5**SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            suffixes = ngrams & np.uint64((1 << order * SYMBOL_BITS) - 1)
            suffix_hashes, suffix_indices = np.unique(
                splitmix64(suffixes), return_inverse=True
            )
            context_hashes, context_indices = np.unique(
                splitmix64(suffixes >> SYMBOL_BITS), return_inverse=True
            )
            for language, probs in enumerate(result):
                if (language, order) in self.tables:
                    discounted, backoff = self.tables[language, order]
                    probs[:] = (
                        discounted.get(suffix_hashes, 0)[suffix_indices]
                        + backoff.get(context_hashes, 1)[context_indices] * probs
                    )
        return result

    def cross_entropies(
        self, texts: pa.Array, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cross-entropies in bits per symbol, shaped (languages, texts), and each text's symbol count."""
        ngrams, offsets = extract_ngrams(texts, symbols)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits = -np.log2(self.probabilities(encoded.dictionary.to_numpy()))
        totals = np.array(
            [np.add.reduceat(row.take(indices), offsets[:-1]) for row in bits]
        )
        return totals / np.diff(offsets), np.diff(offsets)


def _build_model_entries(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability and each context's backoff weight from ``count`` and ``discount``.

    A context has at most one n-gram per symbol, so window partitions stay small regardless of corpus size.
    """
    context_window = Window.partitionBy("language", "order", "context")
    aggregates = {
        "total": F.sum("count"),
        "followers": count("*"),
        "least": F.min("gram"),
    }
    ngrams = ngrams.withColumns(
        {name: agg.over(context_window) for name, agg in aggregates.items()}
    )
    discounted_expr = (
        "struct(false AS is_context, gram, float((count - discount) / total) AS value)"
    )
    backoff_expr = "struct(true AS is_context, context AS gram, float(discount * followers / total) AS value)"
    entries_expr = f"inline(if(gram = least, array({discounted_expr}, {backoff_expr}), array({discounted_expr})))"
    return ngrams.selectExpr("language", "order", entries_expr)


def _build_lookup_keys(ngrams: np.ndarray) -> pa.Table:
    """Return the keys of all model entries needed to compute the probabilities of ``ngrams``."""
    tables = []
    for order in range(ORDER, 0, -1):
        ngrams = distinct(ngrams & np.uint64((1 << order * SYMBOL_BITS) - 1))
        for is_context, keys in (
            (False, ngrams),
            (True, distinct(ngrams >> SYMBOL_BITS)),
        ):
            columns = [
                np.full(len(keys), order, np.int32),
                np.full(len(keys), is_context),
                keys.view(np.int64),
            ]
            tables.append(pa.table(columns, _ENTRY_KEY))
    return pa.concat_tables(tables).combine_chunks()


def _lookup_keys_by_block(texts: DataFrame) -> DataFrame:
    """Return the lookup keys for each ``block``. A block spanning two batches may emit harmless duplicate keys."""
    symbols = texts.sparkSession.sparkContext.broadcast(symbol_table())

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"].unique():
                keys = _build_lookup_keys(
                    extract_ngrams(
                        batch["text"].filter(pc.equal(batch["block"], block)),
                        symbols.value,
                    )[0]
                )
                yield from keys.append_column(
                    "block", pa.repeat(block, len(keys))
                ).to_batches()

    return texts.select("block", "text").mapInArrow(
        generate_keys, "order int, is_context boolean, gram long, block long"
    )


def _build_lookup_tables(entries: pd.DataFrame) -> tuple[SortedHashes, SortedHashes]:
    parts = entries[~entries["is_context"]], entries[entries["is_context"]]
    return tuple(
        SortedHashes.of(
            part["gram"].to_numpy().view(np.uint64), part["value"].to_numpy()
        )
        for part in parts
    )
