"""Exact deduplication that avoids data skew when one text makes up much of the corpus.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each group
keeps the row with the most code points, breaking ties by the smallest ``doc_id`` (nulls last). If rows tie on
both, as repeated rows do, exactly one is kept.

A Misra-Gries summary finds candidate heavy-hitter digests, which are verified with an exact count. The winner of
each is broadcast, so its duplicates are resolved map-side. Only the remaining rows are shuffled by digest, and none
of their groups holds more than ``1 / counters`` of all rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    replace,
    row_number,
    sha2,
    unhex,
)

from navforge.llm.kernels import temp_column_name
from navforge.llm.words import WHITE_SPACE
from navforge.runtime import materialize_as_parquet

MAX_COUNTERS = 10_000

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def find_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and SHA-256 ``digest``."""
    keys = _materialize_dedup_keys(docs)
    joined = keys.join(_find_heavy_hitters(keys, counters), "digest", "left")
    is_known_duplicate = coalesce(col("standing") > col("winner"), lit(False))
    digest_window = Window.partitionBy("digest").orderBy("standing")
    unbounded_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Pre-aggregate identical rows for the shuffle, since a heavy hitter's winning row may be repeated many times.
    candidates = (
        joined.filter(~is_known_duplicate)
        .groupBy("digest", "standing", "group_size")
        .count()
    )
    ranked = candidates.withColumns(
        {
            "winner": first("standing").over(unbounded_window),
            "group_size": coalesce("group_size", F.sum("count").over(unbounded_window)),
        }
    )
    shuffled = _replicate_rows(ranked).withColumn(
        "kept", expr("standing = winner AND copy = 1")
    )
    known_duplicates = joined.filter(is_known_duplicate).withColumn("kept", lit(False))
    output_exprs = [
        "standing.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "kept",
        "digest",
    ]
    return shuffled.selectExpr(*output_exprs).union(
        known_duplicates.selectExpr(*output_exprs)
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the deduplicated rows with all their columns."""
    digest_col = temp_column_name()
    winner_col = temp_column_name()
    rank_col = temp_column_name()
    winners = _find_heavy_hitters(_materialize_dedup_keys(docs), counters).select(
        col("digest").alias(digest_col), col("winner").alias(winner_col)
    )
    candidates = docs.withColumn(digest_col, _text_digest()).join(
        winners, digest_col, "left"
    )
    candidates = candidates.filter(
        col(winner_col).isNull() | (col(winner_col) == _dedup_priority())
    ).drop(winner_col)
    ranked = candidates.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(digest_col).orderBy(_dedup_priority())),
    )
    return ranked.filter(col(rank_col) == 1).drop(digest_col, rank_col)


def misra_gries(batches: Iterable[pa.Array], counters: int) -> pa.Table:
    """Return at most ``counters`` digests, including all that exceed ``1 / (counters + 1)`` of the input.

    Each batch is merged in one step, then all counts are reduced by the ``counters + 1``-th largest (Agarwal et al.,
    2012). A ``count`` is therefore never overestimated, and is underestimated by at most that fraction of the input.
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for digests in batches:
        batch_counts = pa.table(
            pc.value_counts(digests).flatten(), schema=_SUMMARY_SCHEMA
        )
        digests, counts = (
            pa.concat_tables([summary, batch_counts])
            .group_by("digest", False)
            .aggregate([("count", "sum")])
        )
        counts = counts.to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([digests, counts], schema=_SUMMARY_SCHEMA).filter(counts > 0)
    return summary


def _text_digest() -> Column:
    text = coalesce(col("text"), lit(""))
    for space in WHITE_SPACE:
        text = replace(text, lit(space))
    return unhex(sha2(text, 256))


def _dedup_priority() -> Column:
    """Return the sort key that ranks duplicates; the row with the smallest key is kept."""
    return expr(
        "named_struct('shortness', -coalesce(length(text), 0), 'unnamed', isnull(doc_id), 'doc_id', doc_id)"
    )


def _materialize_dedup_keys(docs: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        docs.select(_text_digest().alias("digest"), _dedup_priority().alias("standing"))
    )


def _find_heavy_hitters(keys: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``winner`` and ``group_size`` for up to ``counters`` heavy hitters, with a broadcast hint."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    summaries = keys.select("digest").mapInArrow(
        summarize_partition, "digest binary, count long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = materialize_as_parquet(
        merged.orderBy(desc("count"), "digest").limit(counters)
    )
    groups = keys.join(broadcast(candidates), "digest", "left_semi").groupBy("digest")
    group_stats = groups.agg(
        F.min("standing").alias("winner"), count("*").alias("group_size")
    )
    return broadcast(
        materialize_as_parquet(
            group_stats.filter(
                col("group_size") > max(1, keys.count() // (counters + 1))
            )
        )
    )


def _replicate_rows(df: DataFrame, stride: int = 10_000) -> DataFrame:
    """Repeat each row ``count`` times, numbered by ``copy``. Exploding in two steps keeps the arrays small."""
    range_starts = df.withColumn("copy", explode(expr(f"sequence(1, count, {stride})")))
    return range_starts.withColumn(
        "copy", explode(expr(f"sequence(copy, least(copy + {stride - 1}, count))"))
    )
