"""Deterministic selection of bounded subsets from arbitrarily large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from navforge.llm.kernels import sanitized_text
from navforge.operators.joins import join_lookup
from navforge.runtime import materialize


def select_most_frequent(
    counts: DataFrame, budget: int, cost: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the rows with the highest ``count`` in each group whose cumulative ``cost`` fits within ``budget``.

    Rows with tied counts are kept or dropped together, so only the distinct counts need sorting. There are
    fewer of those than the square root of twice their sum.
    """
    keys = ["_all", *group_cols]
    counts = counts.withColumn("_all", col("count").isNotNull())
    costs = counts.groupBy(*keys, "count").agg(F.sum(cost).alias("cost"))
    cumulative = costs.withColumn(
        "spent", F.sum("cost").over(Window.partitionBy(*keys).orderBy(desc("count")))
    )
    thresholds = (
        cumulative.filter(col("spent") <= budget)
        .groupBy(*keys)
        .agg(F.min("count").alias("_floor"))
    )
    return (
        counts.join(broadcast(materialize(thresholds)), keys)
        .filter("count >= _floor")
        .drop("_all", "_floor")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are ids that are
    null, match no document or have conflicting labels. Documents sharing an id are deduplicated by maximum ``text``.
    The ids are sampled first and broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.filter(col("label").cast("double").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    )
    matched = join_lookup(
        label_ranges.filter("label = other"),
        docs.select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    sampled_ids = materialize(
        matched.select("doc_id", "label")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", sanitized_text()).join(
        broadcast(sampled_ids), "doc_id"
    )
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
