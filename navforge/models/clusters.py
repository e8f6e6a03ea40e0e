"""Cluster funds into peer groups by their return and risk metrics."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zip_with,
)

from navforge.functions.parsing import finite
from navforge.functions.text import map_labels
from navforge.operators.ordering import ROWS_PER_TASK
from navforge.runtime import materialize

RISK_FEATURES = ("annualized_return", "annualized_volatility", "beta", "max_drawdown")

_SEED = 20240101


def risk_clusters(
    metrics: DataFrame, n_clusters: int = 5, features: Sequence[str] = RISK_FEATURES
) -> DataFrame:
    """Cluster funds with k-means on the standardised ``features``, dropping funds with missing values.

    Adds a zero-based ``cluster`` id and the ``distance`` to that cluster's centroid. The result has ``n_clusters``
    clusters, provided there are at least that many distinct points.
    """
    funds = materialize(metrics.select("amfi_code", *features).dropna())
    n_funds, means, stddevs = funds.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not n_funds:
        return funds.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    scaled = [
        coalesce(finite(try_divide(col(name) - mean, lit(stddev))), lit(0.0))
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    # k-means initialisation depends on partitioning and row order, so make both deterministic.
    points = funds.withColumn("point", array(*scaled)).repartition(
        n_funds // ROWS_PER_TASK + 1, "amfi_code"
    )
    points = materialize(
        points.sortWithinPartitions("amfi_code").withColumn(
            "features", array_to_vector("point")
        )
    )
    model = KMeans(
        k=n_clusters,
        seed=_SEED,
        initSteps=5,
        maxIter=200,
        tol=1e-6,
        predictionCol="cluster",
    ).fit(points)

    clustered, non_empty_ids = _with_centroid_distance(
        model.transform(points), len(features)
    )
    while len(non_empty_ids) < n_clusters:
        # k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        outlier = clustered.orderBy(desc("distance"), "amfi_code").first()
        if outlier.distance < 1e-12:
            break
        new_cluster = when(
            col("point") == lit(outlier.point),
            min(set(range(n_clusters)) - non_empty_ids),
        )
        clustered, non_empty_ids = _with_centroid_distance(
            clustered.withColumn("cluster", coalesce(new_cluster, "cluster")),
            len(features),
        )
    return clustered.select(*funds.columns, "cluster", "distance")


def _with_centroid_distance(
    clustered: DataFrame, dimensions: int
) -> tuple[DataFrame, set[int]]:
    """Add each point's distance to its cluster centroid, and also return the ids of the non-empty clusters."""
    mean = array(*(avg(col("point")[axis]) for axis in range(dimensions)))
    centroids = dict(clustered.groupBy("cluster").agg(mean).collect())
    squared_diffs = zip_with(
        "point", map_labels(col("cluster"), centroids), lambda x, y: F.pow(x - y, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.withColumn("distance", distance), set(centroids)
