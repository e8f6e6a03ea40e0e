"""SparkSession setup with defaults tuned for these jobs. The library also works with a caller-provided session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from navforge.runtime import is_local

DEFAULT_SPARK_CONF = {
    "spark.app.name": "navforge",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default cache size of 100, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session. Precedence is ``overrides``, then the cluster configuration, then ``DEFAULT_SPARK_CONF``."""
    override_pairs = list((overrides or {}).items())
    # SparkConf only picks up settings from spark-submit and spark-defaults.conf once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(override_pairs))
    conf = SparkConf().setAll(override_pairs)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # In local mode, the default of 200 shuffle partitions is mostly overhead.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
