"""Job runtime helpers: checkpointing, scratch storage, repartitioning and concurrent actions."""

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import fmean
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_STEPS = 12

PARQUET_CODEC = "zstd"

# Roughly half a million prices or transactions in Parquet, which a task can sort in a few hundred MB of memory.
INPUT_BYTES_PER_TASK = 5 << 20
_MAX_TASKS = 20_000
_MAX_SAMPLED_FILES = 100

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
MAX_ROWS_PER_PARTITION = 2**33

Key = TypeVar("Key")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="navforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``materialize`` for large data that benefits from column pruning."""
    return _write_and_read_parquet(
        df, new_scratch_path(df.sparkSession, "table"), compression
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted on exit."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _write_and_read_parquet(
            df, f"{temp_dir}/{uuid.uuid4().hex}", PARQUET_CODEC
        )


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, which Spark needs before it cleans up unused shuffle files."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def repartition_small_scan(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work. Larger scans are unchanged.

    Pass a unique column as ``by``, if there is one, to avoid the sort that round-robin repartitioning requires.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *by)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def task_count(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed to process the input files at about ``INPUT_BYTES_PER_TASK`` each."""
    spark = dfs[0].sparkSession
    files = sorted({file for df in dfs for file in df.inputFiles()})

    def get_size(file: str) -> int:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            getattr(spark._jvm, "java.net.URI")(file)
        )
        return (
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            .getFileStatus(hadoop_path)
            .getLen()
        )

    total_bytes = (
        len(files)
        * fmean(map(get_size, files[:: len(files) // _MAX_SAMPLED_FILES + 1]))
        if files
        else 0
    )
    return min(
        math.ceil(total_bytes / INPUT_BYTES_PER_TASK),
        max(_MAX_TASKS, get_shuffle_partitions(spark)),
    )


def spread(df: DataFrame, by: Sequence[str], num_tasks: int | None = None) -> DataFrame:
    """Repartition on the ``by`` columns before a window or aggregation, so task size does not grow with the input.

    By default, Spark sizes partitions by compressed bytes and never exceeds the shuffle partition count.
    That is sufficient while ``num_tasks`` (default: ``task_count``) is at most the core count, so this is then a no-op.
    """
    num_tasks = task_count(df) if num_tasks is None else num_tasks
    return (
        df.repartition(num_tasks, *by)
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def run_in_parallel(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return the results by key.

    If a step fails, its exception is raised after the other steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _write_and_read_parquet(
    df: DataFrame, path: str, compression: str | None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
