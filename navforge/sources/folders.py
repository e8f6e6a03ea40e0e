"""Helpers for inspecting and overwriting directories on any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

# Matches Spark output: part files, partition directories, markers and checksums.
_OUTPUT_FILE_GLOB = "{part-*,*=*,_*,.*}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, for readers that do not know Spark's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to ``folder`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def overwrite(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] | None = None,
    partitions_only: bool = False,
    **options: object,
) -> None:
    """Overwrite a directory and mark it complete, or use dynamic partition overwrite if ``partitions_only`` is set.

    The overwrite mode and success marker are set explicitly so that session defaults cannot change them. If any entry
    is not named like Spark output, a full overwrite raises ``FileExistsError`` and leaves the directory untouched.
    """
    if not partitions_only and _has_non_output_files(df.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another folder"
        )
    writer = df.write.options(
        partitionOverwriteMode="dynamic" if partitions_only else "static", **options
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(path, file_format, "overwrite", partition_by)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the path, size and modification time of every file at or below ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        if status.isDirectory():
            yield from list_files(spark, status.getPath().toString())
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _has_non_output_files(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    output_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        _OUTPUT_FILE_GLOB
    )
    return len(fs.listStatus(hadoop_path, output_filter)) < len(
        fs.listStatus(hadoop_path)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
