"""CSV readers and writers using a header row, ISO dates, empty fields for nulls and lossless string round trips."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, pmod

from navforge.datasets import to_ddl
from navforge.functions.money import format_decimal, round_half_even
from navforge.sources import folders

# Output compression codecs. Readers infer the codec from the file extension.
PLAIN, GZIP = "none", "gzip"

# The only splittable compression codec.
BZIP2, BZIP2_SUFFIX = "bzip2", ".bz2"

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With the default nullValue, Spark reads both an empty field and "" as null. With a sentinel that never
# occurs in text (U+FFFF is a Unicode noncharacter), only the empty field is read as null.
_UNUSED_NULL_MARKER = chr(0xFFFF)

# Multiline CSV is not splittable, so each output file must be small enough for one task.
_WRITE_OPTIONS = _DIALECT_OPTIONS | {"maxRecordsPerFile": 2_000_000}

# Per-key partitions are nested under this many shards. A flat layout would cost one file listing task per key.
_NUM_SHARDS = 100


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing columns from its declared schema."""


def require_columns(actual: Iterable[str], expected: Iterable[str], path: str) -> None:
    """Raise ``MissingColumnsError`` if any expected column is missing."""
    missing = sorted(set(expected) - set(actual))
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")


def read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the column names from the header of a CSV dataset."""
    return _create_csv_reader(spark).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    column_types: Mapping[str, str],
    header: Sequence[str] | None = None,
    mode: str = "FAILFAST",
    multi_line: bool = True,
) -> DataFrame:
    """Read the columns in ``column_types`` from CSV files, matching them to the header by name.

    All files must have the same header. A mismatch fails the job rather than being resolved by position.

    Args:
        path: A file, a directory of files, or a list of these.
        column_types: The columns to read and their SQL types.
        header: The header, if already known. Otherwise it is read from the files.
        mode: Spark's parse mode for malformed records: FAILFAST or PERMISSIVE.
        multi_line: Whether quoted fields may contain line breaks.
    """
    header = header or read_header(spark, path)
    require_columns(header, column_types, str(path))
    schema = to_ddl(
        {name.replace("`", "``"): column_types.get(name, "string") for name in header}
    )
    df = (
        _create_csv_reader(spark)
        .options(enforceSchema=False, mode=mode, multiLine=multi_line)
        .schema(schema)
        .csv(path)
    )
    return df if list(header) == list(column_types) else df.select(*column_types)


def read_written_csv(written_df: DataFrame, path: str) -> DataFrame:
    """Read back the CSV dataset at ``path`` using the schema of the DataFrame that was written to it."""
    return read_csv(
        written_df.sparkSession, path, dict(written_df.dtypes), written_df.columns
    )


def read_first_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read only the first field of each CSV record, which is enough to count records regardless of schema."""
    return _create_csv_reader(spark).schema("first_field string").csv(path)


def write_csv(df: DataFrame, path: str, compression: str = PLAIN) -> None:
    """Overwrite the CSV dataset at ``path``."""
    folders.overwrite(df, path, "csv", compression=compression, **_WRITE_OPTIONS)


def write_rounded_csv(
    df: DataFrame, path: str, scales: Mapping[str, int], compression: str = PLAIN
) -> None:
    """Write a CSV for dashboards, rounding each column in ``scales`` half-even to its number of decimal places."""
    rounded_df = df.withColumns(
        {name: round_half_even(col(name), scale) for name, scale in scales.items()}
    )
    formatted_df = rounded_df.withColumns(
        {name: format_decimal(name, scale) for name, scale in scales.items()}
    )
    write_csv(formatted_df, path, compression)


def write_partitioned_csv(df: DataFrame, path: str, key: str, sort_col: str) -> None:
    """Write CSV partitioned by an integer ``key`` column, overwriting only the partitions present in ``df``.

    For example, rows with key 1234 are written to ``shard=34/<key>=1234``, sorted by ``sort_col``.
    """
    sharded_df = df.withColumn(
        "shard", pmod(key, lit(_NUM_SHARDS))
    ).sortWithinPartitions("shard", key, sort_col)
    folders.overwrite(
        sharded_df, path, "csv", ["shard", key], partitions_only=True, **_WRITE_OPTIONS
    )


def read_partitioned_csv(
    spark: SparkSession, path: str, key: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the output of ``write_partitioned_csv``. ``column_types`` lists the non-partition columns in file order."""
    schema = to_ddl({**column_types, "shard": "int", key: "bigint"})
    return (
        _create_csv_reader(spark)
        .options(enforceSchema=False, mode="FAILFAST")
        .schema(schema)
        .csv(path)
        .drop("shard")
    )


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        multiLine=True, nullValue=_UNUSED_NULL_MARKER, **_DIALECT_OPTIONS
    )
