"""Read raw datasets delivered as Parquet or CSV, and read and write their cleaned versions."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from navforge.datasets import DATE, PADDED_DATE, Dataset, to_ddl
from navforge.functions.parsing import (
    evaluate_once,
    parse_date,
    parse_integer,
    parse_number,
)
from navforge.functions.text import MISSING_TOKENS, null_if_missing
from navforge.runtime import (
    MAX_ROWS_PER_PARTITION,
    PARQUET_CODEC,
    row_index_in_partition,
    create_small_df,
)
from navforge.sources import folders
from navforge.sources.csv_checks import validate_csv
from navforge.sources.csv_files import (
    BZIP2_SUFFIX,
    PLAIN,
    read_csv,
    read_header,
    require_columns,
    write_csv,
)

# Supported storage formats for cleaned datasets.
FILE_FORMATS = CSV, PARQUET = "csv", "parquet"


@dataclass(frozen=True)
class CsvOptions:
    """Parsing options for raw CSV files.

    Attributes:
        missing_tokens: Field values to treat as null.
        date_layouts: Date formats to accept in addition to ISO, such as ``dd/MM/yyyy``.
    """

    missing_tokens: Collection[str] = MISSING_TOKENS
    date_layouts: Sequence[str] = ()


DEFAULT_CSV_OPTIONS = CsvOptions()


def read_table(
    spark: SparkSession, folder: str, name: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(to_ddl(column_types)).parquet(
        folders.require_exists(spark, f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(to_ddl(column_types))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces turn the path into a glob, because a streaming source accepts a single file only via a glob.
    return reader.parquet(f"{folders.require_exists(spark, folder)}/{{{name}.parquet}}")


def read_raw(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    options: CsvOptions = DEFAULT_CSV_OPTIONS,
    check_columns: bool = True,
) -> DataFrame:
    """Read a raw dataset with its declared raw schema.

    Reads ``<name>.parquet`` if it exists, otherwise ``<name>.csv`` or numbered files such as ``3_<name>.csv``.
    CSV files are validated first, and a malformed file raises ``MalformedCsvError``. Large files, either
    uncompressed or ``.csv.bz2``, are split across tasks unless they contain multiline fields.

    Args:
        check_columns: Whether to run a small Spark job to verify that a Parquet table has all declared columns.
            CSV headers are always checked.
    """
    paths = find_raw_paths(spark, folder, dataset)
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds neither {dataset.name}.parquet nor {dataset.name}.csv"
        )
    if not paths[0].endswith(PARQUET):
        return _read_raw_csv(spark, paths, dataset, options)
    if check_columns:
        require_columns(spark.read.parquet(*paths).columns, dataset.raw_types, paths[0])
    return spark.read.schema(to_ddl(dataset.raw_types)).parquet(*paths)


def find_raw_paths(spark: SparkSession, folder: str, dataset: Dataset) -> list[str]:
    """Return the dataset's Parquet path if it exists, otherwise its CSV paths. Any of them may be a directory.

    A compressed file is skipped if an uncompressed copy also exists.
    """
    parquet_path = f"{folder}/{dataset.name}.{PARQUET}"
    if folders.exists(spark, parquet_path):
        return [parquet_path]
    pattern = f"{folder}/{{{dataset.name},[0-9]*_{dataset.name}}}.{CSV}"
    csv_paths = set(folders.glob_paths(spark, pattern))
    bz2_paths = folders.glob_paths(spark, pattern + BZIP2_SUFFIX)
    return sorted(
        csv_paths.union(
            path
            for path in bz2_paths
            if path.removesuffix(BZIP2_SUFFIX) not in csv_paths
        )
    )


def stream_raw(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw Parquet dataset as a stream."""
    return stream_table(spark, folder, dataset.name, dataset.raw_types, files_per_batch)


def write_cleaned(
    df: DataFrame,
    folder: str,
    dataset: Dataset,
    file_format: str = CSV,
    csv_compression: str = PLAIN,
) -> None:
    """Overwrite a cleaned dataset. CSV is more portable; Parquet is smaller and faster for downstream jobs."""
    if file_format not in FILE_FORMATS:
        raise ValueError(f"Unknown format {file_format}; choose from {FILE_FORMATS}")
    if file_format == CSV:
        write_csv(df, f"{folder}/{dataset.name}", csv_compression)
    else:
        folders.overwrite(df, f"{folder}/{dataset.name}", compression=PARQUET_CODEC)


def detect_cleaned_format(
    spark: SparkSession, folder: str, dataset: Dataset
) -> str | None:
    """Return the file format of a cleaned dataset, or None if it is missing or partially written."""
    path = f"{folder}/{dataset.name}"
    if not folders.is_complete(spark, path):
        return None
    return PARQUET if folders.has_glob_match(spark, f"{path}/*.parquet") else CSV


def read_cleaned(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a dataset written by ``write_cleaned``, using its declared schema."""
    path = f"{folder}/{dataset.name}"
    file_format = detect_cleaned_format(spark, folder, dataset)
    if file_format is None:
        raise FileNotFoundError(f"{folder} lacks the cleaned dataset {dataset.name}")
    if file_format == CSV:
        return read_csv(spark, path, dataset.clean_types)
    return spark.read.schema(to_ddl(dataset.clean_types)).parquet(path)


def cast_numeric_fields(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the string columns that are numeric in the dataset's raw schema."""
    if not (numeric_cols := _parse_numeric_fields(dataset)):
        return df
    parsed_df = df.withColumns(numeric_cols).withColumn(
        "_numbers", evaluate_once(struct(*numeric_cols))
    )
    return parsed_df.selectExpr(
        *(
            f"_numbers.`{name}`" if name in numeric_cols else f"`{name}`"
            for name in df.columns
        )
    )


@cache
def _parse_numeric_fields(dataset: Dataset) -> dict[str, Column]:
    parsers = {"bigint": parse_integer, "double": parse_number}
    column_specs = dataset.columns.items()
    return {
        name: parsers[spec.raw_type](F.col(name))
        for name, spec in column_specs
        if spec.raw_type in parsers
    }


def _read_raw_csv(
    spark: SparkSession, paths: list[str], dataset: Dataset, options: CsvOptions
) -> DataFrame:
    header = read_header(spark, paths)
    arrival_field = {"arrival_no": "bigint"} if "arrival_no" in header else {}
    column_types = arrival_field | dict.fromkeys(dataset.columns, "string")
    require_columns(header, column_types, ", ".join(paths))
    multiline_files = validate_csv(spark, paths, len(header))

    def read_records(multi_line: bool) -> DataFrame:
        scan_df = read_csv(spark, paths, column_types, header, "PERMISSIVE", multi_line)
        scan_df = scan_df.filter(
            F.col("_metadata.file_path").isin(multiline_files) == multi_line
        )
        return scan_df if arrival_field else _with_arrival_order(scan_df, paths)

    df = (
        read_records(False).union(read_records(True))
        if multiline_files
        else read_records(False)
    )
    if options.missing_tokens:
        df = df.withColumns(
            {
                name: null_if_missing(F.col(name), options.missing_tokens)
                for name in dataset.columns
            }
        )
    if options.date_layouts:
        date_cols = [
            name
            for name, spec in dataset.columns.items()
            if spec in (DATE, PADDED_DATE)
        ]
        df = df.withColumns(
            {
                name: _normalise_to_iso_date(F.col(name), options.date_layouts)
                for name in date_cols
            }
        )
    return cast_numeric_fields(df, dataset)


def _normalise_to_iso_date(col: Column, date_formats: Sequence[str]) -> Column:
    return coalesce(parse_date(col, *date_formats).cast("string"), col)


def _with_arrival_order(scan_df: DataFrame, paths: list[str]) -> DataFrame:
    """Prepend an ``arrival_no`` column that orders rows by file path, then by position within the file.

    Each input split is read sequentially by one task. The value therefore combines the split's byte offset across
    the concatenated files, scaled down to fit 30 bits, with the row's index within its partition.
    """
    spark = scan_df.sparkSession
    # List the files with a scan so that their paths are formatted exactly like those in scan_df.
    file_sizes = sorted(
        spark.read.format("binaryFile")
        .load(paths)
        .select("_metadata.file_path", "length")
        .collect()
    )
    bytes_per_unit = sum(size for _, size in file_sizes) // 2**29 + 1
    offsets = accumulate(
        (size // bytes_per_unit + 1 for _, size in file_sizes), initial=0
    )
    offsets_df = create_small_df(
        spark,
        zip((path for path, _ in file_sizes), offsets),
        "file string, start bigint",
    )
    position_cols = {
        "file": F.col("_metadata.file_path"),
        "byte": F.col("_metadata.file_block_start"),
        "row": row_index_in_partition(),
    }
    arrival_no = expr(
        f"(start + byte div {bytes_per_unit}) * {MAX_ROWS_PER_PARTITION} + row AS arrival_no"
    )
    return (
        scan_df.withColumns(position_cols)
        .join(offsets_df, "file")
        .select(arrival_no, *scan_df.columns)
    )
