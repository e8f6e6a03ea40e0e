"""Read and parse landed transaction CSV files, each of which has its own header.

Spark's CSV reader assumes one header for all files and exposes neither a record's position in its file nor its
field count. All three are needed here, so each file is loaded as a single row and parsed with Spark expressions.
"""

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    forall,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from navforge.datasets import TRANSACTIONS, to_ddl
from navforge.functions.parsing import evaluate_once
from navforge.functions.text import null_if_missing
from navforge.runtime import get_shuffle_partitions, create_small_df
from navforge.sources import folders
from navforge.sources.deliveries import read_table, stream_table

OK = "ok"
BAD_RECORD = "bad_record"
BAD_HEADER = "bad_header"

FILE_TABLE = "transaction_files"
FILE_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp",
    "csv_text": "string",
}

# Possessive quantifiers keep matching linear in time and prevent stack overflows on long input.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)

# Large files are distributed across partitions in chunks of this many lines.
_LINES_PER_CHUNK = 10_000

_FILE_METADATA_COLUMNS = ("file_id", "file_name", "landed_at")
_CSV_READ_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per landed file from the ``transaction_files`` table in ``folder``, or else from its CSV files.

    A file is identified by its relative path, and ``landed_at`` is its modification time. An empty file gets a
    different ``file_id``, so it is still loaded if it is populated later.
    """
    if _has_file_table(spark, folder):
        return read_table(spark, folder, FILE_TABLE, FILE_TYPES)
    return _to_landed_files(_read_binary_files(spark, folder), folder).union(
        list_empty_files(spark, folder)
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of ``read_files``. Files from ``list_empty_files`` trigger a micro-batch but add no rows."""
    if _has_file_table(spark, folder):
        return stream_table(spark, folder, FILE_TABLE, FILE_TYPES, files_per_batch)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_CSV_READ_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_landed_files(reader.load(folders.require_exists(spark, folder)), folder)


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files in ``folder``, which Spark lists but does not scan. Their ``landed_at`` is null."""
    if _has_file_table(spark, folder):
        return create_small_df(spark, [], to_ddl(FILE_TYPES))
    scan_df = _read_binary_files(spark, folder)
    listed_df = create_small_df(
        spark, zip(map(unquote, scan_df.inputFiles())), "path string"
    )
    file_name = _relative_path(spark, folder).alias("file_name")
    return (
        listed_df.select(file_name)
        .subtract(scan_df.select(file_name))
        .selectExpr(
            "xxhash64(file_name, 0) AS file_id",
            "file_name",
            "timestamp(NULL) AS landed_at",
            "'' AS csv_text",
        )
    )


def parse_file_lines(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by ``file_id`` and parse each into a header (``record_no`` 0) and records (from 1).

    Every row has the file's id, name and landing time, the raw ``text`` and a ``status``. A header is valid only if
    it contains each transaction column exactly once; otherwise the file yields a single row with its full contents
    as ``text``. A record is valid only if its field count matches the header. Valid records have their values, as
    strings, in the transaction columns.
    """
    has_valid_header = col("accepted")
    fields = col("fields")
    status = (
        when(~has_valid_header, BAD_HEADER)
        .when(size(fields) != col("width"), BAD_RECORD)
        .otherwise(OK)
    )
    ordered_fields = transform(
        "places", lambda position: _unquote(element_at(fields, position))
    )
    values = when(
        is_valid_record(),
        transform(ordered_fields, lambda field: null_if_missing(field)),
    )
    value_exprs = [
        f"values[{index}] AS {name}" for index, name in enumerate(TRANSACTIONS.columns)
    ]
    return (
        _split_into_lines(files_df.dropDuplicates(["file_id"]))
        .repartition(
            get_shuffle_partitions(files_df.sparkSession),
            "file_id",
            expr(f"line_no div {_LINES_PER_CHUNK}"),
        )
        .withColumn(
            "fields", evaluate_once(when(has_valid_header, _split_fields(col("text"))))
        )
        .withColumns({"record_no": col("line_no").cast("bigint"), "status": status})
        .withColumn("values", values)
        .selectExpr(
            *_FILE_METADATA_COLUMNS, "record_no", "status", "text", *value_exprs
        )
    )


def get_file_records(lines_df: DataFrame) -> DataFrame:
    """Return all valid and invalid records from ``parse_file_lines``, plus one row per file with an invalid header."""
    is_valid_header = (col("record_no") == 0) & (col("status") == OK)
    return lines_df.filter(~is_valid_header).select(
        "file_id", "record_no", "status", *TRANSACTIONS.columns
    )


def get_quarantined_records(lines_df: DataFrame) -> DataFrame:
    """Return the invalid records and files from ``parse_file_lines``, with the rejection reason and raw text."""
    return lines_df.filter(col("status") != OK).selectExpr(
        "file_id", "file_name", "record_no", "status AS reason", "text"
    )


def is_valid_record() -> Column:
    """Return whether a row from ``parse_file_lines`` is a valid data record."""
    return (col("record_no") > 0) & (col("status") == OK)


def _has_file_table(spark: SparkSession, folder: str) -> bool:
    return folders.exists(spark, f"{folder}/{FILE_TABLE}.parquet")


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**_CSV_READ_OPTIONS)
        .load(folders.require_exists(spark, folder))
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the ``path`` column relative to ``folder``, without the URI scheme and authority."""
    depth = urlsplit(folders.qualify_path(spark, folder)).path.rstrip("/").count("/")
    return regexp_replace("path", f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "")


def _to_landed_files(binary_files_df: DataFrame, folder: str) -> DataFrame:
    file_name = _relative_path(binary_files_df.sparkSession, folder)
    return binary_files_df.select(
        xxhash64(file_name).alias("file_id"),
        file_name.alias("file_name"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("csv_text"),
    )


def _split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into lines, with each header's field count (``width``) and column positions (``places``)."""
    required_cols = lit(list(TRANSACTIONS.columns))
    header = col("header")
    lines = col("lines")
    all_lines = regexp_extract_all(
        coalesce("csv_text", lit("")), lit(_RECORD_PATTERN), 1
    )
    header_metadata = {
        "accepted": forall(
            required_cols,
            lambda name: size(array_remove(header, name)) == size(header) - 1,
        ),
        "width": size(header),
        "places": transform(
            required_cols, lambda name: array_position(header, name).cast("int")
        ),
    }
    output_lines = when(col("accepted"), lines).otherwise(array("csv_text"))
    return (
        files_df.withColumn("lines", evaluate_once(array_remove(all_lines, "")))
        .withColumn(
            "header",
            transform(_split_fields(coalesce(get(lines, 0), lit(""))), _unquote),
        )
        .withColumns(header_metadata)
        .select(
            *_FILE_METADATA_COLUMNS,
            *header_metadata,
            posexplode(output_lines).alias("line_no", "text"),
        )
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
