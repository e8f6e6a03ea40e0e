"""Helpers for running vectorized text kernels inside Spark tasks on blocks of bounded byte size."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from navforge.llm.arrays import batch_slices

# A kernel's working arrays are tens of times the block size, and perform best when they fit in the CPU cache.
BLOCK_BYTES = 1 << 19


def sanitized_text() -> Column:
    """Return the ``text`` column as kernels expect it: valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of whole rows with up to ``size`` bytes in ``column``. An oversized row gets its own block."""
    for batch in batches:
        for row_slice in batch_slices(pc.binary_length(batch[column]).to_numpy(), size):
            yield batch[row_slice]


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
    size: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of ``text`` and ``extra_columns`` as an Arrow UDF that returns one value per row."""

    def run_kernel(*columns: pa.Array) -> pa.Array:
        row_slices = batch_slices(pc.binary_length(columns[0]).to_numpy(), size)
        return pa.concat_arrays(
            [
                kernel(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(run_kernel, return_type)(sanitized_text(), *extra_columns)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    struct_col = temp_column_name()
    docs = docs.withColumn(struct_col, struct)
    return docs.withColumns(
        {
            field: col(struct_col)[field]
            for field in docs.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
