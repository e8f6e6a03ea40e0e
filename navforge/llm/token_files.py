"""Compact binary storage for token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one data byte, and encoded with
``stream_vbyte``. Each document is padded to whole groups and can be decoded independently. A dataset folder contains:

``ranks``     Parquet: ``rank``, ``id`` and ``count`` of every token id in the corpus.
``shards``    The binary shard files.
``manifest``  Parquet: each shard's ``file``, ``start`` (the token count of all preceding shards), ``n_docs`` and
              ``n_tokens``. It is written last, and only the files it lists belong to the dataset.

A shard consists of a header (``_HEADER_FORMAT``), one entry per document (``_ENTRY_DTYPE``), all control bytes and
all data bytes. Each task attempt writes uniquely named files, so failed or retried tasks cannot corrupt a dataset.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from navforge.llm import stream_vbyte
from navforge.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    batch_slices,
)
from navforge.llm.kernels import BLOCK_BYTES, iter_blocks
from navforge.llm.stream_vbyte import GROUP_SIZE
from navforge.operators.ordering import compute_range_offsets
from navforge.runtime import materialize_as_parquet, get_shuffle_partitions
from navforge.sources import folders

SHARD_BYTES = 32 << 20

_MAGIC = b"NFTOKEN1"
# Magic bytes, document count, number of leading documents with a null id, and CRC-32 of the rest of the file.
_HEADER_FORMAT = "<8sQQI"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("data_bytes", "<u4")])


def write_token_files(
    tokens: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Write the ``doc_id`` and ``ids`` from ``tokenize`` to a new ``folder``, in shards of about ``shard_bytes``.

    Null ids sort first, and ties on ``doc_id`` are broken by a content hash. Tasks write the shards through
    PyArrow, so the folder must be on storage accessible to both PyArrow and Spark.
    """
    spark = tokens.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; token files are written to a new folder"
        )
    tokens = materialize_as_parquet(tokens.select("doc_id", "ids"), compression="zstd")
    counts = (
        tokens.mapInArrow(_count_ids, "id long, count long")
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )
    ranks = counts.toArrow().sort_by([("count", "descending"), ("id", "ascending")])
    spark.createDataFrame(
        ranks.add_column(0, "rank", [np.arange(len(ranks))])
    ).write.parquet(f"{folder}/ranks")
    ranked_ids = ranks["id"].to_numpy()
    shards_uri = folders.qualify_path(spark, f"{folder}/shards")

    encoded = tokens.mapInArrow(
        lambda batches: _encode_documents(batches, ranked_ids),
        "doc_id long, n_tokens long, control binary, data binary",
    )
    sort_keys = ["doc_id", xxhash64("control", "data", "n_tokens")]
    sorted_docs = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shard_files = sorted_docs.mapInArrow(
        lambda batches: _write_shards(batches, shards_uri, shard_bytes),
        "file string, start long, n_docs long, n_tokens long",
    )
    shard_files = materialize_as_parquet(
        shard_files.withColumn("_range", spark_partition_id())
    )
    manifest = shard_files.join(
        compute_range_offsets(shard_files, col("n_tokens")), "_range"
    )
    manifest.selectExpr(
        "file", "start + _offset AS start", "n_docs", "n_tokens"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and original ``ids``."""
    ranked_ids = (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["id"]
        .to_numpy()
        .astype("<u4")
    )
    shards_uri = folders.qualify_path(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(shards_uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_stream(f"{root}/{shard['file']}") as file:
                yield from decode_shard(file.read(), ranked_ids, shard["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark), "start"
    )
    return manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_shard(
    content: bytes, ranked_ids: np.ndarray, start: int = 0
) -> Iterator[pa.RecordBatch]:
    """Decode one shard into record batches with the ``read_token_files`` schema. Does not need a Spark session."""
    magic, n_docs, n_null_ids, checksum = struct.unpack_from(_HEADER_FORMAT, content)
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("This is not an intact shard of token ids.")
    entries = np.frombuffer(body, _ENTRY_DTYPE, n_docs)
    sizes = entries["n_tokens"].astype(np.int64)
    starts = start + sizes_to_offsets(sizes)
    control_offsets = sizes_to_offsets(_count_groups(sizes))
    data_offsets = sizes_to_offsets(entries["data_bytes"])
    _, control, data = np.split(
        body, [entries.nbytes, entries.nbytes + control_offsets[-1]]
    )
    doc_ids = pa.array(entries["doc_id"].copy(), mask=np.arange(n_docs) < n_null_ids)
    for rows in batch_slices(4 * sizes, BLOCK_BYTES):
        first, stop = rows.start, rows.stop
        padded = stream_vbyte.decode(
            control[control_offsets[first] : control_offsets[stop]],
            data[data_offsets[first] : data_offsets[stop]],
        )
        ids = ranked_ids.take(padded[_non_padding_mask(sizes[rows])])
        packed = to_binary_array(ids.view(np.uint8), 4 * sizes_to_offsets(sizes[rows]))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": starts[rows],
                "n_tokens": sizes[rows],
                "ids": packed,
            }
        )


def _count_groups(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // GROUP_SIZE)


def _non_padding_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding positions in documents padded to a multiple of ``GROUP_SIZE``."""
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([sizes, -sizes % GROUP_SIZE]).ravel(),
    )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for block in iter_blocks(batches, "ids", 8 * BLOCK_BYTES):
        prev_counts = counts
        counts = np.bincount(
            from_binary_array(block["ids"])[0].view("<u4"), minlength=len(counts)
        )
        counts[: len(prev_counts)] += prev_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_documents(
    batches: Iterator[pa.RecordBatch], ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    for block in iter_blocks(batches, "ids"):
        packed, offsets = from_binary_array(block["ids"])
        sizes = np.diff(offsets) // 4
        control_offsets = sizes_to_offsets(_count_groups(sizes))
        padded = np.zeros(GROUP_SIZE * control_offsets[-1], np.uint32)
        padded[_non_padding_mask(sizes)] = id_to_rank.take(packed.view("<u4"))
        control, data = stream_vbyte.encode(padded)
        streams = [
            to_binary_array(control, control_offsets),
            to_binary_array(data, stream_vbyte.group_offsets(control)[control_offsets]),
        ]
        yield pa.record_batch(
            [block["doc_id"], sizes, *streams],
            ["doc_id", "n_tokens", "control", "data"],
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], shards_uri: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition as shards and yield a manifest row per file, with ``start`` relative to the partition."""
    filesystem, root = fs.FileSystem.from_uri(shards_uri)
    start = 0
    for shard in _coalesce_batches(
        iter_blocks(batches, "data", min(shard_bytes, BLOCK_BYTES)), shard_bytes
    ):
        filename = f"{uuid.uuid4().hex}.tokens"
        n_tokens = int(shard["n_tokens"].to_numpy().sum())
        filesystem.create_dir(root)
        with filesystem.open_output_stream(f"{root}/{filename}") as file:
            file.writelines(_serialize_shard(shard))
        yield pa.record_batch(
            {
                "file": [filename],
                "start": [start],
                "n_docs": [len(shard)],
                "n_tokens": [n_tokens],
            }
        )
        start += n_tokens


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_shard(shard: pa.RecordBatch) -> list:
    control, (data, data_offsets) = from_binary_array(shard["control"])[
        0
    ], from_binary_array(shard["data"])
    entries = np.empty(len(shard), _ENTRY_DTYPE)
    entries["doc_id"], entries["n_tokens"] = (
        shard["doc_id"].fill_null(0),
        shard["n_tokens"],
    )
    entries["data_bytes"] = np.diff(data_offsets)
    checksum = zlib.crc32(data, zlib.crc32(control, zlib.crc32(entries)))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(shard), shard["doc_id"].null_count, checksum
    )
    return [header, entries.tobytes(), control, data]
