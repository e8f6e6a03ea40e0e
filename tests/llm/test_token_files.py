import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from navforge.llm import queries, stream_vbyte, tokenization
from navforge.llm.token_files import decode_shard, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def reference_token_ids(path, texts, end=(2,)) -> list[bytes]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


def test_control_byte_encodes_four_lengths():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 2**32 - 1]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255]


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trip(groups):
    numbers = np.array(groups, np.uint32).ravel()
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(numbers)).tolist() == numbers.tolist()
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenize_matches_reference_under_cache_eviction(
    spark, tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(tokenization, "REMEMBERED_CHUNKS", 50)
    monkeypatch.setattr(tokenization, "BLOCK_BYTES", 200)
    ids, texts = zip(
        *EDGE_CASE_ROWS, *((seed, generate_text(seed, 40)) for seed in range(30))
    )
    tokens_df = tokenization.tokenize(
        make_documents_df(spark, zip(ids, texts)), tokenizer_dir / name
    )
    assert rows(tokens_df) == sort_rows(
        zip(ids, reference_token_ids(tokenizer_dir / name, texts, end=()))
    )


def test_batched_encoding_preserves_token_ids_per_word(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_CHUNKS", 300)
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    rng = random.Random(5)
    # Build synthetic noise from every kind of symbol that can mark a word boundary.
    symbols = [*"     \n\t'.,srelA1é日Ġ😀́\xa0 \x85\x1c", "<|endoftext|>"]
    blocks = [
        ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(size)]
        for size in (300, 1, 40, 300)
    ]
    blocks += [[""], [" one word"], [" one word"], ["\n"]]
    encoder = tokenization._CachingEncoder(tokenizer_path.read_text("utf-8"))
    actual = [
        np.array(ids, "<u4").tobytes()
        for block in blocks
        for ids in encoder.encode(pa.array(block)).tolist()
    ]
    assert actual == reference_token_ids(
        tokenizer_path, [text for block in blocks for text in block], end=()
    )


def test_token_files_round_trip_all_documents_in_order(
    spark, tokenizer_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids, texts = zip(
        *EDGE_CASE_ROWS,
        (77, generate_text(0, 200_000)),
        *((100 + seed, generate_text(seed, 30)) for seed in range(200)),
    )
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    output_dir = tmp_path / "token files"
    docs_df = with_conflicting_columns(make_documents_df(spark, zip(ids, texts)))
    write_token_files(
        tokenization.tokenize(docs_df, tokenizer_path, end_id=2),
        str(output_dir),
        shard_bytes=1000,
    )
    (output_dir / "shards/left-by-a-lost-task.tokens").write_bytes(b"half a file")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        zip(ids, reference_token_ids(tokenizer_path, texts))
    )
    assert [(row.doc_id,) for row in stored_rows] == sort_rows(zip(ids))
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert spark.read.parquet(f"{output_dir}/manifest").count() > 8

    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist()
    )
    ranked_counts = [
        (token, count)
        for _, token, count in rows(spark.read.parquet(f"{output_dir}/ranks"))
    ]
    assert ranked_counts == sorted(
        token_counts.items(), key=lambda item: (-item[1], item[0])
    )
    shards = sorted(
        (output_dir / "shards").iterdir(), key=lambda file: file.stat().st_size
    )
    assert sum(file.stat().st_size for file in shards) < 1.5 * token_counts.total()
    with pytest.raises(ValueError, match="intact"):
        next(decode_shard(shards[-1].read_bytes()[:-1], np.arange(9)))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir))


def test_empty_input_writes_empty_dataset(spark, tokenizer_dir, tmp_path):
    tokens_df = tokenization.tokenize(
        make_documents_df(spark, []), tokenizer_dir / "byte_bpe_50k.json"
    )
    write_token_files(tokens_df, f"{tmp_path}/tokens")
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_stored_token_ids_match_reference_tokenizer(spark, tiny_dir, tokenizer_dir):
    ids, texts = zip(*rows(queries.read_table(spark, tiny_dir), "doc_id", "text"))
    encoded = reference_token_ids(tokenizer_dir / "byte_bpe_50k.json", texts)
    token_counts = [len(token_bytes) // 4 for token_bytes in encoded]
    expected = zip(
        ids, [0, *accumulate(token_counts)], token_counts, map(zlib.crc32, encoded)
    )
    assert rows(queries.stored_token_ids(spark, tiny_dir)) == list(expected)
