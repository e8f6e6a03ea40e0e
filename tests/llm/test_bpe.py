import random
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from navforge.llm import bpe, queries
from navforge.llm.chunks import SPLIT_PATTERN, Chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t'.,srelA1é日  \x85\x1c", max_size=14), min_size=1, max_size=4
    )
)
def test_chunked_pretokenization_matches_full_text(texts):
    chunks = Chunks.split(pa.array(texts))
    words = pa.array(
        [regex.findall(SPLIT_PATTERN, chunk) for chunk in chunks.distinct.tolist()],
        pa.list_(pa.string()),
    )
    assert chunks.assemble(words).tolist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, tokenizer_dir):
    long_words = [
        "a" * 256,
        "a" * 257,
        "=" * 20_001,
        generate_text(1, 3000).replace(" ", ""),
        " " * 999 + "x",
    ]
    records = [
        *EDGE_CASE_ROWS,
        (50, generate_text(2, 100_000)),
        *enumerate(long_words, 60),
    ]
    encode = make_tiktoken_encoder(
        bpe.read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
            ids,
        )
        for doc_id, text, ids in (
            (doc_id, text or "", encode(text or "")) for doc_id, text in records
        )
    ]
    assert rows(
        queries.encode_with_digests(
            with_conflicting_columns(make_documents_df(spark, records))
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("shared_word_bytes", [0, 300, bpe.MAX_BROADCAST_WORD_BYTES])
def test_encode_matches_tiktoken_for_any_rank_order_and_broadcast_size(
    spark, shared_word_bytes
):
    rng = random.Random(3)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab ", k=rng.randint(2, 5))).encode() for _ in range(90)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("aaabb ", k=60)) for _ in range(200)] + [
        "".join(rng.choices("ab", k=900))
    ]
    encoded = bpe.encode(
        make_documents_df(spark, enumerate(texts), partitions=4),
        ranks,
        shared_word_bytes,
    )
    assert rows(encoded) == list(enumerate(map(make_tiktoken_encoder(ranks), texts)))


def test_decode_concatenates_invalid_utf8_bytes(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(256, 195)), (array()), (NULL) AS t(ids)"
    )
    decoded = ids_df.select(bpe.decode(col("ids"), BYTE_RANKS | {b"\xff\x00": 256}))
    assert rows(decoded) == [(None,), (b"",), (b"\xff\x00\xc3",)]


def test_encode_avoids_shuffle_and_handles_empty_input(spark, tiny_dir):
    assert "Exchange" not in get_physical_plan(
        bpe.encode(queries.read_table(spark, tiny_dir), BYTE_RANKS)
    )
    assert bpe.encode(make_documents_df(spark, []), BYTE_RANKS).collect() == []


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(make_documents_df(spark, []), {b"a": 0})


def test_encode_does_not_inline_vocabulary_in_physical_plan(spark, tokenizer_dir):
    ranks = bpe.read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    assert (
        len(
            get_physical_plan(
                bpe.encode(make_documents_df(spark, [(1, "text")]), ranks)
            )
        )
        < 50_000
    )
