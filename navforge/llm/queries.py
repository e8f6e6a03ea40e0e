"""Predefined queries over a folder containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each query applies one operator to all documents and returns one row per document. Large outputs such as token ids
are summarised as counts and digests. Models train on a deterministic split, and ``held_out`` flags the other rows.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    lower,
    replace,
    sha2,
    size,
    to_json,
    transform,
)

from navforge.llm import bpe
from navforge.llm.decontamination import find_contamination
from navforge.llm.exact_dedup import find_exact_duplicates
from navforge.llm.language import LanguageIdentifier
from navforge.llm.licenses import scan_licenses
from navforge.llm.pii import find_pii
from navforge.llm.quality import QualityModel
from navforge.llm.simhash import find_near_duplicates
from navforge.llm.token_files import read_token_files, write_token_files
from navforge.llm.tokenization import tokenize
from navforge.llm.toxicity import ToxicityModel
from navforge.runtime import new_scratch_path

END_OF_DOCUMENT = 2
_COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    tokens = tokenize(
        read_table(spark, folder),
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        END_OF_DOCUMENT,
    )
    write_token_files(tokens, output_path)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and the decoded bytes."""
    return encode_with_digests(read_table(spark, folder), tokenizer_dir).drop("ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """BPE-encode ``docs`` and return the ``bpe_round_trip`` columns followed by ``ids``."""
    ranks = bpe.read_ranks(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    # to_json joins the ids without allocating a string for each one.
    ids_csv = replace(replace(to_json("ids"), lit("[")), lit("]"))
    return bpe.encode(docs, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), ranks), 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score."""
    docs = read_table(spark, folder)
    return _score_documents(
        docs,
        _is_held_out(1, of=3),
        fit_quality_model(docs, read_table(spark, folder, "labels")).score(),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the model used by ``quality_scores`` on two thirds of the ``quality`` labels."""
    return QualityModel.fit(
        docs,
        labels.filter(~_is_held_out(1, of=3)).select(
            "doc_id", col("quality").alias("label")
        ),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and the benchmark items matched."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(col("item_ids")).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans, with counts and a digest of the email, IPv4 address, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return find_pii(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ),
        _sha256_of_list(format_spans(filter_spans(*_COUNTED_PII_KINDS))).alias(
            "base_sha256"
        ),
        concat_ws(",", format_spans(col("spans"))).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    groups = find_exact_duplicates(read_table(spark, folder))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from a model trained on four fifths of the labels."""
    docs = read_table(spark, folder)
    held_out = _is_held_out(0, of=5)
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    return _score_documents(docs, held_out, ToxicityModel.fit(docs, labels).score())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, folder)
    held_out = _is_held_out(2, of=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "rejected",
        "cross_entropy",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document, both by exact phrase alone and with template matching."""
    return scan_licenses(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        concat_ws(",", array_sort(array_distinct("places.label"))).alias("base_labels"),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _score_documents(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sha256_of_list(strings: Column) -> Column:
    return sha2(concat_ws(",", strings), 256)
