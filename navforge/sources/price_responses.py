"""Read and validate landed price service responses, and extract their price records.

A valid body is ``{"data": [{"date": "16-01-2026", "nav": "25.7068"}, ...]}``. Extra fields are allowed.

Bodies are parsed in Arrow batches by Python's JSON parser, because Spark's own parsers cannot validate them:
they accept trailing text after the first JSON value, and they reformat numbers, so 25.70680 loses its trailing zero.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode, struct

from navforge.functions.parsing import parse_date, parse_number
from navforge.runtime import repartition_small_scan
from navforge.sources.deliveries import read_table, stream_table

STATUS_OK = "ok"
RECORD_DATE_FORMAT = "dd-MM-yyyy"

# Parsed bodies take many times their raw size as Python objects, so cap the bytes parsed per batch.
MAX_BATCH_BODY_BYTES = 1 << 18

RESPONSE_TABLE = "nav_payloads"
RESPONSE_TYPES = {
    "response_id": "bigint",
    "amfi_code": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

_VALIDATED_SCHEMA = (
    "response_id bigint, amfi_code bigint, fetched_at timestamp, "
    "status string, records array<struct<date: string, nav: string>>"
)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of landed responses in ``folder``."""
    return repartition_small_scan(
        read_table(spark, folder, RESPONSE_TABLE, RESPONSE_TYPES)
    )


def stream_responses(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table of landed responses in ``folder`` as a stream."""
    return stream_table(spark, folder, RESPONSE_TABLE, RESPONSE_TYPES, files_per_batch)


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body into ``status`` and ``records`` columns, without a shuffle. Supports streaming.

    The status is the first match among no_response, http_error, bad_json, no_data_list, empty_list,
    missing_field (no record has a date, or none has a nav) and ok. ``records`` is null if there is no data list.
    Record values remain strings.
    """
    return responses_df.select(*RESPONSE_TYPES).mapInArrow(
        _validate_batches, _VALIDATED_SCHEMA
    )


def summarise_response_status(validated_df: DataFrame) -> DataFrame:
    """Return the status and record count of each response, deduplicating repeated deliveries."""
    return validated_df.select(
        "response_id",
        "amfi_code",
        "status",
        array_size("records").alias("record_count"),
    ).distinct()


def explode_response_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record, with a 1-based ``record_no``."""
    records_df = validated_df.filter(col("status") == STATUS_OK).select(
        "amfi_code",
        "response_id",
        "fetched_at",
        posexplode("records").alias("position", "record"),
    )
    return records_df.selectExpr(
        "amfi_code",
        "response_id",
        "fetched_at",
        "position + 1 AS record_no",
        "record.*",
    )


def parse_record_price(date: Column, nav: Column) -> Column:
    """Parse a record's string fields into a struct of ``nav_date`` and ``nav``. See ``is_valid_price``."""
    return struct(
        parse_date(date, RECORD_DATE_FORMAT).alias("nav_date"),
        parse_number(nav).alias("nav"),
    )


def is_valid_price(price: Column) -> Column:
    """Return whether a struct from ``parse_record_price`` has a valid date and a positive NAV."""
    return price["nav_date"].isNotNull() & (price["nav"] > 0)


class _RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def _validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(
        parse_float=_RawJsonNumber,
        parse_int=_RawJsonNumber,
        parse_constant=_reject_json_constant,
    )
    records_type = pa.list_(pa.struct({"date": pa.string(), "nav": pa.string()}))
    for batch in _split_batches(batches):
        responses = zip(batch["http_status"].to_pylist(), batch["body"].to_pylist())
        results = [
            _validate_response(decoder, http_status, body)
            for http_status, body in responses
        ]
        yield (
            batch.select(["response_id", "amfi_code", "fetched_at"])
            .append_column(
                "status", pa.array([status for status, _ in results], pa.string())
            )
            .append_column(
                "records", pa.array([records for _, records in results], records_type)
            )
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``MAX_BATCH_BODY_BYTES``. An oversized body gets its own slice."""
    for batch in batches:
        start, slice_bytes = 0, 0
        for row_index, body_bytes in enumerate(
            pc.binary_length(batch["body"]).fill_null(0).to_pylist()
        ):
            if slice_bytes and slice_bytes + body_bytes > MAX_BATCH_BODY_BYTES:
                yield batch[start:row_index]
                start, slice_bytes = row_index, 0
            slice_bytes += body_bytes
        yield batch[start:]


def _validate_response(
    decoder: json.JSONDecoder, http_status: int | None, body: str | None
) -> tuple[str, list | None]:
    if http_status is None:
        return "no_response", None
    if http_status >= 400:
        return "http_error", None
    try:
        return _validate_document(decoder.decode(body or ""))
    except (ValueError, RecursionError):
        return "bad_json", None


def _validate_document(document: object) -> tuple[str, list | None]:
    elements = document.get("data") if isinstance(document, dict) else None
    if not isinstance(elements, list):
        return "no_data_list", None
    if not elements:
        return "empty_list", []
    objects = [element if isinstance(element, dict) else {} for element in elements]
    records = [
        (_field_to_text(obj.get("date")), _field_to_text(obj.get("nav")))
        for obj in objects
    ]
    has_required_fields = any("date" in obj for obj in objects) and any(
        "nav" in obj for obj in objects
    )
    return (STATUS_OK if has_required_fields else "missing_field"), records


def _field_to_text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_json_text(value)
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    return text if text.isascii() else text.encode(errors="replace").decode()


def _to_json_text(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(key)}:{_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
