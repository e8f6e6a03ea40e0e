"""Builders for small test inputs. All names, figures and malformed values are synthetic."""

import csv
import datetime
import io
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from navforge.datasets import DATASETS, TRANSACTIONS, Dataset, to_ddl
from navforge.runtime import create_small_df
from navforge.sources.price_responses import RESPONSE_TABLE, RESPONSE_TYPES
from navforge.sources.transaction_files import FILE_TABLE, FILE_TYPES

TABLE_TYPES = {dataset.name: dataset.raw_types for dataset in DATASETS}
TABLE_TYPES |= {RESPONSE_TABLE: RESPONSE_TYPES, FILE_TABLE: FILE_TYPES}

EDGE_CASE_STRINGS = [None, "", " ", "NA", "null", "a,b", 'say "hi"', '"']
EDGE_CASE_STRINGS += ["two\nlines", "cr\r\nlf", " pad\t", "Crédit\xa0", "\\", "#1"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> datetime.date:
    """Return the date ``number`` days after 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(number)


def mid_month_date(number: int) -> str:
    """Return the 15th of the month ``number`` months after January 2024, as an ISO date string."""
    return f"{2024 + number // 12}-{number % 12 + 1:02}-15"


def make_timestamp(hour: int) -> datetime.datetime:
    return datetime.datetime(
        2026, 1, 1, tzinfo=datetime.timezone.utc
    ) + datetime.timedelta(hours=hour)


def compound(returns: Iterable[float], start: float = 100.0) -> list[float]:
    """Build a price series by compounding ``returns`` from the ``start`` price."""
    navs = [start]
    for period_return in returns:
        navs.append(navs[-1] * (1 + period_return))
    return navs


def prices(
    spark: SparkSession, series: Mapping[int, Sequence[float | None]]
) -> DataFrame:
    """Build cleaned prices for consecutive days from ``day(0)``, skipping days where a series is None."""
    rows = [
        (code, day(n), float(nav))
        for code in series
        for n, nav in enumerate(series[code])
        if nav is not None
    ]
    return create_small_df(spark, rows, "amfi_code bigint, date date, nav double")


def benchmarks(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build cleaned benchmark closing values for consecutive days from ``day(0)``."""
    rows = [
        (day(n), name, close)
        for name, closes in series.items()
        for n, close in enumerate(closes)
    ]
    return create_small_df(
        spark, rows, "date date, index_name string, close_value double"
    )


def raw(spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw DataFrame with ``arrival_no`` assigned in input order. Omitted columns are null."""
    records = [
        [({"arrival_no": n} | row).get(name) for name in dataset.raw_types]
        for n, row in enumerate(rows)
    ]
    return create_small_df(spark, records, to_ddl(dataset.raw_types))


def fund_codes(spark: SparkSession, *codes: int) -> DataFrame:
    return create_small_df(spark, [(code,) for code in codes], "amfi_code bigint")


def transaction(**overrides: object) -> dict:
    """Build a valid raw transaction, then apply the given field overrides."""
    defaults = {
        "investor_id": "A",
        "transaction_date": "2024-01-01",
        "amfi_code": 1,
        "transaction_type": "SIP",
    }
    return defaults | {"amount_inr": 100.0, "kyc_status": "Verified"} | overrides


def csv_text(
    records: Iterable[Mapping],
    header: Sequence[str] = tuple(TRANSACTIONS.columns),
    **dialect: object,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [header, *([record.get(name) for name in header] for record in records)]
    )
    return buffer.getvalue()


def make_landed_file(file_id: int, text: str | None, hour: int = 0) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"desk{file_id}.csv",
        "landed_at": make_timestamp(hour),
        "csv_text": text,
    }


def make_response(
    response_id: int,
    amfi_code: int,
    hour: int,
    body: object,
    http_status: int | None = 200,
) -> dict:
    """Build a raw price response. A list of (date, nav) pairs as ``body`` is serialized to a valid JSON payload."""
    if isinstance(body, list):
        body = json.dumps(
            {
                "data": [
                    {"date": f"{date:%d-%m-%Y}", "nav": str(nav)} for date, nav in body
                ]
            }
        )
    metadata = {
        "response_id": response_id,
        "amfi_code": amfi_code,
        "fetched_at": make_timestamp(hour),
    }
    return metadata | {"http_status": http_status, "body": body}


def write_table(
    data_dir: Path, name: str, rows: Iterable[Mapping], part: int = 0
) -> None:
    """Write one part file to a raw Parquet table. Higher ``part`` numbers get higher ``arrival_no`` values."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in TABLE_TYPES[name].items()
        }
    )
    numbered_rows = [
        {"arrival_no": part * 10**9 + n} | row for n, row in enumerate(rows)
    ]
    random.Random(part).shuffle(numbered_rows)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, schema),
        data_dir / f"{name}.parquet" / f"part-{part}.parquet",
    )


def write_raw_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all twelve raw tables and return their directory. Tables not provided are written empty."""
    for name in TABLE_TYPES:
        write_table(data_dir, name, tables.get(name, ()))
    return str(data_dir)
