"""Tests for reading CSV datasets, landed files and price responses. Malformed inputs are synthetic."""

import bz2
import csv
import io
import math

import pytest

from navforge.datasets import NAV_HISTORY, TRANSACTIONS
from navforge.functions.text import MISSING_TOKENS
from navforge.runtime import create_small_df
from navforge.sources import csv_files, price_responses, transaction_files
from navforge.sources.csv_checks import MalformedCsvError
from navforge.sources.csv_files import (
    MissingColumnsError,
    read_written_csv,
    read_csv,
    read_first_fields,
    write_csv,
)
from navforge.sources.deliveries import CsvOptions, read_raw
from tests.builders import (
    EDGE_CASE_STRINGS,
    csv_text,
    day,
    make_landed_file,
    make_response,
    transaction,
    write_table,
)
from tests.support import assert_rows_equal, connect_duckdb, rows


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, -1.5e22, None]
    texts = [
        *EDGE_CASE_STRINGS,
        "lone\rreturn",
        "\n",
        '""',
        '\\"',
        "nul\0byte",
        chr(0xFEFF) + "mark",
        "x" * 30_000,
    ]
    records = [
        (text, n, numbers[n % 4], day(-35_000 * n), text)
        for n, text in enumerate(texts)
    ]
    records.append((None,) * 5)
    df = create_small_df(
        spark, records, "first string, n bigint, value double, date date, last string"
    )
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_written_csv(df, str(tmp_path)), records, tolerance=0)
    assert read_first_fields(spark, str(tmp_path)).count() == len(records)


def test_write_csv_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path))
    assert read_first_fields(spark, str(tmp_path)).count() == 2
    (tmp_path / "notes.csv").write_text("kept")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.csv").read_text() == "kept"


def test_partitioned_write_sorts_rows_and_preserves_other_partitions_in_shard(
    spark, tmp_path
):
    def write_records(*records: tuple[int, int]) -> None:
        df = create_small_df(spark, records, "n int, code bigint").repartition("code")
        csv_files.write_partitioned_csv(df, str(tmp_path), "code", "n")

    write_records((3, 1234), (1, 1234), (2, 1234), (1, 34), (1, -(2**63)))
    write_records((9, 34))
    (partition_file,) = (tmp_path / "shard=34/code=1234").glob("*.csv")
    assert partition_file.read_text().split() == ["n", "1", "2", "3"]
    stored_df = csv_files.read_partitioned_csv(
        spark, str(tmp_path), "code", {"n": "int"}
    )
    assert rows(stored_df, "code", "n") == [
        (-(2**63), 1),
        (34, 9),
        (1234, 1),
        (1234, 2),
        (1234, 3),
    ]


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not conform"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_read_raw_preserves_file_order_and_resolves_columns_by_name(spark, tmp_path):
    input_dir = tmp_path / "new déliveries"
    input_dir.mkdir()
    (input_dir / "02_nav_history.csv").write_bytes(
        b"nav,note,date,amfi_code\r\n3,,N/A,x\r\n4.5,,c,7\r\n5,,d,7\r\n"
    )
    (input_dir / "01_nav_history.csv").write_bytes(
        b'\xef\xbb\xbfnav,note,date,amfi_code\n1,"a\nb",a,7.0\n1d,,b,NA\n'
    )
    raw_df = read_raw(spark, str(input_dir), NAV_HISTORY)
    assert raw_df.dtypes == list(NAV_HISTORY.raw_types.items())
    expected = [
        (7, "a", 1),
        (None, "b", None),
        (None, None, 3),
        (7, "c", 4.5),
        (7, "d", 5),
    ]
    assert [row[1:] for row in rows(raw_df)] == expected


def test_read_raw_preserves_record_order_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_index, codes in enumerate([range(300), range(300, 305), range(305, 500)]):
        records = "".join(f"{code},2024-01-01,1\n" for code in codes)
        (tmp_path / f"{file_index}_nav_history.csv").write_text(
            f"amfi_code,date,nav\n{records}"
        )
    raw_df = read_raw(spark, str(tmp_path), NAV_HISTORY)
    code_by_arrival_no = dict(rows(raw_df, "arrival_no", "amfi_code"))
    assert raw_df.rdd.getNumPartitions() > 10 and list(
        code_by_arrival_no.values()
    ) == list(range(500))


@pytest.mark.parametrize(
    ("record", "status"),
    [
        ("1,2024-01-02,1,250.75", "too_many_fields"),
        ('1,"' + "long\n" * 40 + '",2,3', "too_many_fields"),
        ('1,"2024-01-02,1', "broken_quote"),
        ('1,2,3,4,"2024"-01', "broken_quote"),
        ('1,"' + '"",,,,\n\n' * 30 + '",5" wide', None),
        ("1", None),
    ],
    ids=[
        "wide",
        "wide over pieces",
        "unclosed",
        "closed early",
        "good over pieces",
        "short",
    ],
)
def test_read_raw_rejects_file_at_first_malformed_record(
    spark, tmp_path, configure, record, status
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "70",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [
        "amfi_code,date,nav",
        *['1,"a\r\nb",1', "", "1,c,1"] * 10,
        record,
        "1,d,1",
        "1,e,1",
    ]
    (tmp_path / "nav_history.csv").write_bytes("\n".join(records).encode())
    if status is None:
        assert read_raw(spark, str(tmp_path), NAV_HISTORY).count() == 23
    else:
        with pytest.raises(
            MalformedCsvError,
            match=f"nav_history.csv is refused: {status} in record 21",
        ):
            read_raw(spark, str(tmp_path), NAV_HISTORY)


@pytest.mark.parametrize(
    ("record", "status"),
    [
        ("30,d,1", None),
        ('30,"two\nlines",1', None),
        ("30,d,1,75", "too_many_fields"),
        ('"30,d,1', "broken_quote"),
    ],
    ids=["good", "line break", "wide", "unclosed"],
)
def test_compressed_file_is_validated_and_read_across_splits(
    spark, tmp_path, configure, record, status
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "70",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "amfi_code,date,nav",
        *(record if code == 30 else f"{code},d,1" for code in range(59)),
    ]
    bz2_streams = (
        bz2.compress("\n".join([*lines[start : start + 5], ""]).encode())
        for start in range(0, 60, 5)
    )
    (tmp_path / "nav_history.csv.bz2").write_bytes(b"".join(bz2_streams))
    if status is None:
        raw_df = read_raw(spark, str(tmp_path), NAV_HISTORY)
        assert [code for _, code in rows(raw_df, "arrival_no", "amfi_code")] == list(
            range(59)
        )
        num_partitions = raw_df.rdd.getNumPartitions()
        assert num_partitions == 1 if "\n" in record else num_partitions > 5
    else:
        with pytest.raises(
            MalformedCsvError,
            match=f"nav_history.csv.bz2 is refused: {status} in record 31",
        ):
            read_raw(spark, str(tmp_path), NAV_HISTORY)


def test_read_raw_deduplicates_compressed_and_uncompressed_copies(spark, tmp_path):
    (tmp_path / "2_nav_history.csv").write_text("amfi_code,date,nav\n2,d,1\n")
    for code in (1, 2):
        (tmp_path / f"{code}_nav_history.csv.bz2").write_bytes(
            bz2.compress(b"amfi_code,date,nav\n%d,d,1\n" % code)
        )
    assert [row[1] for row in rows(read_raw(spark, str(tmp_path), NAV_HISTORY))] == [
        1,
        2,
    ]


def test_read_raw_supports_additional_date_formats(spark, tmp_path):
    (tmp_path / "nav_history.csv").write_text(
        "amfi_code,date,nav\n1,05/01/2024,1\n1,2024-01-06,1\n1,30/02/2024,1\n"
    )
    raw_df = read_raw(
        spark, str(tmp_path), NAV_HISTORY, CsvOptions(date_layouts=["dd/MM/yyyy"])
    )
    assert [date for _, date in rows(raw_df, "arrival_no", "date")] == [
        "2024-01-05",
        "2024-01-06",
        "30/02/2024",
    ]
    with pytest.raises(ValueError, match="dd MMM yy"):
        read_raw(
            spark, str(tmp_path), NAV_HISTORY, CsvOptions(date_layouts=["dd MMM yy"])
        )


def test_read_raw_raises_on_missing_column_or_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path), NAV_HISTORY)
    (tmp_path / "nav_history.csv").write_text("amfi_code,date\n1,2024-01-01\n")
    with pytest.raises(MissingColumnsError, match="columns nav"):
        read_raw(spark, str(tmp_path), NAV_HISTORY)
    create_small_df(
        spark, [(1, math.pi)], "arrival_no bigint, nav double"
    ).write.parquet(f"{tmp_path}/nav_history.parquet")
    with pytest.raises(MissingColumnsError, match="amfi_code, date"):
        read_raw(spark, str(tmp_path), NAV_HISTORY)


def parse_with_stdlib_csv(files: list[tuple[int, str | None]]) -> list[tuple]:
    null_values = [None] * len(TRANSACTIONS.columns)
    expected = []
    for file_id, text in files:
        reader = csv.reader(
            io.StringIO((text or "").removeprefix(chr(0xFEFF)), newline="")
        )
        header, *records = list(filter(None, reader)) or [[]]
        if any(header.count(name) != 1 for name in TRANSACTIONS.columns):
            expected.append((file_id, 0, "bad_header", *null_values))
            continue
        for record_no, fields in enumerate(records, 1):
            if len(fields) == len(header):
                values = [fields[header.index(name)] for name in TRANSACTIONS.columns]
                values = [
                    None if value in MISSING_TOKENS else value for value in values
                ]
                expected.append((file_id, record_no, "ok", *values))
            else:
                expected.append((file_id, record_no, "bad_record", *null_values))
    return expected


def read_file_records(spark, input_dir):
    files_df = transaction_files.read_files(spark, str(input_dir))
    return transaction_files.get_file_records(
        transaction_files.parse_file_lines(files_df)
    )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_landed_file_parsing_matches_stdlib_csv(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    files = (
        connect_duckdb(input_dir)
        .execute("SELECT DISTINCT file_id, csv_text FROM transaction_files")
        .fetchall()
    )
    assert_rows_equal(read_file_records(spark, input_dir), parse_with_stdlib_csv(files))


def test_csv_directory_and_table_yield_same_records(spark, tmp_path):
    texts = [
        chr(0xFEFF)
        + csv_text([transaction(city='a "b",\r\nc' * 9000)], quoting=csv.QUOTE_ALL),
        csv_text([transaction()], [*TRANSACTIONS.columns, "city"]),
        csv_text([transaction(city="five inch")]).replace(" inch", '"') + '\n \n""\n',
        chr(0xFEFF) + "\r\n" + csv_text([transaction()]),
    ]
    write_table(
        tmp_path / "table",
        "transaction_files",
        [make_landed_file(n, text) for n, text in enumerate(texts)],
    )
    for file_index, text in enumerate(texts):
        (tmp_path / f"desk{file_index}.csv").write_bytes(text.encode())
    table_records_df = read_file_records(spark, tmp_path / "table")
    assert_rows_equal(table_records_df, parse_with_stdlib_csv(list(enumerate(texts))))
    assert_rows_equal(
        read_file_records(spark, tmp_path).drop("file_id"),
        table_records_df.drop("file_id"),
    )


def load_checked_responses(spark, data_dir, responses):
    write_table(data_dir, "nav_payloads", responses)
    return price_responses.validate_responses(
        price_responses.read_responses(spark, str(data_dir))
    )


def test_response_validation_assigns_first_matching_status(spark, tmp_path):
    valid_body = '{"data": [{"date": null}, 7, {"nav": 1}]}'
    expected_by_body = {
        valid_body: ("ok", 3),
        f" {valid_body}\n": ("ok", 3),
        '{"a": 1, "a": 2, "data": []}': ("empty_list", 0),
        '{"data": [{"date": "x", "NAV": 1}, ["nav"]]}': ("missing_field", 2),
    }
    expected_by_body |= dict.fromkeys(
        ["{}", "null", f"[{valid_body}]", '{"data": "[]"}', '{"Data": []}'],
        ("no_data_list", None),
    )
    expected_by_body |= dict.fromkeys(
        [
            None,
            "",
            valid_body[:-1],
            valid_body + "x",
            valid_body * 2,
            "{'data': []}",
            "[NaN]",
        ],
        ("bad_json", None),
    )
    responses = [
        make_response(n, 1, 0, body) for n, body in enumerate(expected_by_body)
    ]
    responses += [
        make_response(100, 1, 0, valid_body, None),
        make_response(101, 1, 0, valid_body, 400),
        make_response(101, 1, 0, valid_body, 400),
    ]
    actual = rows(
        price_responses.summarise_response_status(
            load_checked_responses(spark, tmp_path, responses)
        )
    )
    assert [row[2:] for row in actual] == [
        *expected_by_body.values(),
        ("no_response", None),
        ("http_error", None),
    ]


def test_response_records_preserve_raw_value_text(spark, tmp_path):
    body = r'{"data": [{"date": " x ", "nav": 25.70680}, 5, {"date": "\ud800", "nav": [1e2, {"a": true}]}]}'
    records_df = price_responses.explode_response_records(
        load_checked_responses(spark, tmp_path, [make_response(1, 1, 0, body)])
    )
    expected = [(1, " x ", "25.70680"), (2, None, None), (3, "?", '[1e2,{"a":true}]')]
    assert rows(records_df, "record_no", "date", "nav") == expected
