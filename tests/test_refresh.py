"""Test the batch jobs end to end, through the CLI and across interrupted runs."""

import csv
from pathlib import Path

import pytest

from navforge import cli, datasets
from navforge.plans import analytics
from tests.builders import prices
from tests.support import rows, stop


def read_csv_records(folder: Path) -> list[dict]:
    contents = [part.read_bytes().decode() for part in folder.glob("*.csv")]
    return [
        record
        for text in contents
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


@pytest.mark.parametrize(
    "command", ["report", "analyse", "ingest-prices", "stream-responses", "load"]
)
def test_missing_input_dir_exits_before_writing_output(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="nowhere"):
        cli.main([command, f"{tmp_path}/nowhere", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_rejected_file_keeps_previous_output_while_other_files_are_cleaned(
    spark, tmp_path
):
    def prepare_clean_command(batch_name: str, **csv_bodies: str) -> list[str]:
        (tmp_path / batch_name).mkdir()
        for dataset in datasets.DATASETS:
            (tmp_path / f"{batch_name}/{dataset.name}.csv").write_text(
                f"{','.join(dataset.columns)}\n{csv_bodies.get(dataset.name, '')}"
            )
        return ["clean", f"{tmp_path}/{batch_name}", f"{tmp_path}/cleaned"]

    cli.main(
        prepare_clean_command("first", fund_master="1", nav_history="1,2024-01-01,10")
    )
    with pytest.raises(
        SystemExit, match="fund_master.csv is refused: broken_quote in record 2"
    ):
        cli.main(
            prepare_clean_command(
                "second",
                fund_master='2\n3,"Open',
                nav_history="1,2024-01-02,11\n2,2024-01-02,12",
            )
        )
    assert [
        fund["amfi_code"] for fund in read_csv_records(tmp_path / "cleaned/fund_master")
    ] == ["1"]
    assert [
        price["nav"] for price in read_csv_records(tmp_path / "cleaned/nav_history")
    ] == ["11.0"]
    assert [
        file["dataset"] for file in read_csv_records(tmp_path / "cleaned/refused_files")
    ] == ["fund_master"]


def test_export_returns_rejects_non_null_return_on_first_day(spark, tmp_path):
    invalid_df = prices(spark, {1: [5, 6]}).selectExpr("*", "0.2D AS daily_return")
    with pytest.raises(ValueError, match="first day"):
        analytics.export_returns(invalid_df, str(tmp_path))
