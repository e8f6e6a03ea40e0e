"""Tests for the disk, shuffle and memory footprint of the jobs. All inputs are synthetic."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from navforge import runtime
from navforge.datasets import NAV_HISTORY
from navforge.market import Market
from navforge.models import xirr
from navforge.operators import diversifiers, risk, statements
from navforge.plans.analytics import export_returns
from navforge.queries import get_query_catalog
from navforge.sources import price_responses
from tests.builders import day, prices, make_response, write_raw_tables
from tests.support import Stop, assert_matches_sql, assert_rows_equal, rows


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    """Redirect the shared scratch directory to ``tmp_path`` and return it."""
    monkeypatch.setattr(
        runtime,
        "shared_folder",
        lambda spark, original=runtime.shared_folder: original(spark) and tmp_path,
    )
    return tmp_path


def test_temporary_tables_cleans_up_only_its_own_directory_on_error(spark, shared):
    (shared / "other").write_text("kept")
    with pytest.raises(Stop), runtime.temporary_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        raise Stop
    assert [path.name for path in shared.iterdir()] == ["other"]


def test_export_returns_reports_invalid_return_count(spark, tmp_path):
    returns_df = prices(spark, {1: [1, 2, 1, 1, 2], 2: [2, 2, 1]}).selectExpr(
        "*", "nullif(nav, 1) AS daily_return"
    )
    with pytest.raises(ValueError, match="^4 returns"):
        export_returns(returns_df, str(tmp_path))


def test_statements_avoid_shuffle_by_month_and_are_independent_of_sharding(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(statements, "MONTHS_PER_SHARD", 2000)
    monkeypatch.setattr(runtime, "INPUT_BYTES_PER_TASK", 8000)
    market = Market(spark, tiny_dir)
    result_df = statements.build_monthly_statements(
        market.transactions, market.prices, market.funds
    )
    result_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(.*month_date", capsys.readouterr().out
    )
    assert_matches_sql(result_df, "investor_statements", tiny_dir)


@pytest.fixture
def many_tasks(spark) -> int:
    """Return a task count above the session's default parallelism and shuffle partition count."""
    return (
        max(
            spark.sparkContext.defaultParallelism, runtime.get_shuffle_partitions(spark)
        )
        + 5
    )


@pytest.fixture
def wide_dir(tmp_path, monkeypatch, many_tasks) -> str:
    """Write a market dataset whose NAV history requires ``many_tasks`` tasks and return its directory."""
    funds = [{"amfi_code": code} for code in range(20 * many_tasks)]
    history = [
        fund | {"date": str(day(n)), "nav": 10.0 + n}
        for fund in funds
        for n in range(4)
    ]
    data_dir = write_raw_tables(
        tmp_path / "wide märket", fund_master=funds, nav_history=history
    )
    size_bytes = Path(data_dir, "nav_history.parquet/part-0.parquet").stat().st_size
    monkeypatch.setattr(
        runtime, "INPUT_BYTES_PER_TASK", size_bytes / (many_tasks - 0.5)
    )
    return data_dir


def test_rolling_risk_scales_partitions_with_input_size(spark, wide_dir, many_tasks):
    risk_df = risk.rolling_risk(Market(spark, wide_dir).prices, period=2)
    partition_sizes = dict(rows(risk_df.groupBy(spark_partition_id()).count()))
    assert (
        len(partition_sizes) == many_tasks
        and sum(partition_sizes.values()) == 2 * 20 * many_tasks
    )


def test_batch_validation_peak_memory_is_below_response_body_size():
    typical_response = make_response(1, 1, 0, [(day(n), 10 + n) for n in range(100)])
    large_response = make_response(2, 1, 0, [(day(n), 10) for n in range(8000)])
    batch = pa.RecordBatch.from_pylist(
        [large_response, make_response(3, 1, 0, None), *[typical_response] * 2500]
    )
    tracemalloc.start()
    record_counts = [
        chunk["records"].value_lengths()
        for chunk in price_responses._validate_batches(iter([batch]))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert pa.concat_arrays(record_counts).to_pylist() == [8000, None, *[100] * 2500]
    assert peak_bytes < batch["body"].nbytes


def test_tile_peak_memory_stays_bounded_as_fund_count_grows():
    def measure_peak_memory(num_funds: int) -> int:
        returns = np.random.default_rng(1).normal(0, 0.01, (num_funds, 600))
        columns = {
            "amfi_code": np.arange(num_funds),
            "days": [np.arange(600)] * num_funds,
            "returns": list(returns),
        }
        tile = pa.table(
            columns
            | dict.fromkeys(["block", "left_block", "right_block"], [0] * num_funds)
        )
        tracemalloc.start()
        diversifiers._find_tile_candidates(3, 252, tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(3300) < 1.3 * measure_peak_memory(1100)


def test_xirr_is_independent_of_sharding_and_partitions_by_task_count(
    spark, tiny_dir, monkeypatch, capsys
):
    expected = rows(get_query_catalog()["investor_xirr"](spark, tiny_dir))
    monkeypatch.setattr(xirr, "TRANSACTIONS_PER_SHARD", 100)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(xirr, "task_count", lambda *_: num_tasks)
    result_df = get_query_catalog()["investor_xirr"](spark, tiny_dir)
    result_df.explain()
    assert re.search(
        rf"Exchange hashpartitioning\(amfi_code#\w+, shard#\w+, {num_tasks}\)",
        capsys.readouterr().out,
    )
    assert_rows_equal(result_df, expected)


def test_stable_sum_preserves_small_amounts_added_to_a_large_one(spark):
    amounts_df = spark.range(1001, numPartitions=1).selectExpr(
        "if(id = 0, 1e12D, 0.01D) AS amount"
    )
    assert rows(amounts_df.agg(statements._stable_sum(col("amount")))) == [(1e12 + 10,)]
