"""Test the properties that jobs need to handle large, skewed data, checked against Spark's executed plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from navforge import datasets
from navforge.market import Market
from navforge.operators import cleaning, metrics, ordering, risk, series
from navforge.operators.joins import join_lookup
from navforge.queries import reports
from navforge.runtime import materialize, shared_folder
from tests.builders import fund_codes, transaction, write_raw_tables
from tests.support import assert_rows_equal, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_report_prunes_unused_columns(spark, tiny_dir, final_plan, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        final_plan(reports.transactions_by_state(spark, tiny_dir)),
    )
    columns = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    assert columns == {"amfi_code", "transaction_date", "amount_inr", "state"}


@pytest.mark.parametrize(
    "operator",
    [
        metrics.cagr,
        metrics.max_drawdown,
        risk.rolling_risk,
        series.drawdown_episodes,
        series.daily_returns,
    ],
)
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["small master", "large master"]
)
def test_per_fund_operators_add_no_shuffle_after_cleaning(
    spark, tiny_dir, final_plan, configure, operator, settings
):
    configure(settings)
    baseline_plan = final_plan(Market(spark, tiny_dir).prices)
    plan = final_plan(operator(Market(spark, tiny_dir).prices))
    assert plan.count("Exchange hashpartitioning") == baseline_plan.count(
        "Exchange hashpartitioning"
    )
    assert not re.search("SinglePartition|Python|Union", plan)


def test_skewed_fund_is_deduplicated_before_partitioning_by_fund(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_ROWS_PER_FUND", 1000)
    raw = spark.range(30_000, numPartitions=6).selectExpr(
        "-id AS arrival_no",
        "if(id % 10 = 0, id % 70, 1) AS amfi_code",
        "string(date_add('2024-01-01', int(id % 23))) AS date",
        "double(id % 11) AS nav",
    )
    fund_master = fund_codes(spark, 1, 10, 20)
    assert cleaning._deduplicate_skewed_funds(raw).filter("amfi_code = 1").count() == 23
    assert_rows_equal(
        cleaning.clean_price_histories(raw, fund_master),
        cleaning.clean(raw, datasets.NAV_HISTORY, fund_master),
    )


def test_lookup_uses_skew_join_even_between_aggregations(spark, final_plan, configure):
    configure(
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"}
    )
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS v"
    )
    lookup = (
        spark.range(1000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("label"))
    )
    assert "skew=true" in final_plan(
        join_lookup(facts, lookup, "key").groupBy("key").agg(F.max("v"), F.max("label"))
    )


def test_audit_counts_and_ids_are_exact_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up failure after the task has produced its rows")

    market = Market(
        spark, write_raw_tables(tmp_path, investor_transactions=[transaction()] * 50)
    )
    raw = market.raw(datasets.TRANSACTIONS).repartition(3, "arrival_no")
    flaky_df = raw.mapInArrow(fail_first_attempt, raw.schema)
    cleaned, get_counts = cleaning.clean_with_audit(
        flaky_df, datasets.TRANSACTIONS, fund_codes(spark, 1)
    )
    cleaned.write.parquet(f"{tmp_path}/cleaned")
    assert (
        get_counts()["rows_in"]
        == get_counts()["rows_out"]
        == spark.read.parquet(f"{tmp_path}/cleaned").count()
        == 50
    )

    expected = list(enumerate(range(50), 1))
    assert (
        rows(
            ordering.add_row_numbers_by_key(flaky_df, "arrival_no", "id"),
            "id",
            "arrival_no",
        )
        == expected
    )
    assert (
        rows(
            ordering.add_row_numbers(flaky_df, ["arrival_no"], "id"), "id", "arrival_no"
        )
        == expected
    )


def test_materialize_writes_to_shared_storage_and_truncates_lineage(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/source")
    materialized = materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(0).write.mode("overwrite").parquet(f"{tmp_path}/source")
    assert materialized.count() == 5 and not materialized.storageLevel.useMemory


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
