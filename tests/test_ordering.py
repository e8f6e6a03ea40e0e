"""Test row numbering, ranks and quantiles against pandas, with data split across many range partitions."""

import random

import numpy as np
import pandas as pd
import pytest

from navforge.operators import ordering
from navforge.runtime import create_small_df
from tests.support import assert_rows_equal, rows

SCHEMA = "id bigint, grp string, value double"

parametrize_group_size = pytest.mark.parametrize("group_size", [1000, 10**9])


@pytest.fixture(scope="module")
def records():
    """Return skewed groups in which a third of the values are tied, plus an all-null and a single-row group."""
    rng = random.Random(5)
    values = [
        rng.choice([0.0, -0.0, None, rng.gauss(0, 1), rng.randint(1, 9), 1e300])
        for _ in range(900)
    ]
    pairs = [(rng.choice("aaab"), value) for value in values] + [
        ("nulls", None),
        ("one", 4.0),
    ]
    return [(row_id, group, value) for row_id, (group, value) in enumerate(pairs)]


def nan_to_none(values: pd.Series) -> list:
    return [None if pd.isna(value) else value for value in values]


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("ranges", [1, 2, 13])
def test_row_numbers_are_consecutive_for_sparse_keys(spark, configure, ranges):
    configure({"spark.sql.shuffle.partitions": str(ranges)})
    keys = [
        -(2**63),
        *range(-(10**6), 10**6, 9973),
        *range(2**62, 2**62 + 100),
        2**63 - 1,
    ]
    df = create_small_df(spark, [(key,) for key in keys], "key bigint").repartition(4)
    assert rows(ordering.add_row_numbers(df, ["key"], "number", start=11)) == list(
        enumerate(keys, 11)
    )
    assert rows(ordering.add_row_numbers_by_key(df, "key", "number")) == list(
        enumerate(keys, 1)
    )


def test_row_numbers_follow_composite_key_with_skewed_first_column(spark):
    keys = sorted((0 if n % 3 else n, n * 7 % 101) for n in range(100))
    numbered = ordering.add_row_numbers(
        create_small_df(spark, keys, "a int, b int"), ["a", "b"], "number"
    )
    assert rows(numbered) == [
        (row_number, *key) for row_number, key in enumerate(keys, 1)
    ]


@parametrize_group_size
def test_ties_share_their_average_rank(spark, records, group_size):
    pdf = pd.DataFrame(records, columns=["id", "grp", "value"])
    ranked = ordering.with_percentile_rank(
        create_small_df(spark, records, SCHEMA), "value", ["grp"], group_size
    )
    assert rows(ranked, "id", "percentile") == list(
        enumerate(nan_to_none(pdf.groupby("grp").value.rank(pct=True)))
    )


@parametrize_group_size
def test_nulls_are_filled_with_group_median(spark, group_size):
    input_rows = [(n, "a", value) for n, value in enumerate([1, 2, 3, 10, None])] + [
        (5, "b", None)
    ]
    filled = ordering.fill_with_median(
        create_small_df(spark, input_rows, SCHEMA), "value", ["grp"], group_size
    )
    assert [value for *_, value in rows(filled)] == [1, 2, 3, 10, 2.5, None]


@parametrize_group_size
def test_group_quantiles_are_exact(spark, records, group_size):
    probabilities = [0.0, 0.03, 0.5, 0.71, 1.0]
    pdf = pd.DataFrame(records, columns=["id", "grp", "value"]).dropna()
    result = ordering.compute_group_quantiles(
        create_small_df(spark, records, SCHEMA),
        "value",
        probabilities,
        ["grp"],
        group_size,
    )
    expected = [
        (group, *np.quantile(values, probabilities))
        for group, values in pdf.groupby("grp").value
    ]
    assert_rows_equal(
        [(group, *quantiles) for group, quantiles in result.collect()], expected
    )


@pytest.mark.parametrize("count", [1, 2, 30_001])
def test_global_quantiles_are_exact(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 200)
    values = np.random.default_rng(1).standard_t(2, count) * (np.arange(count) % 3 < 2)
    df = create_small_df(
        spark, [(value,) for value in values], "value double"
    ).repartition(6)
    probabilities = [0.2501, 0.5, 0.7499]
    assert ordering.compute_global_quantiles(
        df, "value", probabilities, count
    ) == pytest.approx(np.quantile(values, probabilities), 1e-12)
