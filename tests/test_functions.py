import datetime
import itertools
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct

from navforge.functions import classes, dates, money, parsing, text
from navforge.runtime import create_small_df
from tests.support import rows


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to the given values and collects the results."""

    def evaluate(column_fn, values, sql_type="string"):
        df = create_small_df(spark, [(value,) for value in values], f"value {sql_type}")
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_strip_text_trims_only_unicode_whitespace(apply):
    ideographic_space = chr(0x3000)
    zero_width_space = chr(0x200B)
    inputs = [
        " a b ",
        "\t\xa0a\n",
        f"{ideographic_space}a",
        f"{zero_width_space}a",
        " \xa0",
        "",
        None,
    ]
    assert apply(text.strip_text, inputs) == [
        "a b",
        "a",
        "a",
        f"{zero_width_space}a",
        None,
        None,
        None,
    ]


def test_short_label_counts_code_points(apply):
    assert apply(text.short_label, ["𝔘" * 25, "𝔘" * 26, None]) == [
        "𝔘" * 25,
        "𝔘" * 25 + "...",
        None,
    ]
    assert apply(lambda name: text.short_label(name, 20, always=True), ["Brief"]) == [
        "Brief..."
    ]


def test_format_metric(apply):
    assert apply(
        lambda value: text.format_metric("Alpha", value, True),
        [0.075, -12.3456],
        "double",
    ) == [
        "Alpha 7.50%",
        "Alpha -1234.56%",
    ]


def test_parse_number_accepts_only_finite_decimal_strings(apply):
    valid = {" 12 ": 12.0, "5.": 5.0, ".5": 0.5, "-5e3": -5000.0, "\xa0+1E-2\t": 0.01}
    invalid = [
        "1,000",
        "1d",
        "1f",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "e5",
        "1 2",
        "१२",
        "",
        None,
    ]
    invalid += ["1.2.3", "--", "-", "1-2", "-.", "0x1p3", "9" * 400]
    assert apply(parsing.parse_number, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parse_integer_is_exact_over_the_whole_range(apply):
    expected = {
        "101.0": 101,
        "1e2": 100,
        "3.5": None,
        "1e-30": None,
        "x": None,
        str(2**63): None,
    }
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        f"{2**53 + 1}.0": 2**53 + 1,
        f"{2**53}.5": None,
    }
    assert apply(parsing.parse_integer, expected) == list(expected.values())
    assert apply(
        lambda value: parsing.parse_integer(value, "int"), [str(2**31 - 1), str(2**31)]
    ) == [2**31 - 1, None]


def test_parse_date_matches_strict_parser_on_corrupted_dates(apply):
    # Generate synthetic corruptions by replacing every pair of characters in a valid date.
    inputs = [
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2023-02-29",
        "2024-01-05 00:00:00",
        "20240105",
        "+024-01-05",
    ]
    for indices in itertools.combinations(range(10), 2):
        for characters in itertools.product(
            ["0", "3", "-", "+", " ", "T", "\n", "é", ""], repeat=2
        ):
            replacements = dict(zip(indices, characters))
            inputs.append(
                "".join(
                    replacements.get(index, char)
                    for index, char in enumerate("2024-02-29")
                )
            )

    def parse_strict(value: str) -> datetime.date | None:
        try:
            return (
                datetime.date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        except ValueError:
            return None

    assert apply(parsing.parse_date, inputs) == list(map(parse_strict, inputs))


def test_parse_date_tries_each_format(apply):
    inputs = ["16-01-2026", "2026-01-16", "30-02-2026", "1-1-2026", "01-01-0000"]
    parsed = apply(
        lambda value: parsing.parse_date(value, "dd-MM-yyyy", parsing.ISO_DATE), inputs
    )
    assert parsed == [datetime.date(2026, 1, 16)] * 2 + [None] * 3


def test_normalize_month(apply):
    inputs = ["2024-03", "2024-03-15", "2024-13", "2024-02-30", "2024-3", "Total", None]
    assert apply(parsing.normalize_month, inputs) == ["2024-03", "2024-03"] + [None] * 5


def test_date_parts_week_starts_on_monday(apply):
    parts = apply(
        lambda date: struct(*dates.date_parts(date)),
        [datetime.date(2024, 1, 6)],
        "date",
    )
    assert parts == [(2024, 1, 1, 6, 5, 1, "January")]


def test_years_before_clamps_leap_day_to_february_28(apply):
    inputs = [datetime.date(2024, 2, 29), datetime.date(2025, 2, 28)]
    expected = [datetime.date(2023, 2, 28), datetime.date(2024, 2, 28)]
    assert apply(lambda date: dates.years_before(date, 1), inputs, "date") == expected


def test_round_half_even(apply):
    assert apply(
        lambda value: money.round_half_even(value, 2), [42.125, 1.015, None], "double"
    ) == [42.12, 1.01, None]


def test_format_decimal_avoids_scientific_notation(apply):
    formatted = apply(
        lambda _: money.format_decimal("value", 4), [0.0005, 1.5, 25e6, None], "double"
    )
    assert formatted == ["0.0005", "1.5", "25000000.0000", None]


def test_exact_aggregates_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 8), rng.randint(0, 6))
            for _ in range(size)
        ]
        for size in rng.choices([1, 2, 4, 50], k=300)
    ]
    groups += [
        [0.1, 0.2],
        [1.005],
        [2.67, 2.68],
        [-2.67, -2.68],
        [123456789012.34, 0.01],
    ]
    df = create_small_df(
        spark,
        [(key, value) for key, values in enumerate(groups) for value in values],
        "k int, v double",
    )
    expected = []
    for key, values in enumerate(groups):
        total = sum(Decimal(repr(value)) for value in values)
        expected.append(
            (
                key,
                float(total),
                float((total / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)),
            )
        )
    assert (
        rows(
            df.repartition(5)
            .groupBy("k")
            .agg(money.exact_sum("v"), money.exact_mean("v", 2))
        )
        == expected
    )


def test_exact_aggregates_preserve_large_values_and_nulls(spark):
    df = create_small_df(spark, [(1, 1e300), (1, 1.0), (2, None)], "k int, v double")
    totals_df = df.groupBy("k").agg(money.exact_sum("v", 2), money.exact_mean("v", 2))
    assert rows(totals_df) == [(1, 1e300, 5e299), (2, None, None)]


def test_exact_difference_matches_decimal_arithmetic(spark):
    df = create_small_df(
        spark, [(0.3, 0.1), (1e300, 1.0), (None, 1.0)], "a double, b double"
    )
    assert rows(df.select(money.exact_difference("a", "b"))) == [
        (None,),
        (0.2,),
        (1e300,),
    ]


def test_unknown_transaction_types_and_kyc_statuses_fall_back_to_defaults(apply):
    assert apply(classes.normalize_transaction_type, ["lumpsum", "switch", None]) == [
        "LUMPSUM",
        "SIP",
        "SIP",
    ]
    assert apply(classes.normalize_kyc, ["Verified", "verified", None]) == [
        "Verified",
        "Pending",
        "Pending",
    ]


def test_performance_category_uses_first_matching_rule(apply):
    inputs = [
        ["Debt", "Large Cap"],
        ["Hybrid", "Mid Cap"],
        ["Hybrid", None],
        [None, "Large & Mid Cap"],
    ]
    actual = apply(
        lambda pair: classes.performance_category(pair[0], pair[1]),
        inputs,
        "array<string>",
    )
    assert actual == ["Debt", "Mid Cap", "Hybrid", "Equity (Other)"]


def test_grade_thresholds(apply):
    scores = [90, 89.999, 80, 70, 60, 59.999, None]
    assert apply(classes.grade, scores, "double") == [
        "A+",
        "A",
        "A",
        "B+",
        "B",
        "C",
        "C",
    ]
