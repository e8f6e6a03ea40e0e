import random

import pytest

from navforge.llm import queries
from navforge.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    extract_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

OFFSETS = range(0, 1100, 23)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(5)

    def generate_random_text(max_words):
        return " ".join(
            rng.choices("abcdefghijklmnop", range(1, 17), k=rng.randint(1, max_words))
        )

    texts = [generate_random_text(40) for _ in range(150)]
    templates = [("some", generate_random_text(9)) for _ in range(25)]
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(0, max(len(words) - 6, 1), 6):
            for template_index, template_words in enumerate(
                set(template.split()) for _, template in templates
            ):
                if (
                    containment := len(template_words & set(words[start : start + 12]))
                    / len(template_words)
                ) >= threshold:
                    expected.append((doc_id, start, template_index, containment))
    result = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates, [], threshold, stride=6
    )
    matches = result.selectExpr("doc_id", "inline(matches)")
    assert len(expected) > 500 and rows(
        matches, "doc_id", "word", "template", "containment"
    ) == sort_rows(expected)


def test_report_matches_hand_computed_values(spark, tmp_path):
    texts = [
        "CC BY-NC, cc by nc and\nUnder the MIT License",
        "under the mit licensee; CC BY NCé; under the MİT license",
        "You may share it under the terms of the GNU Lesser\nGeneral Public License, either version 3 or later.",
        f"{generate_text(0, 100_030)} Permission is hereby granted, free of cost, to any person\nobtaining a copy of this "
        "software and related documentation files, to deal in the Software without restriction. All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(queries.license_labels(spark, str(tmp_path))) == [
        (0, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 11, 0, None, None, "", "", 0.0),
        (2, 19, 0, None, None, "", "lgpl-3", 1.0),
        (3, 100_060, 0, None, None, "", "all-rights-reserved,mit", 1.0),
        (4, 7, 1, 2, 2, "cc-by-nc", "cc-by-nc", 1.0),
        (5, 0, 0, None, None, "", "", 0.0),
    ]


def test_matches_templates_of_any_length_at_any_offset(spark):
    templates = [
        (f"own-{size}", " ".join(f"w{size}x{word}" for word in range(size)))
        for size in (3, 50, 72, 300)
    ]
    cases = [
        (label, f"{'filler ' * offset}{text}{' filler' * 600}")
        for label, text in templates
        for offset in OFFSETS
    ]
    result = scan_licenses(
        make_documents_df(spark, enumerate(text for _, text in cases)), templates
    )
    assert rows(result, "doc_id", "labels", "score") == [
        (doc_id, [label], 1.0) for doc_id, (label, _) in enumerate(cases)
    ]
    with pytest.raises(ValueError, match="does not fit"):
        scan_licenses(make_documents_df(spark, []), templates, stride=32)


def test_long_template_supersedes_short_template_only_when_nearby(spark):
    long_template = " ".join(f"w{word}" for word in range(100))
    texts = [
        f"{'filler ' * 250}{long_template}",
        f"{long_template}{' filler' * 300} w90 w91 w92",
    ]
    result = scan_licenses(
        make_documents_df(spark, enumerate(texts)),
        [("part", "w90 w91 w92"), ("whole", long_template)],
    )
    assert rows(result, "doc_id", "labels") == [(0, ["whole"]), (1, ["part", "whole"])]


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("Licensed under CC BY. Voici sa photo, nd", "cc-by"),
        ("sa nd. Licensed under CC BY-NC 4.0", "cc-by-nc"),
        ("Licensed under CC BY-SA", "cc-by-sa"),
        ("Licensed under CC BY-NC-ND", "cc-by-nc,cc-by-nd"),
        (f"all rights {'filler ' * 30} reserved", ""),
        (
            "under the terms of the GNU General Public License as published by the Free Software Foundation, "
            "either version 3",
            "gpl-3",
        ),
    ],
)
def test_short_notices_allow_insertions_but_ignore_unrelated_words(
    spark, notice, expected
):
    # The notices are synthetic test data.
    texts = [f"{'filler ' * offset}{notice}{' filler' * 70}" for offset in range(64)]
    result = scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    assert {",".join(row.labels) for row in result} == {expected}


def test_returns_one_result_per_edge_case_row(spark):
    records = [*EDGE_CASE_ROWS, *[(None, "all rights reserved")] * 2]
    result = scan_licenses(with_conflicting_columns(make_documents_df(spark, records)))
    expected = [
        (
            doc_id,
            len(extract_lowercase_words(text)),
            float(text == "all rights reserved"),
        )
        for doc_id, text in records
    ]
    assert rows(result, "doc_id", "n_words", "score") == sort_rows(expected)


def test_empty_documents_or_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert rows(
        scan_licenses(make_documents_df(spark, [(1, "cc by nc")]), templates=[]),
        "labels",
    ) == [(["cc-by-nc"],)]
