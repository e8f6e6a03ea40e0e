import numpy as np
import pytest

from navforge.llm import decontamination, equivalent_sql, queries
from navforge.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from navforge.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    extract_lowercase_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, sort_rows, rows

QUESTION = (
    "Which of the twelve moons of Zorbia rises first in the winter of the long year"
)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"Tell me: {QUESTION}?"),
    (10, "TWO, words"),
    (11, None),
    (12, "?!"),
    (None, "ÄÖÜ ß"),
]
RECORDS = [
    *EDGE_CASE_ROWS,
    (20, f"Quiz. {QUESTION.upper().replace(' ', ' - ')}! The end"),
    (21, " ".join(QUESTION.split()[:9])),
    (22, " ".join(QUESTION.split()[9:])),
    (23, f"{generate_text(1, 60_000)} two words two words"),
    (24, "äöü ß"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id long, text string")


def brute_force_contamination(text):
    words = extract_lowercase_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_lowercase_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_bytes", [40, decontamination.MAX_BROADCAST_BYTES])
def test_matches_brute_force_with_single_or_multiple_broadcasts(spark, max_bytes):
    docs = with_conflicting_columns(make_documents_df(spark, RECORDS))
    result = find_contamination(
        docs,
        make_benchmark_df(spark, BENCHMARK_ITEMS * 2),
        max_broadcast_bytes=max_bytes,
    )
    expected = sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in RECORDS
    )
    assert rows(result, "doc_id", "n_words", "hit_words", "item_ids") == expected
    assert (20, 19, list(range(1, 17)), ["10", "9"]) in expected


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "run_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    result = find_contamination(
        make_documents_df(spark, RECORDS[:-2]), make_benchmark_df(spark)
    ).drop("text")
    assert rows(result) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in RECORDS[:-2]
    )


def test_removes_contaminated_documents_or_spans(spark):
    records = [
        (1, f"Né ici: {QUESTION}? Two  words."),
        (2, "two words"),
        (3, "Clean, é."),
        (4, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, records, 1))
    redacted_df = remove_contaminated_spans(docs, make_benchmark_df(spark))
    filtered_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert redacted_df.columns == filtered_df.columns == docs.columns
    assert rows(redacted_df, "doc_id", "text") == [
        (1, "Né ici: ."),
        (2, ""),
        *records[2:],
    ]
    assert rows(filtered_df) == rows(docs.filter("doc_id > 2"))


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )


def test_report_matches_equivalent_sql_and_avoids_shuffle(spark, tiny_dir):
    report = queries.benchmark_overlap(spark, tiny_dir)
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(
        report,
        connect_duckdb(tiny_dir).execute(equivalent_sql.BENCHMARK_OVERLAP).fetchall(),
    )
