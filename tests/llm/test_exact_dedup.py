import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from navforge.llm import equivalent_sql, queries
from navforge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, sort_rows, rows

RECORDS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "a hot text" + " " * (doc_id % 3)) for doc_id in range(100, 400)),
    *[(101, "a hot text  ")] * 50,
    *((doc_id, generate_text(doc_id // 2, 5)) for doc_id in range(400, 600)),
    (None, "Two\twords"),
    (700, "two words"),
    (701, "Two words"),
    (702, generate_text(0, 200_000)),
    (703, generate_text(0, 200_000).replace(" ", "\r\n")),
]


def brute_force_dedup(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for members in map(sorted, groups.values()):
        yield from (
            (member[2], members[0][2], len(members), rank == 0)
            for rank, member in enumerate(members)
        )


@pytest.mark.parametrize("counters", [3, 10_000])
def test_keeps_longest_text_then_lowest_id_for_skewed_and_small_groups(spark, counters):
    docs = with_conflicting_columns(make_documents_df(spark, RECORDS, 4))
    expected = sort_rows(brute_force_dedup(RECORDS))
    assert rows(find_exact_duplicates(docs, counters).drop("digest")) == expected
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "own digest") for doc_id, *_, is_kept in expected if is_kept
    ]


def test_misra_gries_is_bounded_and_finds_all_heavy_hitters():
    rng = random.Random(1)
    values = [b"%d" % int(rng.paretovariate(0.4)) for _ in range(5000)]
    summary = misra_gries(
        (pa.array(values[start : start + 70]) for start in range(0, 5000, 70)),
        counters=20,
    )
    estimates = dict(zip(*summary.to_pydict().values()))
    assert 0 < len(estimates) <= 20
    assert all(
        0 <= count - estimates.get(value, 0) <= 5000 / 21
        for value, count in Counter(values).items()
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_equivalent_sql(spark, small_dir):
    expected = (
        connect_duckdb(small_dir)
        .execute(equivalent_sql.EXACT_DUPLICATE_GROUPS)
        .fetchall()
    )
    assert_rows_equal(queries.exact_duplicate_groups(spark, small_dir), expected)
