"""All addresses, numbers and credentials in this module are synthetic test data or published examples."""

import random
import re
from hashlib import sha256

import pytest

from navforge.llm import queries
from navforge.llm.checksums import passes_luhn, passes_mod_97, passes_verhoeff
from navforge.llm.pii import find_pii, mask_pii
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tests.support import rows


def by_plain_patterns(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind, candidate):
        digits = re.sub(r"\D", "", candidate)
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, 1)

    matches = [
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.mark.parametrize(
    ("test", "number"),
    [
        (passes_luhn, "4111111111111111"),
        (passes_mod_97, "GB82WEST12345698765432"),
        (passes_verhoeff, "1428570"),
    ],
)
def test_checksums_detect_all_single_digit_errors(test, number):
    positions = [pos for pos, character in enumerate(number) if character.isdigit()]
    variants = {
        f"{number[:pos]}{digit}{number[pos + 1 :]}"
        for pos in positions
        for digit in range(10)
    }
    assert list(filter(test, variants)) == [number]


def test_personal_data_spans_match_reference_regexes_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "@",
        ".",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "a",
        "b.c",
        "é🙂",
        "0",
        "25",
        "256",
        "1.2",
        "4111 1111",
        " example ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4000)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, spans in enumerate(map(by_plain_patterns, texts)):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join("%s:%d:%d" % span for span in spans).encode()
                ).hexdigest(),
            )
        )
    assert (
        rows(queries.personal_data_spans(spark, str(tmp_path)).drop("spans"))
        == expected
    )
    assert all(sum(row[column] for row in expected) > 20 for column in range(1, 5))


def test_mask_pii_applies_validators_and_context_rules(spark):
    cases = {
        "🙂 ann@mail.test, +44 20 7946 0958": "🙂 <EMAIL>, <PHONE>",
        "to GB82 WEST 1234 5698 7654 32 now": "to <IBAN> now",
        "to GB83WEST12345698765432 now": None,
        "call 202-555-0143": "call <LOCAL_PHONE>",
        "lot 202-555-0143": None,
        "SSN 078-05-1120": "SSN <SSN>",
        "order 078-05-1120": None,
        "Aadhaar 9999 4105 7058": "Aadhaar <AADHAAR>",
        "Aadhaar 9999 4105 7059": None,
        "PAN ABCPE1234F from 2001:db8::7 at 12:30:45": "PAN <TAX_ID> from <IPV6> at 12:30:45",
        "password=tr0ub4dor33 and token: something": "password=<CREDENTIAL> and token: something",
        "root@10.0.0.1!": "<EMAIL>!",
    }
    masked_df = mask_pii(make_documents_df(spark, enumerate([*cases, None])))
    assert rows(masked_df) == list(
        enumerate([*(masked or original for original, masked in cases.items()), None])
    )


def test_find_pii_handles_edge_cases_and_long_character_runs(spark):
    long_text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 5000}1.2.3.4 card 4111-1111-1111-1111 x@y.test"
    results = find_pii(
        with_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (99, long_text)])
        )
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS) + 1
    spans = [(span.kind, span.score) for row in results for span in row.spans]
    assert spans == [("ip", 0.7), ("card", 1.0), ("email", 0.85)]
    assert find_pii(make_documents_df(spark, [])).collect() == []
