"""Detection and masking of personally identifiable information (PII).

Each recogniser uses a regular expression to find non-overlapping candidate spans from left to right. A validator
accepts or rejects each candidate, and rejected spans are not rescanned. Context words near a valid span then raise or
lower its score. Email addresses, IPv4 addresses, card numbers of 14 to 19 digits and international phone numbers
score at least ``MIN_SCORE`` in any context. Spans of different kinds may overlap.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from navforge.llm.checksums import passes_luhn, passes_mod_97, passes_verhoeff
from navforge.llm.kernels import apply_text_kernel

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2

# Context words suggesting that a match is a non-personal identifier or a placeholder.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice serial tracking isbn example sample dummy".split()
)
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A PII match covering code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one ``kind`` of PII. If ``pattern`` has a capture group, that group is the span.

    ``hint`` is an RE2 prefilter that must match any text containing a match; it lets most texts skip the slower regex.
    ``leading`` lists the characters of a required prefix before the match. Extending the span backwards after matching
    keeps the search linear, whereas a pattern starting with that prefix would be quadratic on long words.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    supporting_words: str = ""
    is_valid: Callable[[str], bool] = bool
    leading: str = ""

    def find(self, text: str) -> Iterator[Span]:
        """Yield the spans that pass validation, with scores adjusted for context."""
        for start, end in self._proposals(text):
            if self.is_valid(text[start:end]):
                context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
                boost = (
                    SUPPORT if words.intersection(self.supporting_words.split()) else 0
                )
                penalty = DOUBT if words & _NEGATIVE_CONTEXT_WORDS else 0
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost - penalty, 1.0), 6),
                )

    def _proposals(self, text: str) -> Iterator[tuple[int, int]]:
        min_start = 0
        for match in re.finditer(self.pattern, text):
            start, end = match.span(match.lastindex or 0)
            if self.leading:
                start = min_start + len(text[min_start:start].rstrip(self.leading))
                if start == match.start():
                    min_start = start
                    continue
            min_start = end
            yield start, end


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_card_number(text: str) -> bool:
    return 14 <= len(_extract_digits(text)) <= 19 and passes_luhn(_extract_digits(text))


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax whatsapp telefon téléphone teléfono"
)
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv expiry karte carte tarjeta"
)

RECOGNISERS = (
    Recogniser(
        "email",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        hint="@",
        score=0.85,
        supporting_words="email mail mailto contact write courriel correo",
        leading="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}",
        hint=r"\.[0-9]+\.[0-9]",
        score=0.7,
        supporting_words="ip address host server client login",
        is_valid=_is_ipv4,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        r"(?:[0-9][ -]?){14}",
        0.8,
        _CARD_CONTEXT_WORDS,
        _is_card_number,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.85,
        supporting_words="iban account bank transfer konto compte cuenta",
        is_valid=lambda text: len(text.replace(" ", "")) >= 15
        and passes_mod_97(text.replace(" ", "")),
    ),
    Recogniser(
        "aadhaar",
        r"(?<![0-9] )\b[2-9][0-9]{3} ?[0-9]{4} ?[0-9]{4}\b(?! [0-9])",
        hint=r"(?:[0-9]{4} ?){3}",
        score=0.4,
        supporting_words="aadhaar aadhar uid uidai kyc",
        is_valid=lambda text: passes_verhoeff(_extract_digits(text)),
    ),
    Recogniser(
        "tax_id",
        r"\b[A-Z]{3}[ABCFGHJLPT][A-Z][0-9]{4}[A-Z]\b",
        "[A-Z]{5}[0-9]{4}",
        0.4,
        "pan tax kyc",
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"-[0-9]{2}-[0-9]{4}",
        score=0.5,
        supporting_words="ssn social security",
        is_valid=_is_social_security_number,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+-])(?<![0-9)][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.35,
        supporting_words=_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        hint=r":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        supporting_words="ip ipv address host server client",
        is_valid=_is_ipv6,
    ),
    Recogniser(
        "credential",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?([^\s"',;]{8,})""",
        hint="[=:]",
        score=0.65,
        is_valid=lambda text: bool(_extract_digits(text)),
    ),
    Recogniser(
        "credential",
        r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b",
        "AKIA|ghp_",
        0.8,
        "key token access",
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add ``spans``: every ``Span`` scoring at least ``min_score``, sorted by start and then by recogniser order."""

    def find_in_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "score": pa.float64(),
            }
        )
        return pa.array(_find_spans(texts, min_score, recognisers), pa.list_(span_type))

    return docs.withColumn(
        "spans",
        apply_text_kernel(
            find_in_batch,
            "array<struct<kind string, start long, end long, score double>>",
        ),
    )


def mask_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the first span's kind. Nulls are preserved.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    _mask_spans,
                    texts.tolist(),
                    _find_spans(texts, min_score, recognisers),
                )
            ),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), apply_text_kernel(mask_batch, "string"))
    )


def _find_spans(
    texts: pa.Array, min_score: float, recognisers: Sequence[Recogniser]
) -> list[list[Span]]:
    spans_by_text = [[] for _ in range(len(texts))]
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(f"(?:{r.hint})" for r in recognisers))
    )
    texts = texts.take(candidate_indices)
    for recogniser in recognisers:
        for i in np.flatnonzero(pc.match_substring_regex(texts, recogniser.hint)):
            spans_by_text[candidate_indices[i]] += [
                span
                for span in recogniser.find(texts[i].as_py())
                if span.score >= min_score
            ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
