"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from navforge.runtime import create_small_df

ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "It's they're  we'LL\n\n  'tis, I'd.  x 12,5. ",
    "İSTANBUL ÄÖÜ ß K 日本語のテキスト 🙂🙂 \U00020000 é",
    "a  b  c   d \x85e \x1c f\x00g 　",
    "<|endoftext|> ... !!! 1234567890",
]

# Covers ties, duplicate rows, one ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, "a repeated row of text"),
    (-5, "a repeated row of text"),
    (2**62, "the first under its id"),
    (2**62, "quite another with that id"),
    (None, "nobody named this document"),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, label int")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = "ids words count digest standing winner fingerprint root row n_words hit_words spans score label _route a.b"
    return docs.select("*", *(lit(f"own {name}").alias(name) for name in names.split()))


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ne lu sa ko ve din par est ul"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def extract_lowercase_words(
    text: str | None, pattern: str = ALPHANUMERIC_WORD_PATTERN
) -> list[str]:
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
