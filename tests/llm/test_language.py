import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from navforge.llm import queries
from navforge.llm.kneser_ney import (
    CharacterModels,
    count_ngrams,
    extract_ngrams,
    symbol_table,
)
from navforge.llm.language import LanguageIdentifier
from navforge.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

SYLLABLES = {
    "aa": "ta ri mo ne lu sa ko ve",
    "bb": "sch ung ei ter ä ri ne",
    "cc": "да не ко ры ст",
}
TRAINING_TEXTS = ["The cat, the HAT.", "that hat", "", "a cat at that"]


def make_labeled_df(spark, records):
    return create_small_df(spark, records, "lang string, text string")


def reference_ngrams(text):
    letters = "".join(
        character if character.isalpha() else " " for character in text.lower()
    )
    padded = f"\0\0 {' '.join(letters.split())} "
    return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]


def reference_probability(ngram, counts):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def fit_models(spark, max_entries):
    return CharacterModels.fit(
        count_ngrams(
            make_labeled_df(spark, [("en", text) for text in TRAINING_TEXTS]), "lang"
        ),
        max_entries,
    )


@pytest.mark.parametrize("max_entries", [1000, 28])
def test_cross_entropy_matches_reference_kneser_ney(spark, max_entries):
    counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in reference_ngrams(text)
    )
    texts = ["", "  the chat!", "Zürich", "12", "a", "at a cat"]
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(ngram, counts))
                for ngram in reference_ngrams(text)
            ]
        )
        for text in texts
    ]
    entropies, _ = fit_models(spark, max_entries).cross_entropies(
        pa.array(texts), symbol_table()
    )
    assert entropies[0] == pytest.approx(expected, rel=1e-5)


def test_model_exceeding_max_entries_is_stored_unpruned_and_sums_to_one(spark):
    models = fit_models(spark, 28)
    observed_ngrams = {
        ngram[start:]
        for text in TRAINING_TEXTS
        for ngram in reference_ngrams(text)
        for start in range(4)
    }
    assert (
        not models.tables
        and models.stored.filter("NOT is_context").count() == len(observed_ngrams) > 28
    )
    for ngram in extract_ngrams(pa.array(["that xat"]), symbol_table())[0]:
        assert models.probabilities(
            ngram >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
        ).sum() == pytest.approx(1)


def test_max_entries_does_not_affect_results(spark):
    train_records = [
        (lang, generate_text(seed, 5 + seed % 20, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(500)
    ]
    test_records = [
        (100 + seed, generate_text(seed, 30, syllables))
        for syllables in SYLLABLES.values()
        for seed in range(20)
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *test_records, (99, generate_text(0, 200_000))], 5
        )
    )
    collected, stored = (
        LanguageIdentifier.fit(make_labeled_df(spark, train_records), max_entries=limit)
        for limit in (10**6, 100)
    )
    assert rows(stored.identify(docs)) == rows(collected.identify(docs))
    assert np.isfinite(stored.tolerated).all() and list(stored.tolerated) == list(
        collected.tolerated
    )
    assert stored.identify(docs).dtypes == collected.identify(docs).dtypes
    assert stored.identify(make_documents_df(spark, [])).collect() == []


def test_identifies_known_languages_and_rejects_unknown_language(spark):
    train_records = [
        (lang, generate_text(seed, 5 + seed % 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(1500)
    ]
    edge_cases = [(None, "no language"), ("aa", None), ("rare", "qqq")]
    identifier = LanguageIdentifier.fit(
        with_conflicting_columns(make_labeled_df(spark, train_records + edge_cases))
    )
    syllables_by_lang = SYLLABLES | {"unknown": "tor mil nev kal sur"}
    test_records = [
        (lang, generate_text(seed, 30, syllables))
        for lang, syllables in syllables_by_lang.items()
        for seed in range(2000, 2100)
    ]
    predictions = identifier.identify(
        make_labeled_df(
            spark, [*test_records, ("aa", generate_text(0, 200_000, SYLLABLES["aa"]))]
        )
    ).collect()
    known_lang_rows = [row for row in predictions if row.lang in SYLLABLES]
    assert (
        all(row.language == row.lang for row in known_lang_rows)
        and np.mean([row.rejected for row in known_lang_rows]) < 0.06
    )
    assert all(row.rejected for row in predictions if row.lang == "unknown")

    predictions = identifier.identify(
        with_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (9, "12 🙂 ́")])
        )
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        (row.language == "und") != any(map(str.isalpha, row.text or ""))
        for row in predictions
    )


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(make_labeled_df(spark, []))
    assert rows(identifier.identify(make_documents_df(spark, [(1, "word")]))) == [
        (1, "word", "und", None, 0, True)
    ]


def test_held_out_accuracy(spark, small_dir):
    predictions = queries.predicted_languages(spark, small_dir).join(
        queries.read_table(spark, small_dir), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in predictions.filter("held_out").collect()
            ]
        )
        > 0.98
    )
