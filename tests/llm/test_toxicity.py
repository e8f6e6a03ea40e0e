"""The insults in this module are synthetic test data."""

import random
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from navforge.llm import queries
from navforge.llm.levenshtein import Trie
from navforge.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

WORD_STRATEGY = st.text("abé🙂", max_size=7) | st.text("ab", max_size=5).map(
    lambda suffix: "c" * 27 + suffix
)


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def score_texts(spark, model, texts):
    return [
        score
        for _, score in rows(
            make_documents_df(spark, enumerate(texts), 1).select(
                "doc_id", model.score()
            )
        )
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        WORD_STRATEGY.filter(lambda term: 0 < len(term) < 30), st.integers(0, 2)
    ),
    st.lists(WORD_STRATEGY),
)
def test_trie_matches_exactly_the_terms_within_max_edit_distance(max_edits, words):
    pairs = [
        (i, j, edit_distance(word, term))
        for i, word in enumerate(words)
        for j, term in enumerate(max_edits)
    ]
    expected = [pair for pair in pairs if pair[2] <= list(max_edits.values())[pair[1]]]
    assert (
        sorted(zip(*Trie(max_edits).matches(pa.array(words, pa.string())))) == expected
    )


def test_flags_misspelled_abuse_but_not_quotations_or_ordinary_words(spark):
    model = ToxicityModel.from_terms(
        ["dunderhead", "trash", "oaf"], ordinary_words=["crash"]
    )
    abusive = [
        "You dunderhead!",
        "what a DUNDERHEAD",
        "such a dunderhed",
        "a dundrhed",
        "7r4$h",
        'one " tr@sh',
    ]
    harmless = [
        'He wrote "you dunderhead" there.',
        "Sie rief „trash“.",
        "the word oaf is rude",
        "a crash",
        "an oak",
    ]
    scores = score_texts(
        spark, model, [*abusive, f"{generate_text(0, 100_000)} oaf", *harmless]
    )
    assert [score >= 0.5 for score in scores] == [True] * 7 + [False] * 5
    assert scores[0] > scores[1] > scores[2] > scores[3]


def test_fit_learns_toxic_terms_and_similar_benign_words(spark):
    injected_words = ["glorpish", "snarfwit", "snarfwig", "", "", ""]
    records = [
        (
            seed,
            f"{generate_text(seed, 20)} {injected_words[seed % 6]} {generate_text(-seed, 20)}",
        )
        for seed in range(120, 300)
    ]
    records += [
        (6 * seed, f"bystander glorpish {generate_text(0, 30)}")
        for seed in range(100, 130)
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 6 < 2)) for doc_id, _ in records] + [(0, 1), (1, 0)],
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, records + EDGE_CASE_ROWS)
    )
    model = ToxicityModel.fit(docs_df, labels_df)
    assert sorted(model.terms) == ["glorpish", "snarfwit"]
    scores = score_texts(
        spark,
        model,
        ["ta glorpsh", "snarfwitt", "snarfwig", "bystander", '"glorpish"', None],
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert drop_toxic(docs_df, model).count() == 120 + len(EDGE_CASE_ROWS)


def test_fit_learns_entire_large_lexicon_without_spurious_terms(spark):
    rng = random.Random(3)
    insults = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(1300)}
    )
    injected_words = insults * 6 + [""] * 6 * len(insults)
    common_words = [
        "".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(20)
    ]
    records = [
        (doc_id, f"page{doc_id} {rng.choice(common_words)} {word}")
        for doc_id, word in enumerate(injected_words)
    ]
    labels_df = labels(
        spark, [(doc_id, int(bool(word))) for doc_id, word in enumerate(injected_words)]
    )
    model = ToxicityModel.fit(make_documents_df(spark, records), labels_df)
    assert sorted(model.terms) == insults
    assert (
        min(score_texts(spark, model, insults)) >= 0.5
        and max(score_texts(spark, model, common_words)) == 0
    )


def test_scores_are_zero_when_training_set_is_empty(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []), labels(spark, [(1, 1)]))
    assert score_texts(spark, model, ["anything", "", None]) == [0, 0, 0]
    assert (
        score_texts(spark, model, [None]) == [0] and score_texts(spark, model, []) == []
    )


def test_held_out_recall_and_precision(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    outcomes = rows(scored_df.filter("held_out"), "toxic", "predicted")
    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.9
    assert np.mean([label for label, predicted in outcomes if predicted]) > 0.9
