import numpy as np
import pytest

from navforge.llm import queries
from navforge.llm.quality import (
    QualityModel,
    drop_low_quality,
    dual_coordinate_descent,
    log_count_ratios,
)
from navforge.llm.selection import sample_labelled_docs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def corrupt_text(seed, text):
    """Return a deliberately corrupted version of ``text`` for use as synthetic test data."""
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 40,
    ][seed % 3]


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(
        [np.array(row) for row in ([0, 1], [0, 2], [1])], np.array([1, 1, -1]), size=4
    )
    assert ratios == pytest.approx(
        [np.log(3 / 5 / (1 / 3)), np.log(2 / 5 / (2 / 3)), 0, 0]
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.random((80, 6)) < 0.5
    scale = rng.normal(size=6)
    targets = np.sign(features @ scale + rng.normal(size=80))
    weights, bias = dual_coordinate_descent(
        list(map(np.flatnonzero, features)), scale, targets, 1.0, tolerance=1e-6
    )
    normalized = (
        features
        * scale
        / np.maximum(np.linalg.norm(features * scale, axis=1, keepdims=True), 1e-12)
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - targets * (normalized @ params[:-1] + params[-1]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution + step) > objective(solution) - 1e-5
        for step in rng.normal(size=(500, 7)) / 50
    )


def test_model_generalizes_to_unseen_vocabulary_and_scores_edge_cases(spark):
    training_rows = [
        (
            seed,
            (
                generate_text(seed, 60)
                if seed % 2
                else corrupt_text(seed, generate_text(seed, 60))
            ),
        )
        for seed in range(100, 220)
    ]
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(220)])
    model = QualityModel.fit(
        with_conflicting_columns(
            make_documents_df(spark, training_rows + EDGE_CASE_ROWS)
        ),
        labels_df,
    )
    unseen_texts = [
        generate_text(seed, 80, "zy xo qua wib jef fuz og hap") for seed in range(9)
    ] + [generate_text(9, 150_000)]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(unseen_texts),
            *((-1, corrupt_text(*item)) for item in enumerate(unseen_texts)),
        ],
    )
    assert rows(
        drop_low_quality(with_conflicting_columns(docs_df), model), "doc_id"
    ) == list(zip(range(10)))
    scores = [
        score
        for (score,) in rows(
            make_documents_df(spark, EDGE_CASE_ROWS).select(model.score())
        )
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(
    ("marks", "kept"), [([], True), ([(3, 1), (4, 1)], True), ([(3, 0)], False)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, marks, kept):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert drop_low_quality(
        docs_df, QualityModel.fit(docs_df, labels(spark, marks))
    ).count() == kept * len(EDGE_CASE_ROWS)


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    labels_df = labels(
        spark,
        [
            (0, 1),
            (-5, 0),
            (-5, 0),
            (3, 0),
            (3, 1),
            (4, None),
            (5, 7),
            (None, 1),
            (999, 1),
        ],
    )
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert rows(sample_labelled_docs(docs_df, labels_df, 10)) == [
        (-5, 0, "a repeated row of text"),
        (0, 1, ""),
    ]
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1


def test_held_out_accuracy(spark, small_dir):
    scored_df = queries.quality_scores(spark, small_dir).join(
        queries.read_table(spark, small_dir, "labels"), "doc_id"
    )
    outcomes = rows(scored_df.filter("held_out"), "quality", "predicted")
    assert all(
        np.mean(
            [predicted == label for label, predicted in outcomes if label == target]
        )
        > 0.9
        for target in (0, 1)
    )
