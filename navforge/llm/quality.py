"""Quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes ratios (Wang and Manning, 2012).

Features are n-grams of case-sensitive words and of word shapes. A word shape encodes the class of the first
character, trailing punctuation, bucketed length and whether the word repeats the previous one. This detects
all-caps text, symbol noise, navigation menus and keyword stuffing regardless of vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from navforge.llm.arrays import to_list_array, distinct, splitmix64, parent_indices
from navforge.llm.kernels import apply_text_kernel
from navforge.llm.selection import sample_labelled_docs
from navforge.llm.words import WHITE_SPACE, Words, run_hashes, build_word_translation

MAX_TRAINING_ROWS = 10_000
FEATURE_BITS = 20
WORD_NGRAM_ORDERS = (1, 2)
SHAPE_NGRAM_ORDERS = (1, 2, 3)

# A document on the SVM margin scores about 0.05 or 0.95.
_LOGIT_PER_MARGIN = 3.0
_MIN_DOCUMENT_FREQUENCY = 2
_WORD_TRANSLATION = build_word_translation(WHITE_SPACE, lower=False)


def _char_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_CHAR_CLASSES = np.array([_char_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier holding a log-count ratio and an SVM weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        cost: float = 1.0,
    ) -> "QualityModel":
        """Train on up to ``max_training_rows`` documents from ``sample_labelled_docs``; label 1 means high quality.

        Training runs in a single task, whose features take four bytes per distinct n-gram per document. Only the
        model is collected to the driver. ``cost`` trades off the hinge loss against the norm of the weights. With no
        labels every score is 0.5, and with labels from only one class every text is assigned to that class.
        """
        sample = sample_labelled_docs(docs, labels, max_training_rows)
        features = apply_text_kernel(
            lambda texts: to_list_array(*_extract_hashed_features(texts)), "array<int>"
        ).alias("features")
        examples = (
            sample.select("doc_id", "label", features)
            .repartition(1)
            .sortWithinPartitions("doc_id")
        )
        model = examples.mapInArrow(
            lambda batches: _train(batches, cost),
            "ratios binary, weights binary, bias double",
        )
        zeros = np.zeros(1 << FEATURE_BITS, np.float32)
        [(ratios, weights, bias)] = model.collect() or [(zeros, zeros, 0.0)]
        return cls(
            np.frombuffer(ratios, np.float32), np.frombuffer(weights, np.float32), bias
        )

    def score(self) -> Column:
        """Return the quality score of ``text`` in [0, 1], where 0.5 or above means high quality.

        A text with no words is scored by the bias alone.
        """
        return apply_text_kernel(self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        features, offsets = _extract_hashed_features(texts)
        text_idx = parent_indices(offsets)
        values = self.ratios.take(features)
        norms = np.sqrt(np.bincount(text_idx, values * values, len(texts)))
        margins = np.bincount(
            text_idx, values * self.weights.take(features), len(texts)
        ) / np.where(norms, norms, 1)
        return pa.array(
            (1 + np.tanh(_LOGIT_PER_MARGIN * (margins + self.bias) / 2)) / 2
        )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``."""
    return docs.filter(model.score() >= threshold)


def log_count_ratios(
    rows: list[np.ndarray], signs: np.ndarray, size: int
) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in positive versus negative rows.

    Features that occur in only one row get 0 to avoid overfitting. All ratios are 0 if either class is missing.
    """
    counts = np.zeros((2, size))
    ratios = np.zeros(size)
    for row, sign in zip(rows, signs):
        counts[int(sign > 0), row] += 1
    if len(set(signs)) == 2:
        is_frequent = counts.sum(axis=0) >= _MIN_DOCUMENT_FREQUENCY
        negative, positive = counts[:, is_frequent] + 1
        ratios[is_frequent] = np.log(positive / positive.sum()) - np.log(
            negative / negative.sum()
        )
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    scale: np.ndarray,
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Train an L2-regularised hinge-loss SVM (Hsieh et al., 2008) and return its weights and bias.

    Each row lists an example's feature indices. Feature values are taken from ``scale`` and L2-normalised, and a
    constant feature is added for the bias. Shrinking skips examples that lie well beyond the margin. The solver
    stops when a full pass finds no projected gradient above ``tolerance``.
    """
    rows = [row[scale[row] != 0] for row in rows]
    examples = [
        (scale[row] / (np.linalg.norm(scale[row]) or 1)).astype(np.float32)
        for row in rows
    ]
    weights = np.zeros(len(scale))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active = np.ones(len(rows), bool)
    while True:
        is_full_pass, max_violation = active.all(), 0.0
        for index in rng.permutation(np.flatnonzero(active)):
            row, values, sign, dual = (
                rows[index],
                examples[index],
                signs[index],
                duals[index],
            )
            gradient = sign * (weights.take(row) @ values + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                active[index] = abs(gradient) < 2 * tolerance
                continue
            max_violation = max(max_violation, abs(gradient))
            duals[index] = min(max(dual - gradient / (2 if len(row) else 1), 0), cost)
            delta = (duals[index] - dual) * sign
            weights[row] += delta * values
            bias += delta
        if max_violation <= tolerance:
            if is_full_pass:
                return weights, float(bias)
            active[:] = True


def _train(batches: Iterator[pa.RecordBatch], cost: float) -> Iterator[pa.RecordBatch]:
    """Train the model and yield one row of ``QualityModel`` fields, with the arrays serialised as bytes."""
    rows, labels = [], []
    for batch in batches:
        rows += [features.values.to_numpy() for features in batch["features"]]
        labels += batch["label"].tolist()
    signs = 2.0 * np.array(labels) - 1
    ratios = log_count_ratios(rows, signs, 1 << FEATURE_BITS)
    weights, bias = dual_coordinate_descent(rows, ratios, signs, cost)
    ratios, weights = (
        values.astype(np.float32).tobytes() for values in (ratios, weights)
    )
    yield pa.record_batch({"ratios": [ratios], "weights": [weights], "bias": [bias]})


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text as a flat array with per-text offsets."""
    words = Words.split(texts, _WORD_TRANSLATION)
    hashes = words.hashes()
    remaining = words.remaining()
    lengths = words.lengths()
    is_repeat = (hashes == np.roll(hashes, 1)) & (np.roll(remaining, 1) > 1)
    shape_bits = (2 * np.minimum(lengths // 4, 3) + is_repeat).astype(np.uint64)
    shapes = splitmix64(
        _CHAR_CLASSES[words.data[words.starts[:-1]]]
        | _CHAR_CLASSES[words.data[words.starts[1:] - 2]] << 8
        | shape_bits << 16
    )
    text_prefix = words.texts().astype(np.uint64) << FEATURE_BITS
    keys = [
        (text_prefix | splitmix64(run_hashes(symbols, order)) >> (64 - FEATURE_BITS))[
            remaining >= order
        ]
        for symbols, orders in (
            (hashes, WORD_NGRAM_ORDERS),
            (shapes, SHAPE_NGRAM_ORDERS),
        )
        for order in orders
    ]
    keys = distinct(
        np.concatenate(
            keys, dtype=np.min_scalar_type(len(texts) << FEATURE_BITS), casting="unsafe"
        )
    )
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=keys.dtype) << FEATURE_BITS
    )
    return (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), offsets
