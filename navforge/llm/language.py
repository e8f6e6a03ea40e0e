"""Language identification by selecting the character model with the lowest cross-entropy per symbol.

The best model can still be a poor fit, for example for a language missing from the training data. A holdout set is
therefore used to measure how far each language's texts deviate above its median cross-entropy. A text that deviates
more than nearly all holdout texts is rejected. The final models are then refitted on the full training set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    median,
    percentile,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from navforge.llm.arrays import to_struct_array
from navforge.llm.kernels import temp_column_name, sanitized_text, with_struct_fields
from navforge.llm.kneser_ney import CharacterModels, count_ngrams, symbol_table
from navforge.operators.joins import join_lookup
from navforge.runtime import materialize_as_parquet

UNDETERMINED = "und"
MAX_MODEL_ENTRIES = 4_000_000
FALSE_REJECTION_RATE = 0.01

_CALIBRATION_FOLDS = 16
_MIN_CALIBRATION_TEXTS = 20
# Cross-entropy noise shrinks with the square root of text length up to about this length. Beyond it, topic dominates.
_STABLE_ENTROPY_LENGTH = 500
# Adjacent symbols are strongly correlated, so log-likelihoods are scaled by this factor when comparing languages.
_EVIDENCE_PER_SYMBOL = 0.25


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with each language's median cross-entropy (``usual``) and deviation limit (``tolerated``)."""

    models: CharacterModels
    usual: np.ndarray
    tolerated: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        false_rejection_rate: float = FALSE_REJECTION_RATE,
        max_entries: int = MAX_MODEL_ENTRIES,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` of rows with a non-null ``lang``. Languages with too few texts get no deviation limit.

        Models with more than ``max_entries`` n-grams are joined to the texts instead of collected; scores are the same.
        """
        texts = docs.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), sanitized_text()
        )
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
        keyed_texts = texts.withColumn("part", concat(is_holdout.cast("int"), "lang"))
        counts = count_ngrams(keyed_texts, "part").selectExpr(
            "left(part, 1) = '1' AS held", "substr(part, 2) AS lang", "*"
        )
        counts = materialize_as_parquet(counts.drop("part"))
        calibration_models = CharacterModels.fit(
            counts.filter("NOT held").drop("held"), max_entries
        )
        calibration = _calibrate(
            calibration_models, texts.filter(is_holdout), false_rejection_rate
        )
        models = CharacterModels.fit(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            max_entries,
        )
        medians, limits = np.reshape(
            [calibration.get(lang, (0, np.inf)) for lang in models.languages], (-1, 2)
        ).T
        return cls(models, medians, limits)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted ``language``, its ``cross_entropy`` in bits per symbol, a ``score`` and ``rejected``.

        The score, from 0 to 1, is the language's probability among the trained languages, multiplied by a
        goodness-of-fit factor that is 0.5 at the calibrated limit. Texts scoring below 0.5 are rejected. Ties are
        broken by language name. A text with no letters, or any text if no languages were trained, is
        ``UNDETERMINED`` with score 0 and a null cross-entropy.
        """
        symbols = symbol_table()
        medians = self.usual
        limits = self.tolerated
        prediction_col = temp_column_name()
        schema = "language string, cross_entropy double, score double, rejected boolean"
        unknown = struct(lit(UNDETERMINED), lit(None), lit(0), lit(True)).cast(
            f"struct<{schema}>"
        )
        if not self.models.languages:
            return with_struct_fields(docs, unknown)

        def predict(models: CharacterModels, texts: pa.Array) -> pa.StructArray:
            return LanguageIdentifier(models, medians, limits)._judge(texts, symbols)

        prediction = when(col("text").rlike(r"\p{L}"), col(prediction_col)).otherwise(
            unknown
        )
        return with_struct_fields(
            self.models.apply(docs, prediction_col, predict, schema), prediction
        ).drop(prediction_col)

    def _judge(self, texts: pa.Array, symbols: np.ndarray) -> pa.StructArray:
        entropies, lengths = self.models.cross_entropies(texts, symbols)
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        probability = 1 / np.exp2(
            (min_entropy - entropies) * lengths * _EVIDENCE_PER_SYMBOL
        ).sum(axis=0)
        deviation = np.maximum(min_entropy - self.usual[best_index], 0) * np.sqrt(
            np.minimum(lengths, _STABLE_ENTROPY_LENGTH)
        )
        score = probability / (1 + (deviation / self.tolerated[best_index]) ** 4)
        language = pa.array(self.models.languages).take(best_index)
        return to_struct_array(
            language=language,
            cross_entropy=min_entropy,
            score=score,
            rejected=score < 0.5,
        )


def _calibrate(
    models: CharacterModels, texts: DataFrame, false_rejection_rate: float
) -> dict[str, tuple]:
    """Return the median cross-entropy and deviation limit for each language with enough holdout ``texts``."""
    entropies = _true_language_entropies(
        models, texts.filter(col("lang").isin(models.languages))
    )
    # Deduplicate so repeated texts count once, and round to bound the distinct values an exact percentile must hold.
    entropies = materialize_as_parquet(
        entropies.distinct().withColumn("entropy", F.round("entropy", 3))
    )
    medians = entropies.groupBy("lang").agg(
        median("entropy").alias("usual"), count("*").alias("texts")
    )
    deviation = F.round(
        (col("entropy") - col("usual"))
        * sqrt(least("length", lit(_STABLE_ENTROPY_LENGTH))),
        1,
    )
    limit = greatest(percentile(deviation, 1 - false_rejection_rate), lit(1.0))
    eligible = join_lookup(
        entropies, medians.filter(col("texts") >= _MIN_CALIBRATION_TEXTS), "lang"
    )
    return {
        row.lang: row[1:]
        for row in eligible.groupBy("lang", "usual").agg(limit).collect()
    }


def _true_language_entropies(models: CharacterModels, texts: DataFrame) -> DataFrame:
    symbols = symbol_table()

    def compute_entropies(
        models: CharacterModels, texts: pa.Array, languages: pa.Array
    ) -> pa.StructArray:
        entropies, lengths = models.cross_entropies(texts, symbols)
        language_indices = pc.index_in(languages, pa.array(models.languages)).to_numpy()
        return to_struct_array(
            entropy=entropies[language_indices, np.arange(len(texts))], length=lengths
        )

    return models.apply(
        texts, "own", compute_entropies, "entropy double, length long", col("lang")
    ).select("lang", "own.*")
