"""Lexicon-based toxicity scoring with fuzzy matching and context weighting to distinguish quotation from abuse.

Every distinct word is matched against the lexicon trie with a Levenshtein automaton. A hit is scored as the strength
of its term at that edit distance times a context weight. The surrounding word window determines the context: aimed
at someone, quoted or discussed, or plain usage. A text's score is the probability that at least one of its terms is
abusive (noisy-OR), using the strongest hit per term.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    min_by,
    size,
    sqrt,
    xxhash64,
)

from navforge.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    distinct,
    from_binary_array,
    splitmix64,
    concat_ranges,
)
from navforge.llm.kernels import iter_blocks, apply_text_kernel
from navforge.llm.levenshtein import MAX_TERM_LENGTH, MAX_EDITS, Trie
from navforge.llm.selection import sample_labelled_docs
from navforge.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    run_hashes,
    build_word_translation,
)
from navforge.runtime import materialize_as_parquet

MAX_TRAINING_ROWS = 20_000
WINDOW_WORDS = 5
BLOCK_BYTES = 4 << 20

PLAIN, AIMED, QUOTED = range(3)

# Minimum term lengths for allowing one and two edits, respectively.
_MIN_LENGTHS_FOR_EDITS = (5, 8)

# A word's toxic rate is significant if it exceeds the base rate by at least this many standard deviations.
_MIN_Z_SCORE = 3

# Smoothing priors, and their weight as a pseudo-count of documents.
_PRIOR_STRENGTH_BY_EDITS = (0.95, 0.8, 0.65)
_PRIOR_QUOTED_WEIGHT = 0.1
_PRIOR_PSEUDO_COUNT = 4
_PLAIN_CONTEXT_WEIGHT = 0.95

# Leetspeak characters used in obfuscated words, and the letters they map to.
_DISGUISES = "013457@$"
_LETTERS_MEANT = "oieastas"
# Cue words that mark a context window as direct address or as reported speech.
_SECOND_PERSON_WORDS = (
    "you your youre yourself u du dich dir dein deine tu toi vous eres usted"
)
_REPORTED_SPEECH_WORDS = "said says wrote writes called calling quote quoted word term slur insult sagte wort mot dijo palabra"

_TYPOGRAPHIC_QUOTES = "[“”„«»]"
_WORD_TRANSLATION = build_word_translation(
    NOT_ALPHANUMERIC.replace("@", "").replace("$", "")
)
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(_DISGUISES.encode(), _LETTERS_MEANT.encode()), np.uint8
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of toxic terms.

    ``strengths`` has one row per term and one column per edit distance. ``ordinary_words`` are excluded from fuzzy
    matching, so they are never treated as misspelled terms.
    """

    terms: Sequence[str]
    strengths: np.ndarray
    ordinary_words: Sequence[str] = ()
    quoted_weight: float = _PRIOR_QUOTED_WEIGHT

    @classmethod
    def from_terms(
        cls, terms: Sequence[str], ordinary_words: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a list of lowercase terms, using the priors instead of training."""
        terms = list(dict.fromkeys(terms))
        return cls(
            terms, np.tile(_PRIOR_STRENGTH_BY_EDITS, (len(terms), 1)), ordinary_words
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityModel":
        """Learn the lexicon from ``max_training_rows`` documents drawn by ``sample_labelled_docs``; label 1 is toxic.

        Only the sample's candidate words (one partition at a time) and distinct hits are collected to the driver.
        Unless the sample contains both toxic and clean documents, the model scores every text 0.
        """
        sample = _deduplicate_sample(
            sample_labelled_docs(docs, labels, max_training_rows)
        )
        base_rate = sample.agg(avg("label")).first()[0] or 0.0
        terms = (
            _select_terms(_rank_candidate_terms(sample, base_rate))
            if 0 < base_rate < 1
            else []
        )
        if not terms:
            return cls.from_terms([])
        hits = _collect_sample_hits(sample, _build_trie(terms))
        clean_doc_counts = (
            hits[(hits.edits > 0) & (hits.label == 0) & (hits.context != QUOTED)]
            .groupby("word")
            .text.nunique()
        )
        # Keep fuzzy matches seen in only one clean document: they estimate false positives on unseen ordinary words.
        hits = hits[~hits.word.isin(clean_doc_counts.index[clean_doc_counts > 1])]
        strengths = _estimate_strengths(
            hits[hits.context != QUOTED], len(terms), base_rate
        )
        exact_hits_by_doc = (
            hits[hits.edits == 0].groupby("text")[["context", "label"]].min()
        )
        quoted_only_labels = exact_hits_by_doc.label[
            exact_hits_by_doc.context == QUOTED
        ]
        quoted_weight = _smoothed_excess_rate(
            quoted_only_labels.sum(),
            len(quoted_only_labels),
            _PRIOR_QUOTED_WEIGHT,
            base_rate,
        )
        return cls(terms, strengths, list(clean_doc_counts.index), float(quoted_weight))

    def score(self) -> Column:
        """Score ``text`` from 0 to 1, where 0.5 or more is toxic. Nulls and texts without a hit score 0."""
        trie = _build_trie(self.terms)
        context_weights = np.array([_PLAIN_CONTEXT_WEIGHT, 1, self.quoted_weight])

        def score_batch(texts: pa.Array) -> pa.Array:
            hits = _find_hits(texts, trie, self.ordinary_words)
            hits["harmless"] = (
                1
                - self.strengths[hits.term, hits.edits] * context_weights[hits.context]
            )
            non_toxic_prob = (
                hits.groupby(["text", "term"]).harmless.min().groupby("text").prod()
            )
            return pa.array(
                1 - non_toxic_prob.reindex(range(len(texts)), fill_value=1.0).to_numpy()
            )

        return apply_text_kernel(score_batch, "double", size=BLOCK_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``."""
    return docs.where(model.score() < threshold)


def _build_trie(terms: Sequence[str]) -> Trie:
    return Trie(
        {
            term: sum(len(term) >= min_length for min_length in _MIN_LENGTHS_FOR_EDITS)
            for term in terms
        }
    )


def _tokenize_and_normalize(
    texts: pa.Array,
) -> tuple[Words, pa.StringArray, np.ndarray]:
    """Return the words, their lowercased and deobfuscated vocabulary, and each word's index in that vocabulary."""
    words = Words.split(
        pc.replace_substring_regex(texts, _TYPOGRAPHIC_QUOTES, '"'), _WORD_TRANSLATION
    )
    encoded = to_binary_array(words.data, words.starts).dictionary_encode()
    data, offsets = from_binary_array(
        pc.utf8_lower(pc.utf8_rtrim(encoded.dictionary.cast(pa.string()), " @$’…"))
    )
    normalized = (
        to_binary_array(_DEOBFUSCATION_TABLE.take(data), offsets)
        .cast(pa.string())
        .dictionary_encode()
    )
    return (
        words,
        normalized.dictionary,
        normalized.indices.take(encoded.indices).to_numpy(),
    )


def _find_hits(
    texts: pa.Array, trie: Trie, ordinary_words: Sequence[str] = ()
) -> pd.DataFrame:
    """Return ``text``, ``word``, ``term``, ``edits`` and ``context`` for each matching word, using its nearest term."""
    words, vocab, vocab_ids = _tokenize_and_normalize(texts)
    matches = pd.DataFrame(trie.matches(vocab).T, columns=["form", "term", "edits"])
    matches = matches[
        (matches.edits == 0)
        | ~_is_in(vocab.take(matches.form.to_numpy()), ordinary_words)
    ]
    nearest = (
        matches.sort_values(["edits", "term"]).drop_duplicates("form").set_index("form")
    )
    nearest["word"] = vocab.take(nearest.index.to_numpy()).to_numpy(
        zero_copy_only=False
    )
    hit_indices = np.flatnonzero(
        np.isin(np.arange(len(vocab)), nearest.index).take(vocab_ids)
    )
    text_indices = np.searchsorted(words.bounds, hit_indices, "right") - 1
    return (
        nearest.loc[vocab_ids[hit_indices]]
        .reset_index()
        .assign(
            text=text_indices,
            context=_classify_contexts(
                words, vocab, vocab_ids, hit_indices, text_indices
            ),
        )
    )


def _classify_contexts(
    words: Words,
    vocab: pa.Array,
    vocab_ids: np.ndarray,
    hit_indices: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Classify the context of each hit.

    In order of precedence: ``QUOTED`` inside quotation marks, ``AIMED`` near a second-person word, ``QUOTED`` after
    a reported-speech word, and otherwise ``PLAIN``.
    """
    window_start = np.maximum(hit_indices - WINDOW_WORDS, words.bounds[text_indices])
    window_end = np.minimum(
        hit_indices + WINDOW_WORDS + 1, words.bounds[text_indices + 1]
    )

    def has_cue(cues: str, stop: np.ndarray) -> np.ndarray:
        cumulative_cues = sizes_to_offsets(
            _is_in(vocab, cues.split())[
                vocab_ids[concat_ranges(window_start, stop - window_start)]
            ]
        )
        return np.diff(cumulative_cues[sizes_to_offsets(stop - window_start)]) > 0

    quote_positions = np.flatnonzero(words.raw == ord('"'))
    quotes_before_text, quotes_before_hit, quotes_before_end = (
        np.searchsorted(quote_positions, offsets)
        for offsets in (
            words.raw_bounds[text_indices],
            words.raw_starts[hit_indices],
            words.raw_bounds[text_indices + 1],
        )
    )
    in_quotes = ((quotes_before_hit - quotes_before_text) % 2 == 1) & (
        quotes_before_hit < quotes_before_end
    )
    return np.select(
        [
            in_quotes,
            has_cue(_SECOND_PERSON_WORDS, window_end),
            has_cue(_REPORTED_SPEECH_WORDS, hit_indices),
        ],
        [QUOTED, AIMED, QUOTED],
        PLAIN,
    )


def _is_in(words: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one document per label and MinHash of its five-word shingles.

    Without this, every rare word in a heavily duplicated toxic text would look toxic.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, _WORD_TRANSLATION)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        is_full_shingle = words.remaining() >= 5
        np.minimum.at(
            min_hashes,
            words.texts()[is_full_shingle],
            splitmix64(run_hashes(words.hashes(), 5)).view(np.int64)[is_full_shingle],
        )
        return pa.array(min_hashes, mask=np.diff(words.bounds) < 5)

    keyed = sample.withColumn(
        "key", coalesce(apply_text_kernel(compute_minhash, "long"), xxhash64("text"))
    )
    deduplicated = keyed.groupBy("key", "label").agg(
        F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text")
    )
    return materialize_as_parquet(
        deduplicated.select(col("doc_id").cast("long"), "label", "text")
    )


def _rank_candidate_terms(sample: DataFrame, base_rate: float) -> Iterator[Row]:
    """Return the words that occur mostly in toxic documents, ordered by descending z-score.

    Each row holds the word, the z-score of its toxic rate against the base rate, and the ids of its toxic documents.
    """

    def count_docs_per_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, size=BLOCK_BYTES):
            words, vocab, vocab_ids = _tokenize_and_normalize(block["text"])
            pairs = distinct(vocab_ids.astype(np.int64) << 32 | words.texts())
            vocab_ids, text_indices = pairs >> 32, pairs & 0xFFFFFFFF
            is_toxic = block["label"].to_numpy()[text_indices] == 1
            toxic_counts, clean_counts = (
                np.bincount(vocab_ids[mask], minlength=len(vocab))
                for mask in (is_toxic, ~is_toxic)
            )
            toxic_doc_ids = to_list_array(
                block["doc_id"].take(text_indices[is_toxic]),
                sizes_to_offsets(toxic_counts),
            )
            yield pa.record_batch(
                {"word": vocab, "ids": toxic_doc_ids, "clean": clean_counts}
            )

    counts = sample.mapInArrow(
        count_docs_per_word, "word string, ids array<long>, clean long"
    ).groupBy("word")
    counts = counts.agg(
        flatten(collect_list("ids")).alias("ids"), F.sum("clean").alias("clean")
    )
    counts = counts.withColumn("toxic", size("ids"))
    counts = counts.where(
        f"toxic >= 2 AND toxic > clean AND length(word) BETWEEN 1 AND {MAX_TERM_LENGTH}"
    )
    excess = col("toxic") * (1 - base_rate) - col("clean") * base_rate
    z_score = (
        excess
        / sqrt(col("toxic") + col("clean"))
        / (base_rate * (1 - base_rate)) ** 0.5
    )
    candidates = materialize_as_parquet(
        counts.select("word", z_score.alias("deviations"), "ids")
    )
    return candidates.orderBy(desc("deviations"), "word").toLocalIterator()


def _collect_sample_hits(sample: DataFrame, trie: Trie) -> pd.DataFrame:
    """Collect the distinct hits in the sample, with each document's ``label`` and its id in the ``text`` column."""

    def find_distinct_hits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, size=BLOCK_BYTES):
            hits = _find_hits(block["text"], trie).drop_duplicates()
            columns = {
                name: hits[name].to_numpy() for name in ("term", "edits", "context")
            }
            rows = block.select(["doc_id", "label"]).take(hits.text.to_numpy())
            yield pa.record_batch(
                {
                    "text": rows[0],
                    "label": rows[1],
                    "word": pa.array(hits.word, "string"),
                }
                | columns
            )

    hits_df = sample.mapInArrow(
        find_distinct_hits,
        "text long, label int, word string, term long, edits long, context long",
    )
    return hits_df.toArrow().to_pandas()


def _select_terms(candidates: Iterable[Row]) -> list[str]:
    """Greedily select candidates that are frequent and significant, or cover toxic documents no stronger term covers.

    A rare word in a few toxic documents usually just co-occurs with the actual toxic term. The same goes for a
    common word whose toxic rate is close to the base rate.
    """
    covered_doc_ids, terms = set(), []
    for word, z_score, ids in candidates:
        doc_ids = set(ids)
        if (len(doc_ids) >= 10 and z_score >= _MIN_Z_SCORE) or len(
            doc_ids - covered_doc_ids
        ) >= 2:
            terms.append(word)
            covered_doc_ids |= doc_ids
    return terms


def _estimate_strengths(
    hits: pd.DataFrame, n_terms: int, base_rate: float
) -> np.ndarray:
    """Estimate, per term and edit distance, the probability that a hit makes a document toxic.

    Each distance is estimated from the documents with no closer hit. The estimate pooled over all terms serves as
    the prior for the per-term estimates.
    """
    hits = hits[
        hits.edits == hits.groupby("text").edits.transform("min")
    ].drop_duplicates(["text", "term"])
    strengths = np.zeros((n_terms, MAX_EDITS + 1))
    for edits, prior in enumerate(_PRIOR_STRENGTH_BY_EDITS):
        hits_at_distance = hits[hits.edits == edits]
        toxic_counts = np.bincount(
            hits_at_distance.term, hits_at_distance.label, n_terms
        )
        total_counts = np.bincount(hits_at_distance.term, minlength=n_terms)
        strengths[:, edits] = _smoothed_excess_rate(
            toxic_counts,
            total_counts,
            _smoothed_excess_rate(
                toxic_counts.sum(), total_counts.sum(), prior, base_rate
            ),
            base_rate,
        )
    return np.minimum.accumulate(strengths, axis=1)


def _smoothed_excess_rate(
    toxic_counts: np.ndarray, total_counts: np.ndarray, prior: float, base_rate: float
) -> np.ndarray:
    """Return the toxic rate in excess of the base rate, shrunk towards ``prior`` when counts are small."""
    excess_counts = (toxic_counts - base_rate * total_counts) / (1 - base_rate)
    return np.clip(
        (excess_counts + prior * _PRIOR_PSEUDO_COUNT)
        / (total_counts + _PRIOR_PSEUDO_COUNT),
        0,
        1,
    )
