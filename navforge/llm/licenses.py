"""Licence detection with an exact set-similarity join, using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each text is split into blocks
of ``2 * stride`` words with 50% overlap, so any passage of up to ``stride`` words falls within a single block. A
block matches a template if it contains at least a ``threshold`` fraction of the template's distinct words.

Each template's stride is derived from its length, so its notice is detected at any position in the text. Creative
Commons conditions, such as ND, are only recognised when they follow BY.

The join is based on PPJoin (Xiao et al., 2008). Template words are sorted by ascending corpus frequency. A block and
a template can only match if the block is long enough (length filter), their prefixes share a word (prefix filter),
and enough words follow that word in both (positional filter). Only these candidate pairs are verified, and the
filters produce no false negatives.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from navforge.functions.parsing import evaluate_once
from navforge.llm.license_texts import ATTRIBUTION, CONDITIONS, PHRASES, TEMPLATES
from navforge.operators.joins import union_all
from navforge.runtime import materialize_as_parquet, create_small_df

SIMILARITY_THRESHOLD = 0.9

# A stride allows for extra words inside a notice: at least two per template word or this many, whichever is fewer.
_SLACK_WORDS = 16

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = SIMILARITY_THRESHOLD,
    stride: int | None = None,
) -> DataFrame:
    """Detect licences and return one row per input row with only the columns below. Null text is treated as empty.

    ``doc_id``, ``n_words``
    ``places``   The ``label`` and 0-based start offset (``word``) of every exact match of one of the ``phrases``.
    ``matches``  The block's start offset (``word``), the ``template`` index, its ``label``, its ``containment`` in
                 the block, and whether it is ``superseded``: a match in an overlapping block covers a strict
                 superset of its words, as the Lesser GPL notice does for the GPL notice.
    ``labels``   The sorted, distinct labels of the phrase matches and the non-superseded template matches.
    ``score``    1 if any phrase matches, otherwise the highest containment, or 0 if nothing matches.

    ``stride`` overrides the per-template strides. Raises ``ValueError`` if a template is too long for its blocks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    tokenized_templates = [(label, _template_words(text)) for label, text in templates]
    by_stride = {}
    for template_id, (label, words) in enumerate(tokenized_templates):
        if stride is not None and len(words) > 2 * stride:
            raise ValueError(
                f"Template {template_id} has {len(words)} words and does not fit a block of {2 * stride}."
            )
        by_stride.setdefault(stride or _stride_for(len(words)), []).append(
            (template_id, label, words)
        )
    by_stride = by_stride or {_SLACK_WORDS: []}
    vocabulary = sorted({word for _, words in tokenized_templates for word in words})
    min_stride = min(by_stride)
    features = materialize_as_parquet(
        _extract_features(docs, phrases, vocabulary, min_stride)
    )
    sorted_vocab = _sort_vocabulary_by_frequency(features, vocabulary)
    joins = (
        _similarity_join(
            _build_blocks(features, sorted_vocab, min_stride, s),
            by_stride[s],
            sorted_vocab,
            threshold,
        )
        for s in by_stride
    )
    block_matches = _mark_superseded(union_all(joins), longest_block=2 * max(by_stride))
    match = struct("word", "template", "label", "containment", "superseded")
    matches = block_matches.groupBy("row").agg(
        array_sort(collect_list(match)).alias("matches")
    )
    scanned = features.join(matches, "row", "left").withColumn(
        "matches", coalesce("matches", array())
    )
    non_superseded = F.filter("matches", lambda m: ~m["superseded"])
    labels = array_sort(array_union("places.label", non_superseded["label"]))
    score = when(F.size("places") > 0, 1.0).otherwise(
        coalesce(array_max("matches.containment"), lit(0.0))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "places",
        "matches",
        labels.alias("labels"),
        score.alias("score"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_TO_LOWER))


def _stride_for(length: int) -> int:
    """Return the stride for a template of ``length`` words: a power of two, so smaller strides divide it evenly."""
    return 1 << (length + min(2 * length, _SLACK_WORDS) - 1).bit_length()


def _template_words(text: str) -> list[str]:
    """Tokenize a template, marking conditions the same way ``_mark_conditions`` does for documents."""
    words = ["", "", *_split_words(text)]
    return [
        (
            f"-{word}"
            if word in CONDITIONS
            and (second_prev if prev in CONDITIONS else prev) == ATTRIBUTION
            else word
        )
        for second_prev, prev, word in zip(words, words[1:], words[2:])
    ]


def _mark_conditions(words: Column) -> Column:
    """Add a hyphen prefix to the one or two ``CONDITIONS`` that directly follow ``ATTRIBUTION``."""

    def mark_word(word: Column, index: Column) -> Column:
        second_prev = get(words, index - 2)
        prev = get(words, index - 1)
        follows_attribution = (
            when(prev.isin(*CONDITIONS), second_prev).otherwise(prev) == ATTRIBUTION
        )
        return when(
            word.isin(*CONDITIONS) & follows_attribution, concat(lit("-"), word)
        ).otherwise(word)

    return when(
        array_contains(words, ATTRIBUTION), transform(words, mark_word)
    ).otherwise(words)


def _extract_features(
    docs: DataFrame, phrases: LabelledTexts, vocabulary: list[str], stride: int
) -> DataFrame:
    """Extract each text's phrase matches (``places``) and the template words in each chunk of ``stride`` words."""
    lowered = translate(
        coalesce(col("text"), lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0).alias("words")
    )

    def chunk_words(start: Column) -> Column:
        return array_distinct(
            F.filter(
                F.slice("marked", start, stride), lambda word: word.isin(vocabulary)
            )
        )

    return tokenized.withColumn(
        "marked", evaluate_once(_mark_conditions(col("words")))
    ).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _places(col("words"), phrases).alias("places"),
        transform(
            expr(f"sequence(1, greatest(size(words), 1), {stride})"), chunk_words
        ).alias("stretches"),
    )


def _places(words: Column, phrases: LabelledTexts) -> Column:
    def find_occurrences(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            sequence(lit(0), F.size(words) - 1),
            lambda start: (words[start] == phrase[0])
            & (F.slice(words, start + 1, len(phrase)) == lit(phrase)),
        )
        occurrences = transform(
            starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
        )
        return when(array_contains(words, phrase[-1]), occurrences).otherwise(array())

    phrase_matches = array(
        *(find_occurrences(label, _split_words(text)) for label, text in phrases)
    )
    return array_sort(
        flatten(phrase_matches.cast("array<array<struct<word: long, label: string>>>"))
    )


def _sort_vocabulary_by_frequency(
    features: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the vocabulary by the number of chunks in the corpus that contain each word, rarest first."""
    counts = dict(
        features.select(explode(flatten("stretches")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_blocks(
    features: DataFrame, sorted_vocab: list[str], chunk_size: int, stride: int
) -> DataFrame:
    """Build the overlapping blocks for ``stride`` from chunks of ``chunk_size`` words.

    Each has a ``row`` ID, ``word`` (start) and ``end`` offsets, and ``tokens``: sorted indices into ``sorted_vocab``.
    """
    # array_position is a linear scan, so put the most frequent words first.
    most_frequent_first = lit(sorted_vocab[::-1]).cast("array<string>")

    def to_token_ids(words: Column) -> Column:
        return transform(
            words,
            lambda word: len(sorted_vocab)
            - array_position(most_frequent_first, word).cast("int"),
        )

    encoded = features.select(
        "row", transform("stretches", to_token_ids).alias("parts")
    )
    step = stride // chunk_size
    starts_expr = f"sequence(1, greatest(size(parts) - {step}, 1), {step})"
    block_tokens = expr(
        f"transform({starts_expr}, first -> flatten(slice(parts, first, {2 * step})))"
    )
    blocks = encoded.select("row", posexplode(block_tokens).alias("block", "tokens"))
    block_index = col("block").cast("long")
    distinct_tokens = sort_array(array_distinct("tokens")).alias("tokens")
    return blocks.select(
        "row",
        (block_index * stride).alias("word"),
        ((block_index + 2) * stride).alias("end"),
        distinct_tokens,
    )


def _similarity_join(
    blocks: DataFrame,
    templates: list[tuple[int, str, list[str]]],
    sorted_vocab: list[str],
    threshold: float,
) -> DataFrame:
    """Return each matching (block, template) pair with its ``shared`` tokens."""
    token_ids, prefix_rows = {
        word: token for token, word in enumerate(sorted_vocab)
    }, []
    for template_id, label, words in templates:
        tokens = sorted({token_ids[word] for word in words})
        min_overlap = math.ceil(round(threshold * len(tokens), 9))
        prefix = tokens[: len(tokens) - min_overlap + 1]
        prefix_rows += [
            (token, len(tokens) - i, template_id, label, tokens, min_overlap)
            for i, token in enumerate(prefix)
        ]
    schema = "token int, remaining int, template int, label string, wanted array<int>, needed int"
    prefix_index = broadcast(create_small_df(blocks.sparkSession, prefix_rows, schema))

    size = F.size("tokens")
    global_min_overlap = min((row[-1] for row in prefix_rows), default=1)
    prefix = F.slice("tokens", 1, greatest(size - global_min_overlap + 1, lit(0)))
    candidates = blocks.select("*", posexplode(prefix).alias("place", "token")).join(
        prefix_index, "token"
    )
    length_filter = size >= col("needed")
    positional_filter = least(size - col("place"), col("remaining")) >= col("needed")
    filtered = candidates.filter(length_filter & positional_filter).withColumn(
        "shared", array_intersect("wanted", "tokens")
    )
    # The join emits a pair once per shared prefix token, so deduplicate by keeping only the first token's row.
    matches = filtered.filter("size(shared) >= needed AND token = array_min(shared)")
    containment = (F.size("shared") / F.size("wanted")).alias("containment")
    return matches.select(
        "row", "word", "end", "template", "label", containment, "shared"
    )


def _mark_superseded(matches: DataFrame, longest_block: int) -> DataFrame:
    """Replace the ``shared`` column with a ``superseded`` flag.

    Overlapping blocks start in the same or adjacent buckets of ``longest_block`` words, so the number of comparisons
    per match does not grow with text length.
    """
    matches = matches.withColumn("section", expr(f"word div {longest_block}"))
    exploded = matches.selectExpr(
        "row",
        "explode(sequence(section - 1, section + 1)) AS centre",
        "struct(*) AS match",
    )
    grouped = exploded.groupBy("row", "centre").agg(
        collect_list("match").alias("rivals")
    )
    with_neighbours = grouped.selectExpr(
        "inline(filter(rivals, match -> match.section = centre))", "rivals"
    )
    overlaps = "rival.word < `end` AND word < rival.`end`"
    supersedes = f"{overlaps} AND size(rival.shared) > size(shared) AND size(array_except(shared, rival.shared)) = 0"
    return with_neighbours.withColumn(
        "superseded", expr(f"exists(rivals, rival -> {supersedes})")
    ).drop("shared", "rivals")
