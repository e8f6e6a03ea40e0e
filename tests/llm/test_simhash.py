import random

import numpy as np
import pytest
import xxhash

from navforge.llm import queries, simhash
from navforge.llm.gray_index import GrayIndex, gray_rank
from navforge.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    extract_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def plain_fingerprint(text):
    words = extract_lowercase_words(text, "[^ \t-\r]+")
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_hamming_distances(fingerprints):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def reference_connected_components(fingerprints):
    """Return the lowest index in each fingerprint's connected component."""
    adjacency = pairwise_hamming_distances(fingerprints) <= 3
    roots = np.arange(len(fingerprints))
    while (
        (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return roots


def generate_clustered_fingerprints(count, bits=64):
    """Generate random fingerprints, most by flipping a few of the lowest ``bits`` bits of an earlier one."""
    rng, values = random.Random(count), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 5)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.unique(np.array(values, np.uint64))


def test_adjacent_values_in_gray_order_differ_by_one_bit():
    ranks = np.array([0, 1, 2, 3, 2**40, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()
    gray_sorted = GrayIndex(np.arange(256, dtype=np.uint64)).fingerprints
    assert set(np.bitwise_count(gray_sorted[1:] ^ gray_sorted[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "bits", "limit"), [(2, 64, 3), (1501, 64, 3), (1500, 12, 3), (300, 64, 9)]
)
def test_near_pairs_match_brute_force(count, bits, limit):
    index = GrayIndex(generate_clustered_fingerprints(count, bits))
    actual = sorted(pair for batch in index.near_pairs(limit) for pair in zip(*batch))
    assert actual == list(
        zip(
            *np.nonzero(
                np.triu(pairwise_hamming_distances(index.fingerprints) <= limit, 1)
            )
        )
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = generate_clustered_fingerprints(1200, bits=40)
    signed = values.view(np.int64)
    roots = reference_connected_components(values)
    expected = [
        (value, signed[roots == root].min()) for value, root in zip(signed, roots)
    ]
    fingerprints_df = create_small_df(spark, zip(signed.tolist()), "fingerprint long")
    groups_df = simhash.group_fingerprints(
        fingerprints_df, max_distance=3, shard_size=200
    )
    assert rows(groups_df) == sorted(pair for pair in expected if pair[0] != pair[1])
    assert np.unique(values >> 48, return_counts=True)[1].max() > 200


def test_deduplication_groups_edge_cases_and_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 50_000)
    records = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [long_text, f"{long_text} more", long_text.upper(), generate_text(2, 99)],
            20,
        ),
        (None, "TWO\nwords"),
    ]
    fingerprints = [plain_fingerprint(text) for _, text in records]
    roots = reference_connected_components(fingerprints)
    doc_roots = [
        (doc_id, root)
        for (doc_id, _), root in zip(records, roots)
        if doc_id is not None
    ]
    ids_by_root = {
        root: [doc_id for doc_id, doc_root in doc_roots if doc_root == root]
        for root in roots
    }
    component_ids = {
        root: min(members, default=None) for root, members in ids_by_root.items()
    }
    assert [20, 21, 22] in ids_by_root.values()

    docs_df = with_conflicting_columns(make_documents_df(spark, records))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash.find_near_duplicates(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        zip(next(zip(*records)), fingerprints, map(component_ids.get, roots))
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "_route") == sort_rows(
        (component_id, "own _route") for component_id in component_ids.values()
    )


def test_near_duplicate_groups_match_brute_force(spark, tiny_dir):
    ids, texts = zip(*rows(queries.read_table(spark, tiny_dir), "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        (ids[root] for root in reference_connected_components(fingerprints)),
    )
    assert rows(queries.near_duplicate_groups(spark, tiny_dir)) == list(expected)
