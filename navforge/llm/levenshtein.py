"""Fuzzy matching of words against a lexicon within a bounded edit distance.

Each word has a bit-parallel Levenshtein automaton (Wu and Manber, 1992): bit ``i`` of the state for ``e`` edits is
set if the input so far is within ``e`` edits of the word's first ``i`` characters. The automata for a batch of words
traverse the lexicon's trie breadth-first, and a branch is pruned once its automaton has no active states.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from navforge.llm.arrays import (
    sizes_to_offsets,
    to_code_points,
    parent_indices,
    concat_ranges,
)

# States are 32 bits wide, and a matching word can be longer than its term by the number of edits.
MAX_EDITS = 2
MAX_TERM_LENGTH = 31 - MAX_EDITS

_MAX_STATES_PER_BATCH = 1 << 19


class Trie:
    """A trie of non-empty terms, each with its own maximum edit distance.

    Nodes are numbered in breadth-first order, so each node's children are contiguous.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        if not all(
            0 < len(term) <= MAX_TERM_LENGTH and edits <= MAX_EDITS
            for term, edits in allowed_edits.items()
        ):
            raise ValueError(
                f"Terms need 1 to {MAX_TERM_LENGTH} characters, and allow at most {MAX_EDITS} edits."
            )
        prefixes = {
            term[:size] for term in allowed_edits for size in range(len(term) + 1)
        } | {""}
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._children = 1 + sizes_to_offsets(
            np.bincount(parents, minlength=len(nodes))
        )
        self._alphabet, self._letter = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in nodes], return_inverse=True
        )
        self._allowed = np.array(list(allowed_edits.values()), np.int64)
        # Per node: the term ending there, plus its subtree's maximum edit distance and bitmask of valid word lengths.
        self._term = np.full(len(nodes), -1)
        self._reach = np.zeros(len(nodes), np.int64)
        self._lengths = np.zeros(len(nodes), np.uint32)
        for term_id, (term, edits) in enumerate(allowed_edits.items()):
            path = [nodes[term[:size]] for size in range(len(term) + 1)]
            self._term[path[-1]], self._reach[path] = term_id, np.maximum(
                self._reach[path], edits
            )
            self._lengths[path] |= sum(
                1 << size
                for size in range(max(len(term) - edits, 0), len(term) + edits + 1)
            )
        self._breadth = sum(len(prefix) <= MAX_EDITS + 1 for prefix in nodes)

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return an array with one column per match and three rows: word index, term index and edit distance."""
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 63).astype(np.int64)
        candidates = np.flatnonzero(int(self._lengths[0]) >> lengths & 1)
        results = [np.zeros((3, 0), np.int64)]
        for batch in np.array_split(
            candidates, 1 + len(candidates) * self._breadth // _MAX_STATES_PER_BATCH
        ):
            results += [
                np.stack([batch[word], term, edits])
                for word, term, edits in self._walk(words.take(batch))
            ]
        return np.hstack(results)

    def _walk(self, words: pa.Array):
        code_points, offsets = to_code_points(words)
        accept_masks = np.uint32(1) << np.diff(offsets).astype(np.uint32)
        char_masks = self._places(code_points, offsets)
        word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(self._reach[0] + 1)
        ]
        while len(word):
            fan_out = self._children[node + 1] - self._children[node]
            parent, node = np.repeat(np.arange(len(word)), fan_out), concat_ranges(
                self._children[node], fan_out
            )
            valid_length = np.flatnonzero(
                self._lengths[node] & np.repeat(accept_masks[word], fan_out)
            )
            parent, node = parent[valid_length], node[valid_length]
            word = word[parent]
            states = _advance_states(
                [state[parent] for state in states],
                char_masks[word, self._letter[node]],
            )
            active = np.flatnonzero(
                sum(
                    (state != 0) & (self._reach[node] == n)
                    for n, state in enumerate(states)
                )
            )
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )
            terminal = np.flatnonzero(self._term[node] >= 0)
            term, edits = self._term[node[terminal]], sum(
                (state[terminal] & accept_masks[word[terminal]]) == 0
                for state in states
            )
            accepted = edits <= self._allowed[term]
            yield word[terminal][accepted], term[accepted], edits[accepted]

    def _places(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, per word and lexicon letter, a bitmask of the 1-based positions where the word has that letter."""
        word = parent_indices(offsets)
        letter = np.searchsorted(self._alphabet, code_points) % len(self._alphabet)
        bits = (self._alphabet[letter] == code_points) << (
            np.arange(len(code_points)) - offsets[word] + 1
        )
        shape = (len(offsets) - 1, len(self._alphabet))
        return (
            np.bincount(word * shape[1] + letter, bits, shape[0] * shape[1])
            .astype(np.uint32)
            .reshape(shape)
        )


def _advance_states(
    states: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the states by one letter, applying the match, insertion, substitution and deletion transitions."""
    next_states = [states[0] << 1 & char_masks]
    for fewer_edits, same_edits in zip(states, states[1:]):
        next_states.append(
            same_edits << 1 & char_masks
            | fewer_edits
            | (fewer_edits | next_states[-1]) << 1
        )
    return next_states
