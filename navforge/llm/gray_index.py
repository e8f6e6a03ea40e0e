"""A hierarchical index of fingerprints in Gray code order for Hamming distance search (Tang et al., 2015).

Adjacent fingerprints in Gray code order tend to share most of their leading bits. Each node has two consecutive
nodes of the level below as children, and stores the bits common to all its fingerprints as a mask and a pattern.
During top-down traversal, the accumulated distance between two nodes is a lower bound for every pair of
fingerprints below them, so subtrees are pruned once it exceeds the threshold. At the leaves the distance is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of node pairs expanded at once, which bounds the memory usage of a search.
_MAX_FRONTIER_SIZE = 1 << 14
_FIRST_CHILD = np.array([0, 0, 1, 1])
_SECOND_CHILD = np.array([0, 1, 0, 1])


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


@dataclass(frozen=True)
class _Level:
    """A tree level. Per node, ``mask`` marks the bits fixed by it or its ancestors, and ``pattern`` their values."""

    mask: np.ndarray
    pattern: np.ndarray

    def above(self) -> "_Level":
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        shared_mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(shared_mask, self.pattern[left] & shared_mask)


class GrayIndex:
    """An index of distinct unsigned fingerprints, stored in Gray code order in the ``fingerprints`` attribute."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self._levels = [_Level(~np.zeros_like(fingerprints), self.fingerprints)]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(self._levels[-1].above())

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all fingerprints that differ in at most ``max_distance`` bits."""
        root = np.zeros(min(len(self.fingerprints), 1), np.int64)
        stack = [(len(self._levels) - 1, root, root, root)]
        while stack:
            height, left, right, distances = stack.pop()
            if height == 0:
                yield left[left != right], right[left != right]
                continue
            left, right, distances = self._descend(height, left, right, distances)
            candidates = np.flatnonzero(distances <= max_distance)
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE]
                stack.append((height - 1, left[batch], right[batch], distances[batch]))

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the first fingerprint in its connected component of near pairs."""
        roots = np.arange(len(self.fingerprints))
        for left, right in self.near_pairs(max_distance):
            while (needs_union := roots[left] != roots[right]).any():
                left = roots[left[needs_union]]
                right = roots[right[needs_union]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((ancestors := roots[roots]) != roots).any():
                    roots = ancestors
        return self.fingerprints[roots]

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, distances: np.ndarray
    ) -> tuple:
        """Expand node pairs into their child pairs, adding the Hamming distance over the newly fixed bits."""
        parent_level = self._levels[height]
        child_level = self._levels[height - 1]
        counted_mask = parent_level.mask[left] & parent_level.mask[right]
        left = (2 * left[:, None] + _FIRST_CHILD).ravel()
        right = (2 * right[:, None] + _SECOND_CHILD).ravel()
        valid_pairs = np.flatnonzero((left <= right) & (right < len(child_level.mask)))
        left = left[valid_pairs]
        right = right[valid_pairs]
        parents = valid_pairs // len(_FIRST_CHILD)
        newly_fixed_mask = (
            child_level.mask[left] & child_level.mask[right] & ~counted_mask[parents]
        )
        added_distances = np.bitwise_count(
            (child_level.pattern[left] ^ child_level.pattern[right]) & newly_fixed_mask
        )
        return left, right, distances[parents] + added_distances
