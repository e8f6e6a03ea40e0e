"""Vectorised word tokenisation and n-gram hashing for a block of texts, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from navforge.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    splitmix64,
    sliding_window_values,
    parent_indices,
    concat_ranges,
)

SPACE = ord(" ")

WHITE_SPACE = string.whitespace
NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_word_translation(separators: str, lower: bool = True) -> bytes:
    """Build a byte translation table that maps the ASCII ``separators`` to spaces and, if ``lower``, A-Z to a-z."""
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


@dataclass(frozen=True)
class Words:
    """The tokenised words of a block of texts, stored as flat byte buffers with offsets.

    ``data`` holds the concatenated words, each followed by one space. ``starts`` gives their byte offsets, and
    ``bounds`` gives each text's range of word indices. ``raw`` holds the original texts, each with a space appended.
    ``raw_bounds`` and ``raw_starts`` give the byte offsets of the texts and the words in ``raw``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    raw: np.ndarray
    raw_starts: np.ndarray
    raw_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Tokenise non-null ``texts`` using a translation table from ``build_word_translation``."""
        raw, raw_bounds = from_binary_array(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        translated = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
        in_word = translated != SPACE
        follows_word = np.roll(in_word, 1)
        edges = np.flatnonzero(in_word != follows_word)
        raw_starts = edges[::2]
        starts = sizes_to_offsets(edges[1::2] - edges[::2] + 1)
        bounds = np.searchsorted(raw_starts, raw_bounds)
        return cls(
            translated[in_word | follows_word],
            starts,
            bounds,
            raw,
            raw_starts,
            raw_bounds,
        )

    def __len__(self) -> int:
        return len(self.raw_starts)

    def lengths(self) -> np.ndarray:
        """Return each word's length in bytes."""
        return np.diff(self.starts) - 1

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        byte_windows = sliding_window_values(self.data, "<u8")
        starts = self.starts[:-1]
        lengths = self.lengths()
        masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = byte_windows[starts] & masks
        tail = byte_windows[starts + np.maximum(lengths - 8, 0)] & masks
        return splitmix64(
            splitmix64(head) + tail * _HASH_MULTIPLIER + lengths.astype(np.uint64)
        )

    def phrases(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> pa.BinaryArray:
        """Return the space-joined n-grams of ``n_words`` words that begin at the word indices ``start_indices``."""
        sizes = self.starts[start_indices + n_words] - self.starts[start_indices] - 1
        return to_binary_array(
            self.data[concat_ranges(self.starts[start_indices], sizes)],
            sizes_to_offsets(sizes),
        )


def run_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` consecutive values starting at each position, wrapping around at the end of the array."""
    ngram_hashes = hashes
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + np.roll(hashes, -shift)
    return ngram_hashes
