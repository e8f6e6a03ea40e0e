"""Split a block of texts into deduplicated chunks so that a byte-level tokenizer processes each only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from navforge.llm.arrays import to_binary_array, to_list_array, from_binary_array
from navforge.llm.words import SPACE

# Pre-tokenization pattern that GPT-2-style byte-level BPE uses to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks: ``codes`` index into ``distinct``, and ``bounds`` holds the per-text offsets."""

    distinct: pa.StringArray
    codes: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Chunks":
        """Split before a space that is not followed by whitespace, and before a period or comma after a letter.

        A match of ``SPLIT_PATTERN`` always starts at these positions, and earlier matches do not depend on what
        follows. Tokenizing the chunks independently therefore gives the same tokens as tokenizing the whole text.
        """
        data, text_offsets = from_binary_array(texts)
        space_indices = np.flatnonzero(data[:-1] == SPACE)
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices] = ~_MAY_START_WHITESPACE[data[1:][space_indices]]
        is_boundary[before_punctuation + 1] = _IS_ASCII_LETTER[data[before_punctuation]]
        # The byte after a text's last byte belongs to the next text, so it must not trigger a split.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices,
            np.searchsorted(chunk_offsets, text_offsets),
        )

    def assemble(self, chunk_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct chunk, concatenate them into one list per text."""
        ordered_lists = chunk_lists.take(self.codes)
        return to_list_array(
            ordered_lists.values, ordered_lists.offsets.to_numpy()[self.bounds]
        )
