"""Stream VByte: byte-aligned variable-length encoding with separate control bytes (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. A control byte stores the lengths of four integers, two
bits each, starting from the least significant bits. Decoding uses lookup tables to avoid branching per value.
"""

import numpy as np

from navforge.llm.arrays import sizes_to_offsets, sliding_window_values

GROUP_SIZE = 4

_VALUE_LENGTHS = ((np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE)) & 3) + 1
_GROUP_BYTES = _VALUE_LENGTHS.sum(axis=1)
_VALUE_OFFSETS = _VALUE_LENGTHS.cumsum(axis=1) - _VALUE_LENGTHS
_MASKS = ((1 << 8 * _VALUE_LENGTHS) - 1).astype(np.uint32)
_USED_BYTES = (np.arange(4) < _VALUE_LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes. The value count must be a multiple of ``GROUP_SIZE``."""
    groups = np.ascontiguousarray(values, "<u4").reshape(-1, GROUP_SIZE)
    length_codes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel().compress(
        _USED_BYTES.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode ``GROUP_SIZE`` uint32 values per control byte."""
    offsets = group_offsets(control)
    if offsets[-1] != len(data):
        raise ValueError(
            f"The control bytes describe {offsets[-1]} data bytes, but there are {len(data)}."
        )
    starts = offsets[:-1, None] + _VALUE_OFFSETS.take(control, axis=0)
    return (
        sliding_window_values(data, "<u4")[starts.ravel()]
        & _MASKS.take(control, axis=0).ravel()
    )


def group_offsets(control: np.ndarray) -> np.ndarray:
    """Return the start offset of each group's data bytes, followed by the end offset of the last group."""
    return sizes_to_offsets(_GROUP_BYTES.take(control))
