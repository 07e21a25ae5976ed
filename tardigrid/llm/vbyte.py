"""Stream VByte integer compression (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four bytes, with the lengths stored separately. A control byte holds the
lengths of four values, two bits each, starting at the least significant bits. The data stream holds
their low bytes in little-endian order. One lookup per control byte gives which of the group's
sixteen bytes are stored, so neither encoding nor decoding needs a loop or branch per value.
"""

import numpy as np

GROUP_SIZE = 4

_VALUE_DTYPE = np.dtype("<u4")
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTE_MASKS = (np.arange(_VALUE_DTYPE.itemsize) < _LENGTHS[:, :, None]).reshape(
    256, -1
)

# Number of data bytes in a group of four values, indexed by control byte.
DATA_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes. ``len(values)`` must be a multiple of four."""
    values = np.ascontiguousarray(values, _VALUE_DTYPE)
    length_codes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    control = np.zeros(len(values) // GROUP_SIZE, np.uint8)
    for index, shift in enumerate(_SHIFTS):
        control |= length_codes[index::GROUP_SIZE] << shift
    return control, values.view(np.uint8)[_stored_positions(control)]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the data bytes into four values per control byte."""
    values = np.zeros(GROUP_SIZE * len(control), _VALUE_DTYPE)
    values.view(np.uint8)[_stored_positions(control)] = data
    return values


def _stored_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
