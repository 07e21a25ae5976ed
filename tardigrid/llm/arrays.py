"""Small conversions between Arrow and numpy, for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Token ids travel as binary values: a run of little-endian, unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most ``budget``, or hold one item that costs more."""
    offsets, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack(
    values: pa.Array, item: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Texts or binary values, none of them null, as one array of items and the offsets into it."""
    values = values.cast(pa.large_binary())
    _, borders, content = values.buffers()
    offsets = np.frombuffer(borders, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(item)
    return items, (offsets - offsets[0]) // items.itemsize


def pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`unpack`, which copies no item."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes(values: pa.Array) -> list[bytes]:
    """Texts as their UTF-8, without decoding them first."""
    return values.cast(pa.large_binary()).to_pylist()


def to_matrix(lists: pa.Array) -> np.ndarray:
    """One or more equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
