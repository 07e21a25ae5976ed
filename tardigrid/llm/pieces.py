"""Cached tokenization that encodes each distinct word only once.

:data:`SPLIT_PATTERN` has no lookbehind, and no match continues from a letter into a non-letter or
from a visible character into whitespace. Text can therefore be split at those boundaries and the
pieces encoded independently. For the same reason, words can be concatenated and encoded in batches.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from tardigrid.llm.arrays import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    pack,
    concat_ranges,
    to_bytes,
    unpack,
)

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The cache is cleared once it exceeds this many token IDs (about 80 MB).
_MAX_CACHED_IDS = 2**22
_SLOT_BITS = 22

# Pieces shorter than this are used directly as keys, padded with a byte that never occurs in UTF-8.
_KEY_BYTES = 24
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=_KEY_BYTES // 8, dtype=np.uint64) | 1
)

# Sized so that a batch of keys fits in the CPU cache.
_KEY_BATCH_SIZE = 8192


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table of whether a byte pair ends a one- or two-byte UTF-8 letter."""
    table = np.zeros((256, 256), bool)
    for letter in filter(str.isalpha, map(chr, range(0x800))):
        *lead, last = letter.encode()
        table[lead or slice(None), last] = True
    return table


_ENDS_LETTER = _build_letter_end_table()
_IS_ASCII_NON_LETTER = bytes(
    code < 128 and not chr(code).isalpha() for code in range(256)
)


def _ascii_non_letter_mask(content: np.ndarray) -> np.ndarray:
    return np.frombuffer(content.tobytes().translate(_IS_ASCII_NON_LETTER), bool)


def _find_safe_splits(content: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries. Only splits before ASCII bytes count."""
    candidates = np.flatnonzero(_ascii_non_letter_mask(content[2:]))
    before_prev, prev, current = (
        content[shift:].take(candidates) for shift in range(3)
    )
    after_letter = _ENDS_LETTER.take(before_prev.astype(np.uint16) << 8 | prev)
    before_space = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (prev > ord(" "))
        & (prev < 127)
    )
    is_split = np.zeros(len(content) + 1, bool)
    is_split[2:][candidates] = after_letter | before_space
    return is_split


def _keys(pieces: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of piece keys, with each key as a row of 64-bit integers."""
    content, offsets = unpack(pieces)
    padded = np.pad(content, (0, _KEY_BYTES))
    windows = np.ndarray(len(content) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    for start in range(0, len(pieces) + 1, _KEY_BATCH_SIZE):
        batch_offsets = offsets[start : start + _KEY_BATCH_SIZE + 1]
        padding = _PADDING_MASKS.take(np.diff(batch_offsets), axis=0, mode="clip")
        yield windows[batch_offsets[:-1]].view(np.uint64).reshape(
            padding.shape
        ) | padding


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS >> 64 - _SLOT_BITS).view(np.int64)


def _append_with_resize(
    buffer: np.ndarray, num_used: int, values: np.ndarray
) -> np.ndarray:
    """Append ``values`` after ``num_used`` items, growing to twice the required size if needed."""
    if num_used + len(values) > len(buffer):
        old_buffer = buffer
        buffer = np.empty(
            (2 * (num_used + len(values)), *buffer.shape[1:]), buffer.dtype
        )
        buffer[:num_used] = old_buffer[:num_used]
    buffer[num_used : num_used + len(values)] = values
    return buffer


class _PieceHashTable:
    """An array-backed hash table from pieces to token IDs that avoids per-piece Python overhead.

    Each slot points to the last entry that hashed to it, so a collision only evicts a piece. Long
    pieces get an entry but no slot. Entry 0 is the empty piece and also signals a cache miss.
    """

    def __init__(self):
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._keys = _PADDING_MASKS[:1].copy()
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._entry_count, self.id_count = 1, 0

    def find(self, pieces: pa.Array) -> np.ndarray:
        results = []
        for keys in _keys(pieces):
            entries = self._slots.take(_slots(keys))
            differences = self._keys.take(entries, axis=0) ^ keys
            results.append(entries * (reduce(np.bitwise_or, differences.T) == 0))
        return np.concatenate(results)

    def add(self, pieces: pa.Array, encoded: pa.Array) -> np.ndarray:
        """Store the pieces' packed token IDs and return their entry indices."""
        keys, (ids, offsets) = np.concatenate([*_keys(pieces)]), unpack(
            encoded, TOKEN_ID_DTYPE
        )
        entries = self._entry_count + np.arange(len(pieces))
        self._keys = _append_with_resize(self._keys, self._entry_count, keys)
        self._offsets = _append_with_resize(
            self._offsets, self._entry_count, self.id_count + offsets
        )
        self._ids = _append_with_resize(self._ids, self.id_count, ids)
        self._entry_count += len(pieces)
        self.id_count += len(ids)
        is_short = np.diff(unpack(pieces)[1]) < _KEY_BYTES
        self._slots[_slots(keys)[is_short]] = entries[is_short]
        return entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries' concatenated token IDs and the token count of each entry."""
        ids, counts = [], []
        for batch in np.split(
            entries, range(_KEY_BATCH_SIZE, len(entries), _KEY_BATCH_SIZE)
        ):
            starts = self._offsets.take(batch)
            counts.append(self._offsets[1:].take(batch) - starts)
            ids.append(self._ids.take(concat_ranges(starts, counts[-1])))
        return np.concatenate(ids), np.concatenate(counts)


class PieceCache:
    """Encodes the distinct pieces of texts and caches the results.

    ``token_bytes`` maps each token ID to its length in bytes. Words are passed to the encoder in
    batches of ``batch_size``.
    """

    def __init__(
        self,
        encode: Callable[[str], Sequence[int]],
        token_bytes: np.ndarray,
        batch_size: int = 32,
        capacity: int = _MAX_CACHED_IDS,
    ):
        self._encode = encode
        self._token_bytes = token_bytes
        self._per_call = batch_size
        self._capacity = capacity
        self._known = _PieceHashTable()

    def encode(
        self, texts: pa.Array, unsplit_indices: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and offsets for all texts. Those at ``unsplit_indices`` are not split."""
        content, offsets = unpack(texts)
        is_split = _find_safe_splits(content)
        for index in unsplit_indices:
            is_split[offsets[index] : offsets[index + 1]] = False
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)

        if self._known.id_count > self._capacity:
            self._known = _PieceHashTable()
        pieces = pack(content, split_offsets)
        entries = self._known.find(pieces)
        cache_misses = np.flatnonzero(entries == 0)
        new_pieces = pieces.take(cache_misses).dictionary_encode()
        entries[cache_misses] = self._learn(new_pieces.dictionary)[
            new_pieces.indices.to_numpy()
        ]
        ids, counts = self._known.ids_of(entries)
        return ids, lengths_to_offsets(counts)[np.searchsorted(split_offsets, offsets)]

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache pieces. A *word* is a piece with a safe split point at both ends."""
        content, offsets = unpack(pieces)
        starts, ends = offsets[:-1], offsets[1:]
        ends_with_letter = _ENDS_LETTER[
            content[np.maximum(ends - 2, starts)], content[ends - 1]
        ]
        is_word = _ascii_non_letter_mask(content[starts]) & ends_with_letter
        words = pieces.filter(is_word)
        non_words = pieces.filter(~is_word)
        entries = np.empty(len(pieces), np.int64)
        entries[is_word] = self._known.add(words, self._encode_together(words))
        entries[~is_word] = self._known.add(
            non_words, encode_each(self._encode, to_bytes(non_words))
        )
        return entries

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Batch-encode words to amortize call overhead, splitting the output by token lengths."""
        content, word_ends = unpack(words)
        batch_offsets = [*word_ends[: -1 : self._per_call], len(content)]
        batches = (
            content[start:end].tobytes().decode()
            for start, end in pairwise(batch_offsets)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, batches)), TOKEN_ID_DTYPE
        )
        token_ends = lengths_to_offsets(self._token_bytes[ids])
        offsets = np.searchsorted(token_ends, word_ends)
        if not np.array_equal(token_ends.take(offsets, mode="clip"), word_ends):
            # Two adjacent words formed a special token, so fall back to encoding them separately.
            return encode_each(self._encode, to_bytes(words))
        return pack(ids, offsets)


def encode_each(
    encode: Callable[[str], Sequence[int]], texts: Sequence[bytes]
) -> pa.Array:
    """Return the packed token IDs of each text, calling the encoder once per text."""
    encoded = [
        np.array(encode(text.decode()), TOKEN_ID_DTYPE).tobytes() for text in texts
    ]
    return pa.array(encoded, pa.large_binary())
