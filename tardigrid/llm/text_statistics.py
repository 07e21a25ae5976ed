"""Surface-level text statistics for any language with whitespace-delimited words."""

import math
import operator
import string
from collections import Counter
from itertools import islice

import numpy as np

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "other_signs": string.punctuation.encode().translate(None, b".,"),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MEMBERSHIP = np.array(
    [
        [value in byte_class for value in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_SHORT_WORD_BYTES = 3

STATISTIC_NAMES = (
    "words",
    "word_length",
    "line_length",
    "vocabulary_growth",
    *_BYTE_CLASSES,
    "short_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
    "finished_lines",
)


def compute_text_statistics(text: bytes) -> list[float]:
    """Compute the statistics in :data:`STATISTIC_NAMES` for a complete UTF-8 text.

    Counts are log-transformed and ratios are square-root-transformed to stabilise their variance.
    All statistics are 0 for an empty text.
    """
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = (
        *(_BYTE_CLASS_MEMBERSHIP @ byte_counts / max(len(text), 1)),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) * per_word,
        (max(word_counts.values(), default=1) - 1) * per_word,
        sum(map(operator.eq, words, islice(words, 1, None))) * per_word,
        (len(lines) - len(set(lines))) * per_line,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) * per_line,
    )
    return [
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() * per_word),
        math.log1p(len(words) * per_line),
        math.log1p(len(word_counts)) / math.log1p(max(len(words), 1)),
        *map(math.sqrt, ratios),
    ]
