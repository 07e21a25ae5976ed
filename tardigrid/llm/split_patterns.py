"""Compile pre-tokenization regex patterns so that they split text the same way as tiktoken.

The ``regex`` package adopts new Unicode letters and digits before tiktoken's regex engine, which
treats them as symbols until then and so produces different token IDs around them. Arrow uses the
same Unicode version as that engine, so a character counts as a letter or digit only if Arrow agrees.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Maps each character class to its ASCII ranges (matched first for speed) and its Arrow predicate.
_CHARACTER_CLASSES = {
    r"\p{L}": ("a-zA-Z", pc.utf8_is_alpha),
    r"\p{N}": ("0-9", pc.utf8_is_numeric),
}


def compile_split_pattern(pattern: str) -> regex.Pattern:
    """Compile a pattern with restricted letter/digit classes, nested sets and simple case folding."""
    for class_name in _CHARACTER_CLASSES:
        pattern = pattern.replace(class_name, _restrict_character_class(class_name))
    return regex.compile(f"(?-f){pattern}", regex.VERSION1)


@cache
def _restrict_character_class(name: str) -> str:
    """Return a regex set for the named class, excluding characters that fail its Arrow predicate."""
    ascii_ranges, arrow_predicate = _CHARACTER_CLASSES[name]
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    class_chars = pa.array(
        map(regex.Match.group, regex.finditer(name, all_chars)), pa.string()
    )
    excluded_code_points = np.array(
        [
            ord(char.as_py())
            for char in class_chars.filter(pc.invert(arrow_predicate(class_chars)))
        ]
    )
    if not len(excluded_code_points):
        return name
    contiguous_runs = np.split(
        excluded_code_points, np.flatnonzero(np.diff(excluded_code_points) > 1) + 1
    )
    excluded_ranges = "".join(
        f"{chr(run[0])}-{chr(run[-1])}" for run in contiguous_runs
    )
    return f"[{ascii_ranges}[{name}--[{excluded_ranges}]]]"
