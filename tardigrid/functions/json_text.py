"""Strict JSON parsing on top of ``from_json``, which is too permissive on its own.

``from_json`` ignores trailing content after the first value, can resume after a syntax error, and
coerces objects to strings for string fields. Checks that re-parse a line are placed in later
``CASE`` branches, so only the rare suspicious lines incur that cost.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL_KEY = "tardigrid_end_of_text"
_CORRUPT_RECORD_COLUMN = "tardigrid_complaint"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def _append_sentinel(text: Column) -> Column:
    """Insert a sentinel key before the closing brace to detect whether all input was parsed."""
    suffix = f',"{_SENTINEL_KEY}":true}}'
    # Slicing bytes is much faster than slicing characters.
    prefix = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    regex_fallback = F.regexp_replace(text, rf"\}}{_WHITESPACE_PATTERN}\z", suffix)
    return F.when(text.endswith("}"), F.concat(prefix, F.lit(suffix))).otherwise(
        regex_fallback
    )


def _read(text: Column, *field_ddls: str) -> Column:
    """Parse the given fields, plus the end-of-input sentinel and the corrupt record column."""
    schema = ", ".join(
        [*field_ddls, f"{_SENTINEL_KEY} boolean", f"{_CORRUPT_RECORD_COLUMN} string"]
    )
    return F.from_json(_append_sentinel(text), schema, _JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    expected = F.struct(
        F.lit(True).alias(_SENTINEL_KEY),
        F.lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN),
    )
    is_empty_object = text.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )
    return _read(text).eqNullSafe(expected) | is_empty_object


def extract_member_columns(
    text: Column,
    name: str,
    data_type: str,
    build_columns: Callable[[Column], list[Column]],
) -> Column:
    """Parse one member of a JSON object and expand it with ``build_columns``, for ``select``.

    The member is null if the text is not a valid JSON object. A type mismatch within the member
    nulls only the affected field.

    Catalyst copies a projected expression into every filter it pushes down. That would parse each
    line several times and generate methods too large for the JVM to compile. ``inline`` prevents
    this, because these filters are not pushed through a generator.
    """

    def extract_member(parsed: Column) -> Column:
        # A type mismatch also sets the corrupt record column, but should not reject the line.
        is_valid = parsed[_SENTINEL_KEY] & (
            parsed[_CORRUPT_RECORD_COLUMN].isNull() | is_json_object(text)
        )
        return F.when(is_valid, parsed[name])

    member_array = F.transform(
        F.array(_read(text, f"{name} {data_type}")), extract_member
    )
    return F.inline(
        F.transform(member_array, lambda value: F.struct(*build_columns(value)))
    )


def is_string_at(text: Column, path: str) -> Column:
    """Check whether the JSON value at ``path`` is a string."""
    variant = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.schema_of_variant(variant) == "STRING"


def scalar_text(parsed: Column, text: Column, path: str) -> Column:
    """Return the parsed string field, or null if the value at ``path`` is an object or array."""
    looks_nested = parsed.startswith("[") | parsed.startswith('{"') | (parsed == "{}")
    return F.when(
        ~looks_nested | (parsed.isNotNull() & is_string_at(text, path)), parsed
    )


def json_type(variant_schema: Column) -> Column:
    """Map ``schema_of_variant`` to a JSON type: string, number, boolean, null, object or array."""
    return (
        F.when(variant_schema.isNull() | (variant_schema == "VOID"), "null")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )
