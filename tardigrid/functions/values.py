"""Strict parsing of raw values. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def epoch_ms(text: Column) -> Column:
    """Parse a string of 1 to 13 ASCII digits as epoch milliseconds; anything else is null."""
    return F.when(text.rlike(r"\A[0-9]{1,13}\z"), text.cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false``; anything else is null. Booleans pass through."""
    text = text.cast("string")
    return F.when(text == "true", True).when(text == "false", False)


def text_join_key(text: Column) -> Column:
    """Hash a string of any length into a non-null join key of at most 32 bytes."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def zero_if_tiny(number: Column, tolerance: float = 1e-6) -> Column:
    """Remove floating-point noise around zero."""
    return F.when(F.abs(number) <= tolerance, 0.0).otherwise(number)
