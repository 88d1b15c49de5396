"""Number parsing and printing with the rules of the readings topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms the readings topic accepts.
# Event time: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Temperature: optional sign, digits with an optional point and fraction (or a
# point and a fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Characters a Java-style trim removes from both ends: U+0000 to U+0020.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def parse_long(text: Column) -> Column:
    """Signed 64-bit integer from strict decimal text; null when the text is
    not an optionally signed run of ASCII digits or does not fit 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Double from strict decimal text (see ``DECIMAL_PATTERN``); null for
    NaN, infinity words, empty or other text. A decimal too large for a double
    gives infinity: test with ``abs(x) < inf`` where only finite values count."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def double_to_text(x: Column) -> Column:
    """Shortest decimal that reads back to the same double, printed the Java
    way: at least one digit after the point ('23.0'); magnitudes of 10^7 and
    above or below 10^-3 in computer notation ('1.0E7'). Negative zero keeps
    its sign."""
    text = x.cast("string")
    negative_zero = (x == 0) & (F.atan2(x, F.lit(-1.0)) < 0)
    return F.when(negative_zero, F.lit("-0.0")).otherwise(text)
