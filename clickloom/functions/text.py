"""Normalisation of labels with inconsistent case and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, upper

# Code points with Unicode's White_Space property. Spark's `trim` only strips ASCII spaces.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def lower_trimmed(text: Column | str) -> Column:
    """Trim the text and convert it to lowercase."""
    return lower(trimmed(text))


def upper_trimmed(text: Column | str) -> Column:
    """Trim the text and convert it to uppercase."""
    return upper(trimmed(text))


def upper_trimmed_sql(column: str) -> str:
    """Return the SQL for `upper_trimmed`, for use in views."""
    escaped_whitespace = "".join(
        f"\\u{code_point:04x}" for code_point in WHITESPACE_CODE_POINTS
    )
    return f"upper(btrim({column}, '{escaped_whitespace}'))"


def single_spaced(text: Column | str) -> Column:
    """Collapse each run of whitespace into a single space."""
    return regexp_replace(text, f"[{WHITESPACE}]+", " ")
