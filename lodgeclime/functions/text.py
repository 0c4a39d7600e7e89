"""Numeric parsing and text normalization for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_replace,
    trim,
    when,
)

from lodgeclime.functions.columns import ColumnOrName, as_column

# A decimal number with an optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def to_number(text: ColumnOrName) -> Column:
    """Parse text as a double, ignoring surrounding whitespace; null if it isn't a decimal number.

    A plain cast would also accept `12d`, `0x1p3` and `NaN`.
    """
    text = as_column(text)
    return when(text.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z"), text.try_cast("double"))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark 4."""
    text = as_column(text)
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) != length(text), normalized).otherwise(text)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim text and collapse each run of Unicode whitespace to a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize Unicode form, case and whitespace for comparison."""
    return normalize_whitespace(lower(normalize_nfc(text)))
