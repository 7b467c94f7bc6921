"""Expressions that decode and parse untrusted bytes and strings without raising errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    expr,
    lower,
    regexp_replace,
    try_validate_utf8,
    when,
)

UNKNOWN_SYMBOL = "unknown"

# Spark's cast alone would also accept "NaN", "Infinity", "1f" and hexadecimal floats.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Matches well-formed UTF-8 multi-byte sequences (RFC 3629), with one character per byte.
_UTF8_MULTIBYTE_PATTERN = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)


def finite_number(text: str) -> Column:
    """Parse the SQL expression ``text`` as a double; null unless it is a finite decimal number."""
    double_sql = f"try_cast({text} AS double)"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({double_sql}) < double('inf') "
        f"THEN {double_sql} END"
    )


def whole_number(text: str) -> Column:
    """Parse ``text`` as a bigint, such as ``12`` or ``1.2e1``; null if it has a fractional part."""
    double_sql = f"try_cast({text} AS double)"
    return expr(
        f"coalesce(try_cast({text} AS bigint), CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' "
        f"AND {double_sql} % 1 = 0 THEN try_cast({double_sql} AS bigint) END)"
    )


def decode_utf8_strict(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(value.cast("string"))


def decode_utf8_lossy(value: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes. Any U+FFFD in the input is preserved."""
    sanitized = regexp_replace(
        decode(value, "ISO-8859-1"), rf"({_UTF8_MULTIBYTE_PATTERN})|[\x80-\xFF]", "$1"
    )
    return encode(sanitized, "ISO-8859-1").cast("string")


def normalize_symbol(symbol: Column) -> Column:
    """Lowercase a symbol, using ``UNKNOWN_SYMBOL`` if it is null or empty.

    The result is never empty because an empty partition value is read back as null.
    """
    return when(symbol != "", lower(symbol)).otherwise(UNKNOWN_SYMBOL)
