"""Parsing of raw delimited log lines.

Lines are split literally: there is no quoting or escaping, empty fields are
kept (leading and trailing ones too), and only one trailing carriage return is
removed so CRLF and LF logs give the same fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional point and fraction or
# a point and digits, then an optional exponent. Rejects nan, inf, hex, '1.5d'.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One or more ASCII digits and nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"


def strip_line_ending(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.char_length(line) - 1)).otherwise(line)


def java_quote(literal: str) -> str:
    """Quote a literal for a Java regular expression; a lone character in the form that Java splits on without one."""
    if len(literal) == 1 and literal.isascii():
        return literal if literal.isalnum() else "\\" + literal
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_literal(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping every empty field."""
    if not delimiter:
        raise ValueError("delimiter must not be empty")
    return F.split(text, java_quote(delimiter), -1)


def count_fields(text: Column, delimiter: str) -> Column:
    """Size of :func:`split_literal`, without the split."""
    rest = F.replace(text, F.lit(delimiter), F.lit(""))
    return F.lit(1) + ((F.octet_length(text) - F.octet_length(rest)) / len(delimiter.encode())).cast("int")


def is_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(text.rlike(DIGITS_PATTERN), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal after trimming spaces; anything else gives null."""
    value = decimal_value(text)
    return F.when(is_finite(value), value)


def decimal_value(text: Column) -> Column:
    """Like :func:`parse_decimal`, but infinite where the number is too large for a double."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))
