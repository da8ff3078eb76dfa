"""Numeric parsing of text-typed measures (CSV exports, counter messages)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits and an optional fraction; white space is trimmed first.
_COUNT_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
# Decimal number text accepted for a measure: sign, digits and/or fraction, exponent.
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(text: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(_col(text), r"^\s+|\s+\z", "")


def parse_count(text: Column | str) -> Column:
    """Count text such as ``'14'``, ``' 14'`` or ``'14.0'`` as a bigint.

    The value is truncated toward zero; empty, ``n/a`` or other text is null.
    """
    t = _trimmed(text)
    whole = F.regexp_extract(t, r"^([+-]?\d+)", 1)
    return F.when(t.rlike(_COUNT_PATTERN), whole.try_cast("bigint"))


def parse_measure(text: Column | str) -> Column:
    """Decimal text as a double; empty or non-numeric text is null."""
    t = _trimmed(text)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))
