"""Strict checks of JSON text; Spark's own readers accept more than JSON allows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'
# Outside strings: quotes of any kind, control characters, and numbers such as 01.
_NOT_JSON = r"""['"\x00-\x08\x0b\x0c\x0e-\x1f]|(?<![0-9.eE+-])-?0[0-9]"""


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value (RFC 8259), never null.

    Spark's readers stop at the end of the first value, so the text is read
    as a member and as an array element: only one whole value fits both.
    """
    return F.coalesce(
        (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & ~F.regexp_replace(text, _STRING, "").rlike(_NOT_JSON), F.lit(False))


def starts_object(text: Column) -> Column:
    """True when a brace is the first character that is not white space."""
    return F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{")
