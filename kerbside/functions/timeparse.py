"""Event-time parsing for the sensor feeds.

Devices send their event time as text in several spellings: ISO-8601 with a
``Z`` or a ``+HH:MM`` offset, with or without a fraction, or wrapped as a JSON
object ``{"$date": "..."}`` by the document store the history came from.
Everything here is a plain column expression, so it stays inside Spark's
generated code and is evaluated where the data lives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.json_text import is_json, starts_object

# The one accepted shape: a full local date and clock, an optional fraction of
# 1 to 9 digits, then 'Z' or a signed HH:MM offset, with nothing around it.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# The common spelling {"$date": "..."} with nothing else and no escapes, which
# is unwrapped with a pattern instead of a JSON parser.
_PLAIN_DATE_OBJECT = (
    r'^[ \t\r\n]*\{[ \t\r\n]*"\$date"[ \t\r\n]*:[ \t\r\n]*"([^"\\\x00-\x1f]*)"[ \t\r\n]*\}[ \t\r\n]*\z')

# Parsing format of a validated time: the fraction is optional and takes 1 to 9
# digits (Spark keeps microseconds, truncating the rest); XXX reads 'Z' or an
# offset.
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_member(text: Column) -> Column:
    """The top-level member ``$date`` of a JSON object, when it is a string."""
    member = F.try_variant_get(F.try_parse_json(text), "$['$date']", "variant")
    return F.when(is_json(text) & (F.schema_of_variant(member) == "STRING"),
                  member.cast("string"))


def unwrap_date(text: Column | str) -> Column:
    """The ``$date`` member of a wrapped time, any other value unchanged.

    Text that does not start with a brace is returned at once; the plain
    one-member object is unwrapped by a pattern; only other objects reach
    the JSON parser.
    """
    t = _col(text)
    return (
        F.when(~starts_object(t), t)
        .when(t.rlike(_PLAIN_DATE_OBJECT), F.regexp_extract(t, _PLAIN_DATE_OBJECT, 1))
        .otherwise(F.coalesce(_date_member(t), t))
    )


# The narrow form the original batch job accepted: whole seconds and a literal Z.
STRICT_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def parse_instant(text: Column | str, strict: bool = False) -> Column:
    """Parse event-time text into a UTC instant; null when missing or invalid.

    The text (or the ``$date`` member of a JSON-wrapped time) must be exactly
    ``YYYY-MM-DDTHH:MM:SS[.f{1,9}](Z|+HH:MM|-HH:MM)`` and name a real calendar
    date and clock. The fraction is truncated to microseconds, the precision
    of Spark timestamps. The result does not depend on the session time zone.
    With ``strict`` only whole-second UTC times ending in ``Z`` are accepted.
    """
    u = unwrap_date(text)
    shape = STRICT_INSTANT_PATTERN if strict else ISO_INSTANT_PATTERN
    return F.when(u.rlike(shape), F.try_to_timestamp(u, F.lit(_PARSE_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant on the UTC clock."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def local_hour(ts: Column | str, zone: str) -> Column:
    """Hour of day (0-23) of an instant on the wall clock of ``zone`` (DST applied)."""
    return utc_hour_of_day(F.from_utc_timestamp(_col(ts), zone))
