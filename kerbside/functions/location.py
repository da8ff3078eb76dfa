"""Device position parsing.

A position arrives as ``"lat, lon"`` text (the portal export and the batch
history) or as a JSON object ``{"lon": .., "lat": ..}`` (the live feed, stored
as text). Anything else - one number, ``NaN``, empty text - is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.json_text import is_json, starts_object

# One finite decimal number: optional sign, digits, optional fraction.
_NUMBER = r"[+-]?\d+(\.\d+)?"
# "lat, lon": two numbers around a single comma, white space allowed around each.
PAIR_PATTERN = rf"^\s*{_NUMBER}\s*,\s*{_NUMBER}\s*\z"

_LAT_LON_SCHEMA = "lat double, lon double"

# The common JSON spellings {"lon": x, "lat": y} and {"lat": y, "lon": x} with
# plain decimal numbers, read by a pattern instead of a JSON parser.
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?)"
_LON_FIRST = rf'^\s*\{{\s*"lon"\s*:\s*{_JSON_NUMBER}\s*,\s*"lat"\s*:\s*{_JSON_NUMBER}\s*\}}\s*\z'
_LAT_FIRST = rf'^\s*\{{\s*"lat"\s*:\s*{_JSON_NUMBER}\s*,\s*"lon"\s*:\s*{_JSON_NUMBER}\s*\}}\s*\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _position(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("latitude"), lon.alias("longitude"))


def parse_lat_lon(text: Column | str) -> Column:
    """Struct ``<latitude double, longitude double>``, or null when unusable.

    Patterns read the text form and the plain JSON forms, whose numbers are
    always finite. Any other object goes through the JSON parser and is
    checked for NaN and infinities; text not starting with a brace never
    reaches it.
    """
    t = _col(text)
    parts = F.split(t, ",")
    from_text = _position(F.trim(F.get(parts, 0)).try_cast("double"),
                          F.trim(F.get(parts, 1)).try_cast("double"))

    def extract(pattern: str, group: int) -> Column:
        return F.regexp_extract(t, pattern, group).cast("double")

    obj = F.from_json(t, _LAT_LON_SCHEMA)
    from_json = F.when(_finite(obj["lat"]) & _finite(obj["lon"]),
                       _position(obj["lat"], obj["lon"]))
    is_object = starts_object(t) & is_json(t)
    return (
        F.when(t.rlike(PAIR_PATTERN), from_text)
        .when(~starts_object(t), F.lit(None))
        .when(t.rlike(_LON_FIRST), _position(extract(_LON_FIRST, 2), extract(_LON_FIRST, 1)))
        .when(t.rlike(_LAT_FIRST), _position(extract(_LAT_FIRST, 1), extract(_LAT_FIRST, 2)))
        .when(is_object, from_json)
    )


def parse_lat_lon_text(text: Column | str) -> Column:
    """Like :func:`parse_lat_lon` but accepting only ``"lat, lon"`` text.

    This is the narrow rule of the original batch job, which dropped every
    position sent as a JSON object.
    """
    t = _col(text)
    parts = F.split(t, ",")
    lat = F.trim(F.get(parts, 0)).try_cast("double")
    lon = F.trim(F.get(parts, 1)).try_cast("double")
    return F.when(
        t.rlike(PAIR_PATTERN), F.struct(lat.alias("latitude"), lon.alias("longitude"))
    )
