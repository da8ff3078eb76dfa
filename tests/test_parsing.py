"""Time, position and count parsing on hand-made values, including bad ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.numbers import parse_count, parse_measure
from kerbside.functions.timeparse import local_hour, parse_instant, unwrap_date, utc_date


def _one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_accepted_time_spellings_name_one_instant(spark):
    values = [
        "2024-01-02T03:04:05Z",
        '{"$date": "2024-01-02T03:04:05Z"}',
        "2024-01-02T14:04:05+11:00",
        "2024-01-02T03:04:05.000Z",
        "2024-01-01T22:04:05-05:00",
    ]
    out = _one_column(spark, values, parse_instant)
    assert set(out) == {dt.datetime(2024, 1, 2, 3, 4, 5)}


def test_fraction_is_truncated_to_microseconds(spark):
    out = _one_column(spark, ["2024-01-02T03:04:05.1234567899Z", "2024-01-02T03:04:05.123456789Z",
                              "2024-01-02T03:04:05.5+01:00"], parse_instant)
    assert out == [None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
                   dt.datetime(2024, 1, 2, 2, 4, 5, 500000)]


def test_junk_and_impossible_times_are_null(spark):
    # made-up malformed times, as a faulty device or export might send them
    values = ["12:30", "2024", "", None, "yesterday", "NaN", "31/01/2024 10:00",
              "2024-13-45T99:00:00Z", "2024-02-30T00:00:00Z", "2023-02-29T00:00:00Z",
              "2024-01-02T03:04:05", " 2024-01-02T03:04:05Z", "2024-01-02T03:04:05Z ",
              "2024-01-02T03:04:05Z\n", "2024-01-02 03:04:05Z", "2024-01-02T03:04:05.Z",
              "2024-01-02T24:00:00Z", '{"$date": 5}', '{"$date": "2024"}', "{}"]
    assert _one_column(spark, values, parse_instant) == [None] * len(values)


def test_leap_day_is_valid(spark):
    assert _one_column(spark, ["2024-02-29T12:00:00Z"], parse_instant) == [
        dt.datetime(2024, 2, 29, 12)]


def test_unwrap_date_returns_member_or_input(spark):
    values = ['{"$date": "2024-01-02T03:04:05.000Z"}', '{"$date": 5}', "plain", "", None,
              '{"other": "x"}', '{"$date": "junk"}']
    out = _one_column(spark, values, unwrap_date)
    assert out == ["2024-01-02T03:04:05.000Z", '{"$date": 5}', "plain", "", None,
                   '{"other": "x"}', "junk"]


def test_positions_from_text_and_json(spark):
    # made-up positions, well-formed and malformed
    values = ["-37.8, 144.9", '{"lon":144.9,"lat":-37.8}', '{"lat": -37.8, "lon": 144.9}',
              "-37.8", "NaN, 1", "", None, " -37.8 ,144.9 ", "1, 2, 3", "a, b",
              '{"lat": "x", "lon": 1}', '{"lat": 1}', "+1.5, -2"]
    out = _one_column(spark, values, lambda c: parse_lat_lon(c))
    pairs = [None if r is None else (r["latitude"], r["longitude"]) for r in out]
    assert pairs == [(-37.8, 144.9), (-37.8, 144.9), (-37.8, 144.9), None, None, None, None,
                     (-37.8, 144.9), None, None, None, None, (1.5, -2.0)]


def test_counts_from_text(spark):
    values = ["14", "14.0", " 14", "-1", "", "n/a", None, "14.9", "-2.5", "1e3", "+7"]
    assert _one_column(spark, values, parse_count) == [14, 14, 14, -1, None, None, None, 14,
                                                        -2, None, 7]


def test_measures_from_text(spark):
    values = ["3.21", "", "NaN", "abc", "76", " 1.5 ", "-0.5", None]
    assert _one_column(spark, values, parse_measure) == [3.21, None, None, None, 76.0, 1.5,
                                                          -0.5, None]


def test_utc_date_and_local_hour_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-04-06T15:30:00Z",), ("2024-04-06T16:30:00Z",),
                                    ("2024-04-06T23:59:59Z",)], "x string")
        rows = df.select(utc_date(parse_instant("x")).alias("d"),
                         local_hour(parse_instant("x"), "Australia/Melbourne").alias("h")
                         ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["d"] for r in rows] == [dt.date(2024, 4, 6)] * 3
    # 15:30 UTC is 02:30 AEDT; 16:30 UTC is 02:30 AEST after clocks went back
    assert [r["h"] for r in rows] == [2, 2, 9]


def test_strict_rules_keep_only_the_narrow_forms(spark):
    from kerbside.functions.location import parse_lat_lon_text

    times = ["2024-01-02T03:04:05Z", '{"$date": "2024-01-02T03:04:05Z"}',
             "2024-01-02T14:04:05+11:00", "2024-01-02T03:04:05.5Z", "12:30", None]
    out = _one_column(spark, times, lambda c: parse_instant(c, strict=True))
    assert out == [dt.datetime(2024, 1, 2, 3, 4, 5)] * 2 + [None] * 4
    # made-up positions in both spellings
    positions = ["-37.8, 144.9", '{"lon":144.9,"lat":-37.8}', "-37.8", "NaN, 1", None]
    got = _one_column(spark, positions, parse_lat_lon_text)
    assert [None if r is None else (r["latitude"], r["longitude"]) for r in got] == [
        (-37.8, 144.9), None, None, None, None]


def _python_instant(text):
    """Plain-Python statement of the accepted time rule, for comparison."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r'\s*\{\s*"\$date"\s*:\s*"([^"\\]*)"\s*\}\s*', text)
    if m:
        text = m.group(1)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
                     r"(Z|([+-])(\d{2}):(\d{2}))", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, sign, oh, om = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if zone != "Z" and (int(oh) > 18 or int(om) > 59):
        return None
    micros = int((frac or "").ljust(6, "0")[:6])
    offset = dt.timedelta(0) if zone == "Z" else (1 if sign == "+" else -1) * dt.timedelta(
        hours=int(oh), minutes=int(om))
    return local - offset + dt.timedelta(microseconds=micros)


def test_parse_matches_the_rule_on_random_spellings(spark):
    import random

    rng = random.Random(8)
    values = []
    for _ in range(3000):
        y = rng.choice([1999, 2000, 2023, 2024, 2100])
        parts = [f"{y:04d}", f"{rng.randint(0, 13):02d}", f"{rng.randint(0, 32):02d}",
                 f"{rng.randint(0, 25):02d}", f"{rng.randint(0, 61):02d}",
                 f"{rng.randint(0, 61):02d}"]
        text = f"{parts[0]}-{parts[1]}-{parts[2]}T{parts[3]}:{parts[4]}:{parts[5]}"
        if rng.random() < 0.5:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 10)))
        text += rng.choice(["Z", "+11:00", "-05:30", "+10:00", "+19:00", "", "z", "+1100"])
        if rng.random() < 0.2:
            text = '{"$date": "' + text + '"}'
        if rng.random() < 0.05:
            text = " " + text
        values.append(text)
    got = _one_column(spark, values, parse_instant)
    assert got == [_python_instant(v) for v in values]
    assert sum(g is not None for g in got) > 300


def _python_position(text):
    """Plain-Python statement of the usable-position rule, for comparison."""
    import json
    import math
    import re

    if text is None:
        return None
    number = r"[+-]?\d+(\.\d+)?"
    if re.fullmatch(rf"\s*{number}\s*,\s*{number}\s*", text):
        a, b = text.split(",")
        return (float(a.strip()), float(b.strip()))
    if not text.lstrip().startswith("{"):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    lat, lon = obj.get("lat"), obj.get("lon")
    if any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in (lat, lon)):
        return None
    if not (math.isfinite(lat) and math.isfinite(lon)):
        return None
    return (float(lat), float(lon))


def test_positions_match_the_rule_on_random_spellings(spark):
    import random

    rng = random.Random(9)

    def num():
        return rng.choice(["-37.8136", "144.9631", "0", "-0.5", "12", "1e3", "NaN", "", "abc"])

    values = []
    for _ in range(2000):
        kind = rng.random()
        a, b = num(), num()
        if kind < 0.4:
            values.append(f"{rng.choice(['', ' '])}{a}{rng.choice([',', ', ', ' ,'])}{b}")
        elif kind < 0.8:
            body = rng.choice([f'"lon": {b}, "lat": {a}', f'"lat": {a}, "lon": {b}',
                               f'"lat": "{a}", "lon": {b}', f'"lat": {a}'])
            values.append("{" + body + rng.choice(["}", ""]))
        else:
            values.append(rng.choice([a, None, "", f"{a}, {b}, {a}"]))
    got = _one_column(spark, values, lambda c: parse_lat_lon(c))
    pairs = [None if r is None else (r["latitude"], r["longitude"]) for r in got]
    assert pairs == [_python_position(v) for v in values]
    assert sum(p is not None for p in pairs) > 200
