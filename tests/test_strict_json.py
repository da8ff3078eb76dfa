"""Times, positions and messages that only resemble JSON; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.timeparse import unwrap_date


def _apply(spark, function, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    return [r[0] for r in rows.orderBy("k").select(function(F.col("text"))).collect()]


def test_only_a_string_date_of_a_whole_object_is_unwrapped(spark):
    same = ['{"$date": "x", "b": 2} junk', '{"$date": 5, "n": {"$date": "x"}}', "{'$date': 'x'}",
            "2024", "", None]
    assert _apply(spark, unwrap_date, same) == same
    wrapped = ['{"$date": "x"}', '{"b": 2,\n"$date": "x"}', '\n{"$date": "x", "b": {"$date": 1}}']
    assert _apply(spark, unwrap_date, wrapped) == ["x"] * 3


def test_positions_are_read_from_whole_json_objects_only(spark):
    bad = ['{"lat":1.5,"lon":2.5} junk', "{'lat':1.5,'lon':2.5}", '{"lat":01,"lon":2}', None]
    assert _apply(spark, parse_lat_lon, bad) == [None] * 4
    good = ['\n{"lat":1.5,"lon":2.5}', '{"lon":2.5,"lat":1.5}', '{"lon":2.5,"x":0,"lat":1.5}']
    assert [tuple(p) for p in _apply(spark, parse_lat_lon, good)] == [(1.5, 2.5)] * 3
