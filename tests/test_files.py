"""Round trips through the portal CSV form and the JSON history export."""

from __future__ import annotations

import csv
from pathlib import Path

from kerbside.operators.cleaning import typed_backfill
from kerbside.functions.numbers import parse_count
from kerbside.plans.jobs import export_csv
from kerbside.sources.files import read_json_history, read_portal_csv, write_portal_csv
from kerbside.sources.tables import BIN_BACKFILL, FOOTFALL_HISTORY


def test_portal_csv_round_trip(spark, scratch):
    rows = [("2024-02-14T23:51:00+00:00", "lvl7-1", "3.21", "1", "", "-37.8, 144.9",
             "bin sensor 1", "19.4"),
            ("2024-02-14T23:37:00+00:00", "lvl7-2", "", "", "76", "", "", "10.6"),
            ("2024-02-14T23:37:00+00:00", "lvl7-2", "", "", "76", "", "", "10.6")]
    df = spark.createDataFrame(rows, BIN_BACKFILL)
    write_portal_csv(df, f"{scratch}/export")
    back = read_portal_csv(spark, f"{scratch}/export")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    typed = sorted(map(tuple, typed_backfill(back).select("dev_id", "latitude", "filllevel")
                       .collect()), key=str)
    assert typed == [("lvl7-1", -37.8, None), ("lvl7-2", None, 76.0), ("lvl7-2", None, 76.0)]


def test_json_history_round_trip(spark, scratch):
    rows = [("north:gate", "2024-01-01T11:00:00+11:00", 4), ("Park Loop ", None, None),
            ("Riverside", "2024-01-01T00:00:00Z", -1)]
    df = spark.createDataFrame(rows, FOOTFALL_HISTORY)
    df.write.json(f"{scratch}/history")
    back = read_json_history(spark, f"{scratch}/history")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_exported_csv_is_read_back_unchanged_by_a_standard_reader(spark, scratch):
    values = [" outer spaces ", 'a "quoted" word', "comma, semicolon;", '{"lat": -37.8, "lon": 144.9}']
    rows = spark.createDataFrame([(k, value) for k, value in enumerate(values)], "seq int, name string")
    export_csv(rows.coalesce(1), f"{scratch}/standard")
    (path,) = Path(f"{scratch}/standard").glob("part-*.csv")
    with path.open(newline="") as file:
        assert [row["name"] for row in csv.DictReader(file)] == values


def test_counts_may_stand_between_any_white_space(spark):
    rows = spark.createDataFrame([("\t14",), ("14\n",), (" 14.0 ",)], "text string")
    assert [row[0] for row in rows.select(parse_count("text")).collect()] == [14, 14, 14]
