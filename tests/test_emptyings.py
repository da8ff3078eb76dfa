"""Emptyings of bins on hand-worked fill histories."""

from __future__ import annotations

import datetime as dt

from kerbside.operators.emptyings import bin_emptyings
from tests import rows as R


def test_two_emptyings_across_months_whatever_the_arrival_order(spark):
    fills = [("2024-01-31T20:00:00Z", 60.0), ("2024-01-31T22:00:00Z", 90.0),
             ("2024-02-01T01:00:00Z", 5.0), ("2024-02-01T05:00:00Z", 30.0),
             ("2024-02-01T07:30:00Z", 0.0)]
    rows = [{"seq": 9 - k, "dev_id": "a", "time": time, "filllevel": fill}
            for k, (time, fill) in enumerate(fills)]
    replay = rows[2]
    replaced = {"seq": 1, "dev_id": "a", "time": "2024-01-31T22:00:00Z", "filllevel": 10.0}
    unusable = {"seq": 20, "dev_id": "a", "time": "2024-02-01T04:00:00Z", "filllevel": 255.0}
    found = bin_emptyings(R.bins(spark, [*rows, replay, replaced, unusable])).orderBy("emptied_by")

    def at(day, hour, minute=0):
        return dt.datetime(2024, 1, 31, hour, minute) + dt.timedelta(days=day)

    assert [tuple(row) for row in found.collect()] == [
        ("a", at(1, 1), at(0, 22), 90.0, 5.0, None),
        ("a", at(1, 7, 30), at(1, 5), 30.0, 0.0, 6.5)]
