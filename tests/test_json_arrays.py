"""JSON documents that are arrays of objects, cut into objects over several tasks."""

from __future__ import annotations

from pathlib import Path

import pytest

from kerbside.plans import jobs
from kerbside.sources import store
from kerbside.sources.json_arrays import read_json_arrays
from kerbside.sources.tables import FOOTFALL_HISTORY

# Texts made up to hold what could be mistaken for the end of an object.
SOUND = {
    "one.json": '[{"region": "a}b", "numvisitors": 1}, {"region": "c\\"},{", "numvisitors": null}]',
    "two.json": '\n[\n\n{"numvisitors"\n:\n-1,"region":" \\\\"}\n,\n{}\n]\n',
    "none.json": " [ ] ",
    "no_document.json": "",
}
BROKEN = {
    "cut.json": '[{"region": "x"}, {"region": "y"',
    "open.json": '[{"region": "x"}',
    "comma.json": '[{"region": "x"},]',
    "missing.json": '[{"region": "x"} {"region": "y"}]',
    "type.json": '[{"region": "x"}, {"numvisitors": "many"}]',
    "after.json": '[{"region": "x"}] [{"region": "y"}]',
    "lines.json": '{"region": "x"}\n{"region": "y"}',
    "blank.json": " \n",
}


@pytest.fixture()
def folder(scratch) -> str:
    path = Path(scratch) / "documents"
    path.mkdir()
    for name, text in {**SOUND, **BROKEN}.items():
        (path / name).write_text(text)
    return str(path)


@pytest.mark.parametrize("block", ["128m", "7"])
def test_sound_documents_are_read_and_broken_ones_reported(spark, folder, block):
    before = {name: spark.conf.get(name) for name in
              ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, block)
    try:
        rows, broken = read_json_arrays(spark, folder, FOOTFALL_HISTORY)
        found = sorted(((r.region, r.datetime, r.numvisitors) for r in rows.collect()), key=str)
        names = {r.document.rsplit("/", 1)[1] for r in broken.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == sorted([("a}b", None, 1), ('c"},{', None, None), (" \\", None, -1),
                            (None, None, None)], key=str)
    assert names == set(BROKEN)


def test_import_appends_rows_and_lists_rejected_documents(spark, folder, scratch):
    for times in (1, 2):
        assert jobs.import_json_history(spark, folder, f"{scratch}/table").count() == 4
        assert spark.read.parquet(f"{scratch}/table/history").count() == 4 * times
    assert store.read_latest(spark, f"{scratch}/table/rejected").count() == len(BROKEN)
