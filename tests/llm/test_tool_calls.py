"""Tool calls linked to their results, on chat turns made up for the tests."""

from __future__ import annotations

import json

import pytest

from kerbside.llm.tool_calls import link_tool_calls

MESSAGES = ("conv_id bigint, turn int, text string, call_id string, "
            "calls array<struct<id string, name string, arguments string, uses array<string>>>")
TOOLS = [("add", "n", "integer", True), ("add", "x", "number", False), ("note", "text", "string", True),
         ("stop", None, None, None)]


@pytest.fixture()
def linked(spark):
    tools = spark.createDataFrame(TOOLS, "name string, param string, type string, required boolean")

    def run(rows):
        found = link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).collect()
        return sorted(((row.turn, row.place, row.call_id, row.status, row.step, row.line) for row in found), key=str)

    return run


def call(name, arguments, call_id="a", uses=None):
    return (call_id, name, arguments, uses)


def test_messages_given_twice_count_once(linked):
    rows = [(1, 0, "go", None, [call("add", '{"n":1}'), call("stop", "{}", "b", ["a"])]),
            (1, 1, "one", "a", None), (1, 2, "done", "b", None),
            (1, 3, "again", None, [call("stop", "{}", "b"), call("stop", "{}", None)]), (1, 4, "?", "c", None)]
    once = linked(rows)
    assert [(row[2], row[3], row[4]) for row in once] == [
        ("a", "ok", 0), ("b", "ok", 1), ("b", "repeated id", None), (None, "no id", None),
        ("c", "result without call", None)]
    assert linked(rows + rows) == once


def test_different_calls_in_one_place_leave_one(linked):
    rows = [(1, 0, "x", None, [call("add", '{"n":1}')]), (1, 0, "y", None, [call("add", '{"n":2}')]),
            (1, 1, "r", "a", None)]
    assert sorted(row[3] for row in linked(rows)) == ["ok", "repeated id"]


@pytest.mark.parametrize(("arguments", "status"), [
    ('{"n":1}', "ok"), ('{"n":1.0}', "ok"), ('{"n":1e0}', "ok"), ('{"n":123456789012345678901}', "ok"),
    ('{"n":1.5}', "invalid arguments"), ('{"n":15e-1}', "invalid arguments"), ('{"n":"1"}', "invalid arguments"),
    ('{"n":null}', "invalid arguments"), ('{"x":1}', "invalid arguments"), ('{"n":1,"y":1}', "invalid arguments"),
    ('{"n":1} x', "malformed arguments"), ("[1]", "malformed arguments"), ("", "malformed arguments"),
    (None, "malformed arguments")])
def test_arguments_are_checked(linked, arguments, status):
    (row,) = linked([(1, 0, "x", None, [call("add", arguments)]), (1, 1, "r", "a", None)])
    assert row[3] == status
    assert json.loads(row[5]).get("id") == "a"


def test_equal_arguments_give_equal_lines(linked):
    texts = ['{"n":1,"x":2.50}', ' {"x" : 2.5, "n":1.0}', '{"n":1e0,"x":25e-1}']
    lines = {linked([(1, 0, "x", None, [call("add", text)])])[0][5] for text in texts}
    assert lines == {'{"arguments":{"n":1,"x":2.5},"id":"a","name":"add"}'}
    (row,) = linked([(1, 0, "x", None, [call("note", r'{"text":"1.0, \"2.0"}')])])
    assert json.loads(row[5])["arguments"] == {"text": '1.0, "2.0'}


def test_circles_missing_tools_and_no_messages(linked):
    rows = [(1, 0, "x", None, [call("stop", "{}", "a", ["b"]), call("stop", "{}", "b", ["a"]),
                               call("fly", "{}", "c"), call("stop", "{}", "d")])]
    assert [row[3] for row in linked(rows)] == ["unresolved use", "unresolved use", "unknown tool", "no result"]
    assert linked([]) == []
