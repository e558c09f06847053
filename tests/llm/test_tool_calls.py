"""Tool calls linked with results, on made-up calls."""

from __future__ import annotations

from reviewlens.llm.tool_calls import link_tool_calls


def test_calls_are_linked_checked_and_ordered(spark):
    calls = [
        ("c", "b", "add", '{"y": 2, "x": 1.50}', "a"), ("c", "a", "add", '{"x": "1"}', None), ("c", "d", "none", "{", "b"),
        ("c", "e", "add", '{"x":1,"y":1}', "f"), ("c", "f", "add", '{"x":1,"y":1}', "e"), ("c", None, "add", "{}", None),
    ]
    tools = [("add", "x", "number", True), ("add", "y", "integer", True)]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conversation string, call_id string, name string, arguments string, after_id string"),
        spark.createDataFrame([("c", "b", "3"), ("c", "z", "?")], "conversation string, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    ).orderBy("position").collect()
    assert [(r.call_id, r.position, r.level) for r in found] == [("a", 0, 0), ("b", 1, 1), ("d", 2, 2), ("e", 3, None), ("f", 4, None)]
    assert found[0].problems == ["missing y", "wrong type x"] and found[2].problems == ["unknown tool"]
    assert found[1].line == '{"arguments":{"x":1.5,"y":2},"id":"b","name":"add","result":"3"}'
