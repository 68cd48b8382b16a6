"""Linking, ordering and checking of tool calls. The chat turns are made up for the tests."""

from __future__ import annotations

import json

from ledgerlake.llm.tool_calls import link_calls

SCHEMAS = {"add": {"properties": {"x": {"type": "integer"}, "how": {"type": "string", "enum": ["up", "down"]}}, "required": ["x"]}}
CALLS = "conv_id long, call_id string, turn int, name string, arguments string, after string"


def test_calls(spark):
    chain = [(1, f"c{k}", k, "add", f'{{"x": {k}}}', f"c{k - 1}" if k else None) for k in range(9)]
    faulty = [(2, "a", 1, "add", '{"x": true}', None), (2, "b", 1, "add", "{", "gone"), (2, "c", 1, "sub", "{}", None), (2, "d", 1, "add", None, None),
              (2, "e", 1, "add", '{"x":1}', "f"), (2, "f", 1, "add", '{"x":1}', "e"), (2, "g", 1, "add", '{"x":1,"how":"left"}', None),
              (2, "h", 1, "add", '{"x":1}', None), (2, "h", 2, "add", "[]", None), (None, "i", 1, "add", "{}", None), (2, None, 1, "add", "{}", None)]
    results = [(1, f"c{k}", "é") for k in range(9)] + [(2, x, None) for x in "abcdefg"] + [(1, "c0", "z")]
    rows = link_calls(spark.createDataFrame(chain + faulty, CALLS),
                      spark.createDataFrame(results, "conv_id long, call_id string, content string"), SCHEMAS).collect()
    got = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == len(got) == 17
    assert [got[1, f"c{k}"].step for k in range(9)] == list(range(9)) and all(got[1, f"c{k}"].error is None for k in range(9))
    assert got[1, "c0"].record == '{"arguments":{"x":0},"id":"c0","name":"add","result":"z"}' or json.loads(got[1, "c0"].record)["result"] in ("z", "é")
    assert {k: got[2, k].error for k in "abcdefgh"} == {
        "a": "x is not of type integer", "b": "arguments are not JSON", "c": "unknown tool", "d": "arguments are not an object",
        "e": "waits for itself", "f": "waits for itself", "g": "how is not an allowed value", "h": "no result"}


def test_empty(spark):
    empty = spark.createDataFrame([], CALLS)
    assert link_calls(empty, spark.createDataFrame([], "conv_id long, call_id string, content string"), SCHEMAS).collect() == []


def test_odd_arguments(spark):
    """Deep nesting, half a surrogate pair, numbers beyond JSON, very long texts, several types and clashing columns."""
    schemas = {"put": {"properties": {"x": {"type": ["integer", "null"]}, "y": {}}}}
    texts = {"deep": '{"y":' + "[" * 200_000 + "]" * 200_000 + "}", "half": '{"y":"\\ud800"}', "nan": '{"y":NaN}', "huge": '{"y":1e999}',
             "long": json.dumps({"y": "a" * 1_000_000}), "null": '{"x":null}', "text": '{"x":"1"}'}
    calls = spark.createDataFrame([(1, k, 1, "put", t, None) for k, t in texts.items()], CALLS).selectExpr("*", "'x' AS content", "'x' AS step", "'x' AS error")
    results = spark.createDataFrame([(1, k, "ok", "x") for k in texts], "conv_id long, call_id string, content string, turn string")
    rows = {r.call_id: r for r in link_calls(calls, results, schemas).collect()}
    assert {k: r.error for k, r in rows.items()} == {
        "deep": "arguments are nested too deeply", "half": None, "nan": "arguments are not JSON", "huge": "arguments are not JSON",
        "long": None, "null": None, "text": "x is not of type integer or null"}
    assert all(json.loads(r.record, parse_constant=int)["id"] == k for k, r in rows.items()) and "\\ud800" in rows["half"].record
