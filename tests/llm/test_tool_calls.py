"""Linking of made-up tool calls."""

import json

import pytest

from shelfwise.llm.tool_calls import canonical, checked, link_calls, problems

SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "array", "items": {"type": "number"}}}}}


def test_calls_are_linked_ordered_and_checked(spark):
    call = lambda conv, turn, i, a, name="add": (conv, turn, i, name, a if isinstance(a, str) else json.dumps(a))
    calls = [call(1, 5, "x", {"b": [1.0], "a": 1}), call(1, 2, "y", {"a": 2, "u": "$result:x"}), call(1, 3, "z", {"a": 1, "u": ["$result:y", "$result:x"]}),
             call(1, 3, "z", {"a": 1, "u": ["$result:y", "$result:x"]}), call(2, 1, "x", {"a": "1", "u": "$result:q"}), call(2, 2, "p", {"a": 1, "u": "$result:r"}),
             call(2, 3, "r", {"a": 1, "u": "$result:p"}), call(2, 4, "bad", "{"), call(2, 5, "t", {}, "fly"), call(3, 1, "s", {"a": 1}), call(3, 2, "s", {"a": 2}),
             (None, 1, "x", "add", "{}"), (1, 9, None, "add", None)]
    results = [(1, 6, "x", "é"), (1, 7, "x", "later"), (1, 8, "y", None), (2, 9, "x", "r"), (9, 1, "x", "none"), (None, 1, None, "z")]
    rows = link_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"), SCHEMAS).collect()
    alone = [r for r in rows if "arguments" not in json.loads(r.record)]
    assert {(r.conv_id, r.call_id, r.turn, *r.problems, json.loads(r.record)["result"]) for r in alone} == {
        (1, "x", 7, "not the first result", "later"), (9, "x", 1, "matches no call", "none"), (None, None, 1, "no identifier", "z")}
    assert len(rows) - len(alone) == len(set(calls))
    more = {(r.conv_id, r.call_id, r.turn): r for r in rows if r not in alone and (None in (r.conv_id, r.call_id) or (r.conv_id, r.turn) == (3, 2))}
    assert {k: r.problems[:2] for k, r in more.items()} == {
        (None, "x", 1): ["no identifier", "no result"], (1, None, 9): ["no identifier", "no result"], (3, "s", 2): ["identifier used again", "no result"]}
    assert json.loads(more[3, "s", 2].record)["arguments"] == {"a": 2}
    got = {(r.conv_id, r.call_id): r for r in rows if r not in alone and r not in more.values()}
    assert {k: r.level for k, r in got.items()} == {(1, "x"): 0, (1, "y"): 1, (1, "z"): 2, (2, "x"): 0, (2, "p"): None, (2, "r"): None,
                                                  (2, "bad"): 0, (2, "t"): 0, (3, "s"): 0}
    assert got[1, "x"].record == '{"arguments":{"a":1,"b":[1]},"id":"x","name":"add","result":"é"}' and got[1, "x"].n_results == 2
    assert [got[k].problems for k in ((1, "x"), (1, "y"), (1, "z"), (2, "x"), (2, "p"), (2, "bad"), (2, "t"), (3, "s"))] == [
        [], [], ["no result"], ["uses an unknown call", "$.a: not integer"], ["no result", "in a circle"], ["no result", "arguments are no JSON"],
        ["no result", "unknown tool"], ["identifier used again", "no result"]]


def test_canonical_json_and_schema():
    assert canonical({"b": 2.0, "a": [1.5, {"d": None, "c": True}]}) == '{"a":[1.5,{"c":true,"d":null}],"b":2}'
    assert problems(True, {"type": "integer"}) == ["$: not integer"]
    assert problems({"x": 3}, {"additionalProperties": False, "properties": {}}) == ["$.x: unknown"]


@pytest.mark.parametrize("value, schema, found", [
    (2.0, {"type": "integer"}, []), (2.5, {"type": "integer"}, ["$: not integer"]), (None, {"type": ["string", "null"]}, []),
    (3, {"type": ["string", "null"]}, ["$: not string or null"]), ("a", {"minimum": 3}, []), (2, {"minimum": 3}, ["$: out of range"]),
    (3, {"exclusiveMaximum": 3}, ["$: out of range"]), ("abc", {"maxLength": 2}, ["$: out of range"]), ([1], {"minItems": 2, "maxLength": 0}, ["$: out of range"]),
    (True, {"enum": [1]}, ["$: not one of the values"]), (1.0, {"enum": [1]}, []), ("b", {"const": "a"}, ["$: not one of the values"]),
    ("a", {"pattern": "b", "title": "t"}, ["$: schema keyword pattern is not supported"]),
    (1, {"type": "float"}, ["$: schema type float is not known", "$: not float"]),
    ({"x": "1"}, {"additionalProperties": {"type": "integer"}}, ["$.x: not integer"]), ({"x": 1}, {"properties": {"x": False}}, ["$.x: not allowed"])])
def test_schemas(value, schema, found):
    assert problems(value, schema) == found


@pytest.mark.parametrize("text, found, record", [
    ('"\\ud800"', [], r'{"arguments":"\ud800"}'), ("NaN", ["arguments are no JSON"], '{"arguments":"NaN"}'),
    ("[1e999]", ["arguments are no JSON"], '{"arguments":"[1e999]"}'), (None, ["arguments are no JSON"], '{"arguments":null}'),
    ("9" * 5000, ["arguments are no JSON"], None), ("[" * 100_000 + "]" * 100_000, ["arguments are nested too deeply"], None),
    ("[" * 900 + "]" * 900, None, None)])
def test_any_argument_text_has_a_result(text, found, record):
    got = checked(text, {}, {})
    assert found in (None, got[0]) and record in (None, got[1])
    got[1].encode()


def test_odd_arguments_do_not_end_the_job(spark):
    texts = ['{"\\ud800": 1}', "[" * 5000, "[" * 5000 + "]" * 5000, '{"a": Infinity}', "", None]
    calls = spark.createDataFrame([(1, i, str(i), "add", x) for i, x in enumerate(texts)], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn int, call_id string, content string")
    strict = {"add": {"additionalProperties": False}}
    rows = sorted(link_calls(calls, results, strict).collect(), key=lambda r: r.turn)
    assert [r.problems[1:] for r in rows] == [[r"$.\ud800: unknown"], ["arguments are no JSON"], ["arguments are nested too deeply"]] + [["arguments are no JSON"]] * 3
