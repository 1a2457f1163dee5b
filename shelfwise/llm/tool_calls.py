"""Linking tool calls of conversations with their results.

Calls and results are joined by their identifier within a conversation, checked
against the tools' argument schemas and put in an order in which every call
follows the calls whose results it uses.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import attach, discard, map_batches, stored, type_of

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
BOUNDS = {  # what each limit measures, and whether a measure is within it
    "minimum": (lambda x: x, lambda x, limit: x >= limit), "maximum": (lambda x: x, lambda x, limit: x <= limit),
    "exclusiveMinimum": (lambda x: x, lambda x, limit: x > limit), "exclusiveMaximum": (lambda x: x, lambda x, limit: x < limit),
    "minLength": (len, lambda x, limit: x >= limit), "maxLength": (len, lambda x, limit: x <= limit),
    "minItems": (len, lambda x, limit: x >= limit), "maxItems": (len, lambda x, limit: x <= limit)}
CHECKED = {"type", "enum", "const", "required", "properties", "additionalProperties", "items", *BOUNDS}
REMARKS = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}


def encodable(text: str) -> str:
    """text with lone surrogates, which no encoding can hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no blanks; whole numbers have no fraction."""
    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() else x

    return encodable(json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def parse(text: str | None):
    """Value of a JSON text. NaN, Infinity and numbers beyond the range of a double are errors."""
    def number(digits: str) -> float:
        if not math.isfinite(value := float(digits)):
            raise ValueError(digits)
        return value

    return json.loads(text or "", parse_float=number, parse_constant=number)


def _is(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def problems(value, schema: dict | bool, at: str = "$") -> list[str]:
    """Departures of a value from a schema, and keywords and types of the schema that are not known here.

    Checked are type, enum, const, required, properties, additionalProperties,
    items and the limits of numbers, lengths and lists. Limits hold for values of
    their kind only: a minimum says nothing about a text.
    """
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    found = [f"{at}: schema keyword {k} is not supported" for k in sorted(schema.keys() - CHECKED - REMARKS)]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    found += [f"{at}: schema type {k} is not known" for k in kinds if k not in TYPES]
    if kinds and not any(_is(value, k) for k in kinds if k in TYPES):
        return found + [f"{at}: not {' or '.join(kinds)}"]
    allowed = [*schema.get("enum", []), *([schema["const"]] if "const" in schema else [])]
    if ("enum" in schema or "const" in schema) and canonical(value) not in map(canonical, allowed):
        found.append(f"{at}: not one of the values")
    limits = [k for k in BOUNDS if k in schema and _is(value, "string" if "Length" in k else "array" if "Items" in k else "number")]
    if not all(BOUNDS[k][1](BOUNDS[k][0](value), schema[k]) for k in limits):
        found.append(f"{at}: out of range")
    if isinstance(value, dict):
        fields, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in fields:
                found += problems(value[k], fields[k], f"{at}.{k}")
            else:
                found += [f"{at}.{k}: unknown"] if others is False else problems(value[k], others, f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            found += problems(x, schema["items"], f"{at}[{i}]")
    return found


def checked(text: str | None, schema: dict | None, call: dict) -> tuple[list[str], str]:
    """Problems of a call's arguments, and the call with them as canonical JSON; unreadable arguments stay text."""
    try:
        value = parse(text)
        found = ["unknown tool"] if schema is None else [encodable(x) for x in problems(value, schema)]
        return found, canonical({"arguments": value, **call})
    except RecursionError:
        found = ["arguments are nested too deeply"]
    except ValueError:
        found = ["arguments are no JSON"]
    return found, canonical({"arguments": text, **call})


def _levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """(node, level): 0 for a call that uses no other, else one more than the highest that it uses.

    A round settles the calls whose uses are all settled, and passes on only the
    rest. Calls in a circle, or behind one, get no level.
    """
    open_ = stored(uses.distinct())
    levels, level = calls.join(open_.select("node").distinct(), "node", "left_anti").withColumn("level", F.lit(0)), 0
    newest = levels = stored(levels)
    while not (newest.isEmpty() or open_.isEmpty()):
        level += 1
        left = stored(open_.join(newest.selectExpr("node AS used"), "used", "left_anti").select("node", "used"))
        newest = stored(open_.select("node").distinct().join(left, "node", "left_anti").withColumn("level", F.lit(level)))
        levels = levels.unionByName(newest)
        discard(open_)
        open_ = left
    return levels


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each different call of calls (conv_id, turn, call_id, name, arguments), linked with results
    (conv_id, turn, call_id, content), and one for each different result that is linked with no call.

    arguments is JSON; a string "$result:ID" anywhere in it uses the result of
    call ID. Rows: conv_id, call_id, turn, level, name, n_results, problems and
    record, the call with its result as canonical JSON. Sorted by level and turn,
    every call of a conversation follows those that it uses.

    Of several calls or results with one identifier the earliest are linked. The
    others have rows of their own, and different calls with one identifier are a
    problem; repeated rows are not. A missing identifier or result, an unknown
    tool, arguments that are no JSON, nested too deeply or do not fit the schema, a
    use of an unknown call and a circle of uses are problems too (a circle has no level).

    Rows of results have no level, name and n_results, and no arguments in record;
    their problem is "no identifier", "matches no call" or "not the first result".
    """
    key = ["conv", "call"]
    named = [F.col("conv_id").alias("conv"), F.col("call_id").alias("call")]
    every = calls.select(*named, "turn", "name", "arguments").distinct()
    every = stored(every.withColumn("node", F.md5(F.to_json(F.struct(*every.columns)).cast("binary"))))
    first = every.filter("conv IS NOT NULL AND call IS NOT NULL").groupBy(key).agg(
        F.min(F.struct("turn", "name", "arguments", "node")).alias("of"), F.count(F.lit(1)).alias("n"))
    first = stored(first.select(*key, F.col("of.node").alias("first"), (F.col("n") > 1).alias("reused")))
    answers = results.groupBy(*named).agg(F.count(F.lit(1)).alias("n_results"), F.min(F.struct("turn", "content")).alias("answer"))
    answers = stored(first.join(answers, key).select(*key, F.col("first").alias("node"), "n_results", "answer"))

    used = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$result:([^"]*)"'), 1))).alias("call")
    uses = stored(attach(every.select("node", "conv", used), first, key).select("node", F.col("first").alias("used")))
    unknown = stored(uses.filter("used IS NULL").groupBy("node").agg(F.count(F.lit(1)).alias("unknown")))
    levels = stored(_levels(every.select("node"), uses.filter("used IS NOT NULL")))
    rows = attach(every, first.select(*key, "reused"), key)
    for table in (answers.drop(*key), levels, unknown):
        rows = attach(rows, table, "node")

    def start():
        def check(conv, call, turn, name, arguments, reused, n_results, content, level, unknown):
            found, records = [], []
            for of, c, tool, text, again, n, answer, at, lost in zip(*(x.to_pylist() for x in (
                    conv, call, name, arguments, reused, n_results, content, level, unknown)), strict=True):
                own = ["no identifier"] * (of is None or c is None) + ["identifier used again"] * bool(again) + ["no result"] * (not n) + ["in a circle"] * (at is None) + \
                    ["uses an unknown call"] * bool(lost)
                wrong, record = checked(text, schemas.get(tool), {"id": c, "name": tool, "result": answer})
                found.append(own + wrong)
                records.append(record)
            return [conv, call, turn, level, name, [n or 0 for n in n_results.to_pylist()], found, records]
        return check

    types = f"conv_id {type_of(calls, 'conv_id')}, call_id {type_of(calls, 'call_id')}, turn {type_of(calls, 'turn')}, level int, name string, " \
        "n_results long, problems array<string>, record string"
    linked = map_batches(rows.select("conv", "call", "turn", "name", "arguments", "reused", "n_results", "answer.content", "level", "unknown"), start, types)

    problem = F.expr("CASE WHEN conv IS NULL OR call IS NULL THEN 'no identifier' WHEN node IS NULL THEN 'matches no call' "
                     "WHEN NOT struct(turn, content) <=> answer THEN 'not the first result' END")
    left = attach(results.select(*named, "turn", "content").distinct(), answers, key).withColumn("problem", problem).filter("problem IS NOT NULL")

    def alone():
        def listed(conv, call, turn, content, problem):
            none = [None] * len(conv)
            records = [canonical({"id": c, "result": x}) for c, x in zip(call.to_pylist(), content.to_pylist(), strict=True)]
            return [conv, call, turn, none, none, none, [[x] for x in problem.to_pylist()], records]
        return listed

    return linked.unionByName(map_batches(left.select(*key, "turn", "content", "problem"), alone, types))
