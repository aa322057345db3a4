"""Tool calls against plain Python versions. All calls, tools and conversations are made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F

from pricepanel.llm import tool_calls
from pricepanel.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, tool string, arguments string, needs array<string>"
RESULTS = "conv_id long, call_id string, content string"
TOOLS = "tool string, schema string"


def levels_by_hand(needs: dict[str, set[str]]) -> dict[str, int | None]:
    done: dict[str, int | None] = {}
    while True:
        ready = {c: 1 + max((done[n] for n in ns), default=-1) for c, ns in needs.items() if c not in done and all(n in done for n in ns)}
        if not ready:
            return {c: done.get(c) for c in needs}
        done |= ready


@pytest.mark.parametrize("at_once", [2000, 12, 0])
def test_levels_of_random_calls(spark, monkeypatch, at_once):
    monkeypatch.setattr(tool_calls, "ORDERED_AT_ONCE", at_once)
    pick, rows, want = random.Random(4), [], {}
    for conv in range(40):
        names = [f"c{i}" for i in range(pick.randint(1, 9))]
        later = 0.2 if conv % 4 == 0 else 0  # some conversations hold cycles
        needs = {n: {m for j, m in enumerate(names) if (j < i and pick.random() < 0.4) or (j >= i and pick.random() < later)} for i, n in enumerate(names)}
        if conv % 7 == 0:
            needs[names[-1]].add("nowhere")
        rows += [(conv, n, "t", "{}", sorted(ns)) for n, ns in needs.items()]
        want |= {(conv, n): level for n, level in levels_by_hand(needs).items()}
    got = link_tool_calls(spark.createDataFrame(rows, CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame([], TOOLS))
    assert {(r.conv_id, r.call_id): r.level for r in got.collect()} == want
    assert None in want.values() and max(v or 0 for v in want.values()) > 3


def test_a_long_chain_is_ordered_at_once(spark):
    rows = [(1, f"c{i}", "t", "{}", [f"c{i - 1}"] if i else []) for i in range(600)]
    got = link_tool_calls(spark.createDataFrame(rows, CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame([], TOOLS))
    assert got.where(F.concat(F.lit("c"), "level") != F.col("call_id")).isEmpty() and got.count() == 600


def test_nested_schemas(spark):
    schema = {"type": "object", "required": ["filter"], "properties": {
        "filter": {"type": "object", "required": ["days"], "properties": {
            "days": {"type": "array", "items": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}},
            "unit": {"enum": ["kg", "l", 1]}}},
        "note": {"type": ["string", "null"]}, "free": {"type": "object"}, "open": {"properties": {"a": {"type": "number"}}, "additionalProperties": True}}}
    cases = [
        ('{"filter":{"days":[{"n":1},{"n":12345678901234567890123}],"unit":"kg"},"note":null,"free":{"x":{"y":1}},"open":{"a":1.5,"b":2}}', []),
        ('{"filter":{"days":[{"n":"1"},{"m":1},3],"unit":"g"},"note":4}',
         ["missing:filter.days[].n", "type:filter.days[]", "type:filter.days[].n", "type:note", "unknown:filter.days[].m", "value:filter.unit"]),
        ('{"filter":{"days":{}},"open":{"a":"x"}}', ["type:filter.days", "type:open.a"]),
        ('{"filter":[],"free":1}', ["type:filter", "type:free"]),
        ('{"filter":{"days":[{"n":1.5},{"n":2.0}]}}', ["type:filter.days[].n"]),
        ("{}", ["missing:filter"]), ("[]", ["arguments", "missing:filter"]), ("{", ["arguments", "missing:filter"]), (None, ["arguments", "missing:filter"]),
    ]
    calls = spark.createDataFrame([(1, str(i), "t", text, None) for i, (text, _) in enumerate(cases)] + [(1, "x", "broken", "{}", None), (1, "y", None, "{}", None)], CALLS)
    results = spark.createDataFrame([(1, i, "r") for i in [*map(str, range(len(cases))), "x", "y"]], RESULTS)
    tools = spark.createDataFrame([("t", json.dumps(schema)), ("t", json.dumps(schema)), ("broken", "{"), (None, "{}")], TOOLS)
    got = {r.call_id: r.problems for r in link_tool_calls(calls, results, tools).collect()}
    assert got == {str(i): problems for i, (_, problems) in enumerate(cases)} | {"x": ["tool"], "y": ["tool"]}
    assert link_tool_calls(calls.limit(0), results, tools).isEmpty()
