"""Tool calls against a plain restatement, over random dependencies made up for the test."""

import json

import numpy as np
from citypulse.llm import tool_calls

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object", type(None): "null"}
PARAMETERS = [("q", "string", True), ("n", "number", False), ("all", "boolean", True)]


def plain_problems(arguments):
    missing = [f"missing {name}" for name, _, required in PARAMETERS if required and name not in arguments]
    wrong = [f"wrong type of {name}" for name, kind, _ in PARAMETERS if name in arguments and TYPES[type(arguments[name])] != kind]
    return missing + wrong + [f"unknown {name}" for name in sorted(set(arguments) - {p[0] for p in PARAMETERS})]


def behind_circles(depends):
    """Calls that can never run: what is left when calls without open dependencies are taken away."""
    left = dict(depends)
    while free := [c for c, on in left.items() if not any(x in left for x in on)]:
        for c in free:
            del left[c]
    return set(left)


def test_every_call_follows_what_it_depends_on(spark):
    random = np.random.Generator(np.random.PCG64(8))
    values = ["x", 3, 2.5, True, [1], {"a": 1}, None]
    messages, calls = [], {}
    for conv in range(60):
        count = int(random.integers(1, 25))
        for i in range(count):
            turn = int(random.integers(0, 12))
            reach = count if conv % 3 == 0 else i + (conv % 3 == 1)  # any calls, earlier ones and itself, or earlier ones
            on = sorted({f"c{x}" for x in random.integers(0, max(reach, 1), random.integers(0, 3)) if x < reach} | ({"gone"} if i % 7 == 0 else set()))
            arguments = {name: values[random.integers(0, len(values))] for name in ("q", "n", "all", "more") if random.random() < 0.7}
            calls[conv, f"c{i}"] = turn, on, arguments
            made = {"tool_calls": [{"id": f"c{i}", "name": "find", "arguments": arguments, "depends_on": on}]}
            messages.append((conv, turn, "assistant", json.dumps(made)))
    tools = spark.createDataFrame([("find", PARAMETERS)], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = tool_calls.link_tool_calls(spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string"), tools)
    rows = {(r.conv_id, r.id): r for r in found.collect()}
    assert rows.keys() == calls.keys()
    stuck = set()
    for conv in {c for c, _ in calls}:
        depends = {i: on for (c, i), (_, on, _) in calls.items() if c == conv}
        stuck |= {(conv, i) for i in behind_circles(depends)}
    assert {key for key, r in rows.items() if r.step is None} == stuck and stuck
    waiting = 0
    for (conv, call), (turn, on, arguments) in calls.items():
        row = rows[conv, call]
        assert row.problems == plain_problems(arguments)
        line = {"arguments": arguments, "id": call, "name": "find"}
        assert json.loads(row.line) == line and row.line == json.dumps(line, sort_keys=True, separators=(",", ":"))
        if (conv, call) in stuck:
            continue
        before = [rows[conv, x] for x in on if (conv, x) in rows]
        expected = max([(turn, 0), *((b.ready_turn, b.step + 1) for b in before)])
        assert (row.ready_turn, row.step) == expected
        waiting += row.step > 0
    assert waiting
