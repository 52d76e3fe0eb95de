"""Tool calls of chat transcripts: linked to results, ordered, validated, serialised.

An assistant's message may be a JSON object {"tool_calls": [{"id", "name", "arguments",
"depends_on"}, ...]}, and a tool's message is {"tool_call_id", "content"}.  Calls and
results of a conversation are joined by identifier.  Calls are ordered so that each follows
those that it depends on: by the turn from which it can run, then by its step.  Its arguments
are checked against the tool's parameters, and call and result become one line of canonical
JSON: keys in order, no spaces.

Built-in expressions only.  Messages that are null, aren't JSON or hold no call are
passed over.  Of calls or results that repeat an identifier within a conversation the
earliest counts, then the smallest as text; an identifier or conv_id that is null links
to nothing and is passed over.  Calls on a circle of dependencies, or behind one, have no
ready_turn and no step.  A result whose call is missing is a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.spans import bound
from citypulse.llm.storage import saved

CALLS = "tool_calls array<struct<id:string,name:string,arguments:variant,depends_on:array<string>>>"
RESULT = "tool_call_id string, content variant"
KEY = ["conv_id", "id"]

# JSON types of a parameter, by the name that Spark gives to a value's type.
TYPES = {"STRING": "string", "BIGINT": "number", "DOUBLE": "number", "DECIMAL": "number", "BOOLEAN": "boolean",
         "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def earliest(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each conv_id and id: that with the smallest columns, in order."""
    first = F.min(F.struct(*columns)).alias("first")
    return rows.filter("conv_id is not null and id is not null").groupBy(*KEY).agg(first).select(*KEY, "first.*")


def calls_in(messages: DataFrame) -> DataFrame:
    """conv_id, id, turn, name, arguments (JSON) and depends_on of every call."""
    found = (messages.filter("role = 'assistant'")
             .select("conv_id", "turn", F.explode(F.from_json("text", CALLS)["tool_calls"]).alias("call"))
             .select("conv_id", "turn", "call.id", "call.name", F.to_json("call.arguments").alias("arguments"), "call.depends_on"))
    return earliest(found, "turn", "name", "arguments", "depends_on")


def results_in(messages: DataFrame) -> DataFrame:
    """conv_id, id, result_turn and content (JSON) of every result."""
    found = (messages.filter("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("result"))
             .select("conv_id", F.col("turn").alias("result_turn"), F.col("result.tool_call_id").alias("id"),
                     F.to_json("result.content").alias("content")))
    return earliest(found, "result_turn", "content")


def replay_order(calls: DataFrame) -> DataFrame:
    """conv_id, id, ready_turn and step of every call; both are null on or behind a circle.

    Where a call depends only on calls of earlier turns it can run in its own turn, at step 0,
    and nothing has to be computed.  A dependency on the same or a later turn makes the call
    wait for that turn, one step behind.  Such waits are passed on from call to call, each
    round reading only what hangs on calls that moved in the round before.  A chain that
    passes more waiting calls than its conversation has is a circle.
    """
    edges = saved(
        calls.select("conv_id", "id", "turn", F.explode(F.array_distinct("depends_on")).alias("on"))
        .join(calls.select("conv_id", F.col("id").alias("on"), F.col("turn").alias("on_turn")), ["conv_id", "on"]), "call-edges")
    late = edges.filter("on_turn >= turn")
    most = late.groupBy("conv_id").agg(F.count_distinct("id").alias("most"))

    def state(ready: Column, step: Column, waits: Column) -> Column:
        stuck, never = waits > F.col("most"), F.lit(2**63 - 1)
        return F.struct(F.when(stuck, never).otherwise(ready).alias("ready"), F.when(stuck, 0).otherwise(step).cast("bigint").alias("step"),
                        F.when(stuck, never).otherwise(waits).cast("bigint").alias("waits"))

    moved = saved(late.join(most, "conv_id").select(*KEY, "most", state(F.col("on_turn"), F.lit(1), F.lit(1)).alias("state"))
                  .groupBy(*KEY, "most").agg(F.max("state").alias("state")), "calls-moved")
    best = moved
    while not moved.isEmpty():
        behind = edges.join(moved.withColumnRenamed("id", "on"), ["conv_id", "on"])
        waits = F.col("state.waits") + F.when(F.col("on_turn") >= F.col("turn"), F.col("state.waits") < 2**63 - 1).otherwise(False).cast("bigint")
        reached = (behind.select(*KEY, "most", "turn", state(F.col("state.ready"), F.col("state.step") + 1, waits).alias("state"))
                   .groupBy(*KEY, "most", "turn").agg(F.max("state").alias("state")))
        own = F.struct(F.col("turn").alias("ready"), F.lit(0).cast("bigint").alias("step"), F.lit(0).cast("bigint").alias("waits"))
        moved = saved(reached.join(best.select(*KEY, F.col("state").alias("known")), KEY, "left")
                      .filter(F.col("state") > F.coalesce("known", own)).select(*KEY, "most", "state"), "calls-moved")
        best = saved(best.join(moved, KEY, "left_anti").unionByName(moved), "calls-waiting")
    stuck = F.col("state.waits") == 2**63 - 1
    return calls.select(*KEY, "turn").join(best, KEY, "left").select(
        *KEY, F.when(stuck, None).otherwise(F.coalesce("state.ready", "turn")).alias("ready_turn"),
        F.when(stuck, None).otherwise(F.coalesce("state.step", F.lit(0))).alias("step"))


def problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments: an array of texts, empty if they fit.

    parameters is the tool's array of (name, type, required), or null for an unknown tool.
    """
    def kind(value: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return F.element_at(F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair)), name)

    def compared(kinds: Column) -> Column:
        """What is wrong, from the type of each argument."""
        missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(kinds, p["name"])),
                              lambda p: F.concat(F.lit("missing "), p["name"]))
        wrong = F.transform(F.filter(parameters, lambda p: F.coalesce(F.element_at(kinds, p["name"]) != p["type"], F.lit(False))),
                            lambda p: F.concat(F.lit("wrong type of "), p["name"]))
        names = F.transform(parameters, lambda p: p["name"])
        unknown = F.transform(F.array_sort(F.array_except(F.map_keys(kinds), names)), lambda x: F.concat(F.lit("unknown "), x))
        return F.concat(missing, wrong, unknown)

    given = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, value: kind(value))
    none = F.create_map().cast("map<string,string>")
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(bound(F.coalesce(given, none), compared))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, and for each result without one: conv_id, id, name, ready_turn, step, turn, result_turn, problems and line.

    messages are (conv_id, turn, role, text).  tools are (name, parameters), with parameters
    an array of (name, type, required), one row for each name.  A call without a result has
    a null result_turn.  A result without a call has the problem "result without call", and
    its name, ready_turn, step and turn are null.  Order by ready_turn, step and turn to
    replay a conversation.
    """
    calls = saved(calls_in(messages), "calls")
    linked = (calls.join(replay_order(calls), KEY).join(tools.select("name", "parameters"), "name", "left")
              .withColumn("called", F.lit(True)).join(results_in(messages), KEY, "full"))
    wrong = F.when(F.col("called"), problems(F.col("arguments"), F.col("parameters"))).otherwise(F.array(F.lit("result without call")))
    line = F.to_json(F.struct(F.parse_json("arguments").alias("arguments"), F.parse_json("content").alias("content"), "id", "name"))
    return linked.select("conv_id", "id", "name", "ready_turn", "step", "turn", "result_turn",
                         wrong.alias("problems"), line.alias("line"))
