"""Conversations in canonical form, their tool calls linked, ordered and validated, in DataFrame functions only.

A message with role ``tool_call`` holds JSON ``{"id", "name", "arguments"}``; one
with role ``tool`` holds ``{"tool_call_id", "content"}``.  An argument
``"$other_id"`` uses the result of another call of the same conversation.

Calls and results are hash-joined by conversation and identifier.  Calls are
ordered so that each comes after those whose results it uses.  Arguments
are checked against the tool's parameters, and every message becomes one line of
canonical JSON: keys sorted, no spare white space.  A call's line holds its result too.

Defined results, in ``problem``: ``not JSON`` (text that cannot be parsed or has
no id), ``repeated id`` (all but the first turn with it), ``unknown tool``,
``missing argument``, ``wrong type``, ``missing call`` (a used result nobody
produces), ``cycle``, ``no result`` and, for a result, ``no call``; null where the
message is sound.  A text that is not JSON is kept as the ``content`` of its line.
Every message gives one row: repeated rows of a call are that call again, with the
same step and result, and count as repeated ids only in later turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.tables import written

#: How JSON types appear in ``schema_of_variant``.
TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "number": r"BIGINT|DOUBLE|DECIMAL.*", "array": "ARRAY.*", "object": "OBJECT.*"}

#: A used result in JSON; a quote after a backslash belongs to a longer text.
REFERENCE = r'(?<!\\)"\$([^"\\]+)"'


def _member(column: str, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(F.col(column), path, kind)


def _argument_problem(tools: dict[str, dict[str, str]]) -> Column:
    """The first fault of ``arguments``; a parameter type with ``?`` is optional."""
    problem = F.lit("unknown tool")
    for name, parameters in tools.items():
        missing, wrong = F.lit(False), F.lit(False)
        for parameter, kind in parameters.items():
            value = F.try_variant_get("arguments", f"$.{parameter}", "variant")
            if not kind.endswith("?"):
                missing |= value.isNull()
            # A reference stands for a value that is known only when the call runs.
            reference = F.coalesce(F.try_variant_get("arguments", f"$.{parameter}", "string").startswith("$"), F.lit(False))
            wrong |= value.isNotNull() & ~reference & ~F.schema_of_variant(value).rlike(f"^(?:{TYPES[kind.rstrip('?')]})$")
        fault = F.when(missing, "missing argument").when(wrong, "wrong type")
        problem = F.when(F.col("name") == name, fault).otherwise(problem)
    return problem


def _plain(role: str, text: str) -> Column:
    return F.to_json(F.struct(F.col(text).alias("content"), F.col(role).alias("role")), {"ignoreNullFields": "false"})


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 without used results, else one more than the latest used call.

    Each turn settles the calls whose used calls are all settled.  What never settles is left out.
    """
    uses = calls.select(
        "conv_id", "call_id",
        F.explode(F.array_distinct(F.regexp_extract_all(F.to_json("arguments"), F.lit(REFERENCE), F.lit(1)))).alias("used"),
    )
    uses = written(uses, "tool-uses")
    settled = calls.select("conv_id", "call_id").join(uses, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0))
    settled, open_ = written(settled, "tool-steps"), uses
    while not open_.isEmpty():
        known = settled.select("conv_id", F.col("call_id").alias("used"), "step")
        ready = open_.join(known, ["conv_id", "used"], "left").groupBy("conv_id", "call_id").agg(
            F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("waiting")
        )
        ready = written(ready.where("waiting = 0").select("conv_id", "call_id", (F.col("step") + 1).alias("step")), "tool-steps")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        open_ = written(open_.join(ready, ["conv_id", "call_id"], "left_anti"), "tool-uses")
    return settled


def link_tool_calls(messages: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """One row per ``tool_call`` message: ids, ``step``, ``problem`` and the canonical ``record``."""
    parsed = messages.where("role in ('tool_call', 'tool')").select("conv_id", "turn", "role", "text", F.try_parse_json("text").alias("body"))
    calls = parsed.where("role = 'tool_call'").select(
        "conv_id", "turn", _member("body", "$.id").alias("call_id"), _member("body", "$.name").alias("name"),
        F.coalesce(F.try_variant_get("body", "$.arguments", "variant"), F.parse_json(F.lit("{}"))).alias("arguments"),
        "role", F.when(_member("body", "$.id").isNull(), F.col("text")).alias("unread"),
    )
    results = parsed.where("role = 'tool'").groupBy("conv_id", _member("body", "$.tool_call_id").alias("call_id")).agg(
        F.min(F.struct("turn", F.coalesce(F.to_json(F.try_variant_get("body", "$.content", "variant")), F.lit("null")).alias("content"))).alias("result")
    )
    # One call per id, however often its message is repeated; of several in one turn the first by text.
    sound = written(
        parsed.where("role = 'tool_call'").groupBy("conv_id", _member("body", "$.id").alias("call_id")).agg(F.min(F.struct("turn", "text")).alias("first"))
        .where("call_id is not null").select("conv_id", "call_id", F.col("first.turn").alias("first_turn"), F.col("first.text").alias("text")),
        "tool-calls",
    )
    first = sound.select("conv_id", "call_id", "first_turn")
    sound = sound.withColumn("arguments", F.coalesce(F.try_variant_get(F.try_parse_json("text"), "$.arguments", "variant"), F.parse_json(F.lit("{}"))))
    used = F.regexp_extract_all(F.to_json("arguments"), F.lit(REFERENCE), F.lit(1))
    wanted = sound.select("conv_id", F.col("call_id").alias("by"), F.explode(used).alias("call_id"))
    absent = wanted.join(first, ["conv_id", "call_id"], "left_anti").select("conv_id", F.col("by").alias("call_id")).distinct().withColumn("absent", F.lit(True))
    joined = (
        calls.join(first, ["conv_id", "call_id"], "left").join(_steps(sound), ["conv_id", "call_id"], "left")
        .join(absent, ["conv_id", "call_id"], "left").join(results, ["conv_id", "call_id"], "left")
    )
    problem = (
        F.when(F.col("call_id").isNull(), "not JSON").when(F.col("turn") > F.col("first_turn"), "repeated id")
        .otherwise(F.coalesce(
            _argument_problem(tools), F.when(F.col("absent"), "missing call"), F.when(F.col("step").isNull(), "cycle"),
            F.when(F.col("result").isNull(), "no result"),
        ))
    )
    # A variant object keeps its keys in order, so writing it out gives the canonical form.
    record = F.to_json(F.to_variant_object(F.struct(
        "arguments", F.col("call_id").alias("id"), "name", F.try_parse_json(F.col("result.content")).alias("result"),
    )))
    return joined.select(
        "conv_id", "turn", "call_id", "name", "step", F.col("result.turn").alias("result_turn"), problem.alias("problem"),
        F.when(F.col("call_id").isNotNull(), record).otherwise(_plain("role", "unread")).alias("record"),
    )


def format_conversations(messages: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """One row per message of any role: the columns of ``link_tool_calls`` and ``role``; only calls have all of them."""
    calls = link_tool_calls(messages, tools).withColumn("role", F.lit("tool_call"))
    body = F.try_parse_json("text")
    results = messages.where("role = 'tool'").select("conv_id", "turn", "role", "text", body.alias("body")).withColumn(
        "call_id", _member("body", "$.tool_call_id")
    )
    made = messages.where("role = 'tool_call'").select("conv_id", F.try_variant_get(body, "$.id", "string").alias("call_id"))
    results = results.join(made.distinct().withColumn("made", F.lit(True)), ["conv_id", "call_id"], "left").select(
        "conv_id", "turn", "role", "call_id",
        F.when(F.col("call_id").isNull(), "not JSON").when(F.col("made").isNull(), "no call").alias("problem"),
        F.when(F.col("call_id").isNotNull(), F.to_json("body")).otherwise(_plain("role", "text")).alias("record"),
    )
    spoken = messages.where("coalesce(role, '') not in ('tool_call', 'tool')").select(
        "conv_id", "turn", "role", _plain("role", "text").alias("record")
    )
    return calls.unionByName(results, allowMissingColumns=True).unionByName(spoken, allowMissingColumns=True)
