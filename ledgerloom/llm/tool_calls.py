"""Chat formatting of tool calls: each call with its result, in an order that respects what uses what.

Calls name a tool, carry JSON arguments, and may build on an earlier call. All work is on
columns: results are hash-joined to calls by identifier, how deep a call lies under others is found
by doubling the reach of each step, and arguments are held against declared parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import saved


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on: call_id, depth. Null where the chain runs in a circle.

    ``calls`` has call_id (unique) and after_id. An after_id that names no call ends the chain.
    """
    known = calls.select(F.col("call_id").alias("after_id"))
    linked = calls.join(known, "after_id", "left_semi").select("call_id", F.col("after_id").alias("up"), F.lit(1).cast("long").alias("depth"))
    ends = calls.join(linked.select("call_id"), "call_id", "left_anti").select("call_id", F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("depth"))
    steps = saved(ends.union(linked), "call-depths")
    total, reach = steps.count(), 1
    while reach <= total and not steps.where("up is not null").isEmpty():
        above = steps.select(F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = saved(steps.join(above, "up", "left").select("call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
        reach *= 2
    return steps.select("call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """(call_id, errors) for calls whose arguments do not fit; errors are sorted texts.

    ``parameters`` has tool, parameter, type (STRING, BIGINT, ...) and required: a few rows per tool.
    """
    parameters = F.broadcast(parameters)
    parsed = calls.select("call_id", "tool", F.try_parse_json("arguments").alias("parsed"))
    kind = F.schema_of_variant("parsed")
    broken = parsed.where(F.col("parsed").isNull() | ~kind.startswith("OBJECT")).select("call_id", F.lit("arguments are not a JSON object").alias("error"))
    objects = parsed.where(F.col("parsed").isNotNull() & kind.startswith("OBJECT"))
    given = objects.select("call_id", "tool", F.explode(F.expr("cast(parsed as map<string, variant>)")).alias("parameter", "value")).select("call_id", "tool", "parameter", F.schema_of_variant("value").alias("given"))
    wrong = given.join(parameters, ["tool", "parameter"], "left").select(
        "call_id",
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown parameter "), "parameter")).when(F.col("given") != F.col("type"), F.concat(F.lit("parameter "), "parameter", F.lit(" is not "), "type")).alias("error"),
    )
    needed = objects.join(parameters.where("required"), "tool").select("call_id", "parameter")
    missing = needed.join(given, ["call_id", "parameter"], "left_anti").select("call_id", F.concat(F.lit("missing parameter "), "parameter").alias("error"))
    unknown = objects.join(parameters.select("tool").distinct(), "tool", "left_anti").select("call_id", F.lit("unknown tool").alias("error"))
    errors = broken.union(wrong.where("error is not null")).union(missing).union(unknown)
    return errors.groupBy("call_id").agg(F.array_sort(F.collect_set("error")).alias("errors"))


def format_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: conv_id, depth, turn, call_id, valid, errors, has_result, message.

    ``calls``: conv_id, turn, call_id, after_id, tool, arguments; ``results``: call_id, content.
    Within a conversation, (depth, turn, call_id) orders each call behind the one it builds on.
    ``message`` is canonical JSON: keys sorted at every level, no spaces, null members left out.
    Of calls that repeat an identifier, the first by conversation and turn counts, and of repeated
    results the least text; calls without an identifier and results of unknown calls are left
    out. A call in a circle has no depth and is not valid.
    """
    one = calls.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct("conv_id", "turn", "after_id", "tool", "arguments")).alias("c")).select("call_id", "c.*")
    one = saved(one, "tool-calls")
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("content").alias("content"), F.lit(True).alias("has_result"))
    joined = one.join(answers, "call_id", "left").join(call_depths(one), "call_id").join(argument_errors(one, parameters), "call_id", "left")
    errors = F.concat(F.coalesce("errors", F.array().cast("array<string>")), F.when(F.col("depth").isNull(), F.array(F.lit("calls build on one another"))).otherwise(F.array().cast("array<string>")))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.expr("cast(arguments as variant)"))
    message = F.to_json(F.struct(F.col("after_id").alias("after"), arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("content").alias("result"), F.col("tool").alias("tool")))
    return joined.select("conv_id", "depth", "turn", "call_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), F.coalesce("has_result", F.lit(False)).alias("has_result"), message.alias("message"))
