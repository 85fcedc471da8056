"""Link tool calls in conversations with their results and write them as canonical JSON.

Calls and results are hash-joined by conversation and identifier. A call may name calls that must come before
it; a call's ``step`` is its place in that order, found by joining step after step. Arguments are checked
against the tools' schemas. All steps are DataFrame operations, and a conversation is never gathered in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import workspace

CALLS = "struct<tool_calls: array<struct<id: string, name: string, after: array<string>, arguments: string>>>"
RESULT = "struct<tool_call_id: string, content: string>"
CALL = ["conv_id", "call_id"]


def read_calls(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``turn``, ``tool``, ``after``, ``arguments`` of each call; the first one of an id counts."""
    calls = messages.where("role = 'assistant' AND text LIKE '{%'") \
        .select("conv_id", "turn", F.explode(F.from_json("text", CALLS)["tool_calls"]).alias("call"))
    return calls.where("call.id IS NOT NULL").groupBy("conv_id", F.col("call.id").alias("call_id")) \
        .agg(F.min(F.struct("turn", F.col("call.name").alias("tool"), F.col("call.after").alias("after"),
                            F.col("call.arguments").alias("arguments"))).alias("first")).select(*CALL, "first.*")


def read_results(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``result_turn``, ``content``; the first result of an id counts."""
    parsed = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("result"))
    return parsed.where("result.tool_call_id IS NOT NULL").groupBy("conv_id", F.col("result.tool_call_id").alias("call_id")) \
        .agg(F.min(F.struct("turn", "result.content")).alias("first")) \
        .select(*CALL, F.col("first.turn").alias("result_turn"), "first.content")


def ordered(calls: DataFrame) -> DataFrame:
    """Adds ``step``: 1 for calls that wait for none, else one more than the latest call waited for.

    It is null for calls that wait for a missing call or, in the end, for themselves.
    """
    spark, path = calls.sparkSession, workspace(calls.sparkSession, "tool-calls")
    waits = calls.select(*CALL, F.explode(F.array_distinct("after")).alias("before"))
    waits.write.parquet(f"{path}/waits")
    waits = spark.read.parquet(f"{path}/waits")
    calls.select(*CALL).join(waits.select(*CALL).distinct(), CALL, "left_anti").withColumn("step", F.lit(1)) \
        .write.parquet(f"{path}/steps/round=1")
    number, fresh = 1, True
    while fresh:
        done = spark.read.parquet(f"{path}/steps").select(*CALL, "step")
        ready = waits.join(done.select("conv_id", F.col("call_id").alias("before"), "step"), ["conv_id", "before"], "left") \
            .groupBy(*CALL).agg(F.max("step").alias("latest"), F.every(F.col("step").isNotNull()).alias("ready")) \
            .where("ready").join(done, CALL, "left_anti").select(*CALL, (F.col("latest") + 1).alias("step"))
        number += 1
        ready.write.parquet(f"{path}/steps/round={number}")
        fresh = not spark.read.parquet(f"{path}/steps/round={number}").isEmpty()
    return calls.join(spark.read.parquet(f"{path}/steps").select(*CALL, "step"), CALL, "left")


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and sorted ``problems`` of calls that break their tool's schema.

    ``schemas`` has ``tool``, ``argument``, ``type`` (as Spark names the type of a JSON value: STRING, BIGINT,
    BOOLEAN, ...) and ``required``. Tools without a row there are unknown.
    """
    parsed = calls.select(*CALL, "tool", F.try_parse_json("arguments").alias("arguments"))
    given = parsed.select(*CALL, "tool", F.explode_outer(F.map_entries(F.expr(
        "try_variant_get(arguments, '$', 'map<string, variant>')"))).alias("entry")) \
        .select(*CALL, "tool", F.col("entry.key").alias("argument"), F.expr("schema_of_variant(entry.value)").alias("given"))
    declared = schemas.select("tool", F.col("argument").alias("declared"), "type", "required")
    wrong = given.where("argument IS NOT NULL").join(schemas, ["tool", "argument"], "left") \
        .where("type IS NULL OR given != type").select(*CALL, F.concat(
            F.when(F.col("type").isNull(), "unexpected ").otherwise("wrong type "), "argument").alias("problem"))
    missing = parsed.join(declared.where("required"), "tool").join(
        given.select(*CALL, F.col("argument").alias("declared")), [*CALL, "declared"], "left_anti") \
        .select(*CALL, F.concat(F.lit("missing "), "declared").alias("problem"))
    other = parsed.join(schemas.select("tool").distinct(), "tool", "left_anti").select(*CALL, F.lit("unknown tool").alias("problem"))
    unread = parsed.where("arguments IS NULL").select(*CALL, F.lit("arguments are not JSON").alias("problem"))
    return wrong.unionAll(missing).unionAll(other).unionAll(unread).groupBy(*CALL) \
        .agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Assistant messages hold calls as ``{"tool_calls": [{"id", "name", "arguments", "after"}]}``, tool messages
    results as ``{"tool_call_id", "content"}``. Returns ``conv_id``, ``call_id``, ``step``, ``tool``, ``answered``,
    ``problems`` (empty for a valid call) and ``json``: call and result with keys sorted and no blanks. Other
    messages, null texts and ids, repeated ids after their first use and results without a call give no row.
    """
    calls = ordered(read_calls(messages.where("conv_id IS NOT NULL")))
    linked = calls.join(read_results(messages), CALL, "left").join(argument_problems(calls, schemas), CALL, "left")
    json = F.to_json(F.parse_json(F.to_json(F.struct(
        F.col("call_id").alias("id"), F.col("tool").alias("name"), F.to_json(F.try_parse_json("arguments")).alias("arguments"),
        F.col("content").alias("result")))))
    late = F.col("result_turn") < F.col("turn")
    return linked.select(*CALL, "step", "tool", (F.col("result_turn").isNotNull() & ~F.coalesce(late, F.lit(False))).alias("answered"),
                         F.coalesce("problems", F.array().cast("array<string>")).alias("problems"), json.alias("json"))
