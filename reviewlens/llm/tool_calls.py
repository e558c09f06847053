"""Linking tool calls with their results, as canonical training lines.

Calls and results of agent conversations arrive as separate rows in any order. They are joined by
conversation and call identifier; each call's arguments are checked against its tool's
parameters; and calls are ordered so that each one follows the call that it builds on. Every
call gives one line of canonical JSON: keys sorted at every level, no spaces, numbers in one
form. Everything runs as DataFrame operations.

The order comes from pointer jumping: every round doubles how far each call sees up its chain of
predecessors, so a chain of a million calls takes some twenty rounds, and no conversation, however
long, has to fit into one task.

Defined results: of repeated identifiers the smallest call and result stay, and the call says so;
rows without a conversation or an identifier can't be linked and are left out, as are results without
a call; calls on a circle of predecessors have no level and come last; arguments that are no JSON
object appear as null; empty inputs give an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.indexing import dense_index
from reviewlens.session import checkpoint_root

_WHO = ["conversation", "call_id"]


def _type_fits(value: Column, kind: Column) -> Column:
    """Whether a variant value is of a JSON schema type (unknown types accept everything)."""
    found = F.schema_of_variant(value)
    whole = (found == "BIGINT") | found.rlike(r"^DECIMAL\(\d+,0\)$")
    return (
        F.when(kind == "string", found == "STRING")
        .when(kind == "integer", whole)
        .when(kind == "number", whole | found.rlike("^(DECIMAL|DOUBLE|FLOAT)"))
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .otherwise(True)
    )


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts."""
    known = F.transform(parameters, lambda p: p["parameter"])
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(F.map_keys(arguments), p["parameter"]))
    wrong = F.filter(
        parameters,
        lambda p: F.array_contains(F.map_keys(arguments), p["parameter"])
        & ~_type_fits(F.try_element_at(arguments, p["parameter"]), p["type"]),
    )
    unknown = F.array_except(F.map_keys(arguments), known)
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(
            F.array_sort(
                F.concat(
                    F.transform(missing, lambda p: F.concat(F.lit("missing "), p["parameter"])),
                    F.transform(wrong, lambda p: F.concat(F.lit("wrong type "), p["parameter"])),
                    F.transform(unknown, lambda k: F.concat(F.lit("unknown "), k)),
                )
            )
        )
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """(conversation, call_id, level): the number of calls that a call builds on, directly or not.

    ``calls`` has one row per (conversation, call_id) with ``after_id``, the call it builds on. A
    null or unknown ``after_id`` starts a chain; on a circle the level is null.
    """
    checkpoint_root(calls.sparkSession)
    known = calls.select("conversation", F.col("call_id").alias("up"))
    links = calls.select(*_WHO, F.col("after_id").alias("up"))
    starts = links.join(known, ["conversation", "up"], "left_anti").select(*_WHO, F.lit(None).cast("string").alias("up"))
    state = (
        links.join(known, ["conversation", "up"], "left_semi").select(*_WHO, "up").withColumn("level", F.lit(1))
        .unionByName(starts.withColumn("level", F.lit(0)))
    ).checkpoint()
    for _ in range(math.ceil(math.log2(max(2, state.count()))) + 1):
        open_ = state.where("up is not null")
        if open_.isEmpty():
            break
        seen = state.select("conversation", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        moved = open_.join(seen, ["conversation", "up"]).select(
            *_WHO, F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level")
        )
        state = state.where("up is null").unionByName(moved).checkpoint()
    return state.select(*_WHO, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: its position in the conversation, level, problems, result and JSON line.

    ``calls``: conversation, call_id, name, arguments (JSON text), after_id. ``results``:
    conversation, call_id, content. ``tools``: name, parameter, type (of JSON schema), required; a
    tool without parameters has one row with a null parameter. Identifiers are strings.
    """
    chosen = F.min(F.struct("name", "arguments", "after_id"))
    calls = calls.dropna(subset=_WHO).groupBy(*_WHO).agg(chosen.alias("c"), F.count(F.lit(1)).alias("_times"))
    calls = calls.select(*_WHO, "c.*", "_times").checkpoint()
    results = results.dropna(subset=_WHO).groupBy(*_WHO).agg(F.min("content").alias("result"), F.lit(True).alias("answered"))
    parameter = F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))
    schemas = tools.groupBy("name").agg(F.collect_set(F.when(F.col("parameter").isNotNull(), parameter)).alias("parameters"))

    parsed = F.try_parse_json("arguments")
    linked = (
        calls.join(results, _WHO, "left").join(call_levels(calls), _WHO, "left").join(schemas, "name", "left")
        .withColumn("_given", F.try_variant_get(parsed, "$", "map<string,variant>"))
        .withColumn("problems", _problems(F.col("_given"), F.col("parameters")))
        .withColumn("problems", F.when(F.col("_times") > 1, F.array_append("problems", F.lit("repeated identifier"))).otherwise(F.col("problems")))
    )
    line = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    rows = linked.select(
        *_WHO, "level", "name", "problems", F.coalesce("answered", F.lit(False)).alias("answered"), line.alias("line")
    )
    order = [F.col("conversation").asc(), F.col("level").asc_nulls_last(), F.length("call_id").asc(), F.col("call_id").asc()]
    placed = dense_index(rows, order, "_at")
    first = placed.groupBy("conversation").agg(F.min("_at").alias("_first"))
    return placed.join(first, "conversation").select(
        "conversation", (F.col("_at") - F.col("_first")).alias("position"), "call_id", "level", "name", "problems", "answered", "line"
    )
