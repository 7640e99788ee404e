"""Chat turns with tool calls, linked, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage

# What a tool declares of each parameter.
SCHEMA = {"parameter": "string", "type": "string", "required": "boolean", "choices": "array<string>",
          "minimum": "double", "maximum": "double"}

# How a JSON value's own type is named, by the type that a tool declares.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
              "array": "ARRAY.*", "object": "OBJECT.*"}


NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _number(token: Column) -> Column:
    """One spelling for equal JSON numbers; any other text stays."""
    value, whole = token.try_cast("double"), token.try_cast("decimal(38,0)")
    text = (F.when(token.rlike("^-?[0-9]+$") | (F.abs(value) >= 1) & (value == F.rint(value)), whole.cast("string"))
            .when(value == 0, "0").otherwise(value.cast("string")))
    return F.when(token.rlike(f"^{NUMBER}$") & ~value.isin(float("inf"), float("-inf")), F.coalesce(text, token)).otherwise(token)


def equal_numbers_alike(json: Column) -> Column:
    """JSON text with equal numbers written alike: 1, 1.0 and 1e0 all as 1.

    Whole numbers keep up to 38 digits, all others are written as the nearest double. Strings stay as
    they are: escaped backslashes and quotes are set aside as control characters, which no valid JSON
    text holds, so that every second part between quotes lies outside strings.
    """
    plain = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))

    def part(text: Column, place: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit("-?[0-9][0-9.eE+-]*|[^0-9-]+|-"), F.lit(0))
        return F.when((place % 2 == 0) & text.rlike("[0-9]"), F.array_join(F.transform(tokens, _number), "")).otherwise(text)

    parts = F.array_join(F.transform(F.split(plain, '"'), part), '"')
    whole = F.replace(F.replace(parts, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.when(json.rlike("[\x01\x02]"), json).otherwise(whole)


def _argument_problems(arguments: Column, declared: Column) -> Column:
    """What is wrong with a call's arguments: ``declared`` has the columns of ``SCHEMA`` of its tool."""
    given = arguments.cast("map<string,variant>")

    def wrong(p: Column) -> Column:
        argument = F.try_element_at(given, p["parameter"])
        value, number = F.call_function("schema_of_variant", argument), F.try_variant_get(argument, "$", "double")
        allowed = F.lit(False)
        for name, pattern in JSON_TYPES.items():
            allowed = allowed | ((p["type"] == name) & value.rlike(f"^({pattern})$"))
        return F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"])).when(
            value.isNotNull() & ~allowed, F.concat(F.lit("wrong type "), p["parameter"])).when(
            value.isNotNull() & p["choices"].isNotNull() & ~F.coalesce(
                F.array_contains(p["choices"], F.try_variant_get(argument, "$", "string")), F.lit(False)),
            F.concat(F.lit("no choice "), p["parameter"])).when(
            p["type"].isin("integer", "number") & ((number < p["minimum"]) | (number > p["maximum"])),
            F.concat(F.lit("out of range "), p["parameter"]))

    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(declared, lambda p: p["parameter"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return (F.when(declared.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.array_compact(F.concat(F.transform(declared, wrong), unknown)))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Put each tool's result after its call, check the arguments and write every message as JSON.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``, ``call_id`` and, for calls, ``tool`` and
    ``arguments`` (JSON text). A row with a tool is a call; a row of role ``tool`` is a result.
    ``tools``: ``tool``, ``parameter``, ``type`` (a key of JSON_TYPES) and ``required``; a tool without
    parameters has one row with a null parameter. ``choices`` (texts that a value may have), ``minimum``
    and ``maximum`` may be left out or null. A whole number is an integer however it is written.

    Calls and results are joined by conversation and identifier, so a conversation of any length
    is spread over tasks. The order is topological: messages by turn, each result directly after
    its call, even if it was logged before it.

    Returns one row per message: ``conv_id``, ``after_turn`` and ``step`` (sorting by them, then
    ``turn``, gives the order), ``turn``, ``role``, ``call_id``, ``linked`` (calls with a result and
    results with a call), ``problems`` (of calls, else null) and ``json``, with keys in
    alphabetical order, no spaces, and equal numbers written alike. Of calls that share an identifier in a conversation, the
    first by turn gets the results. A null identifier links with nothing.
    """
    is_call, is_result = F.col("tool").isNotNull(), F.coalesce(F.col("role") == "tool", F.lit(False))
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    ends = stage(rows.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(F.when(is_call, F.col("turn"))).alias("_call_turn"),
        F.max(is_result & ~is_call).alias("_answered")), "tool-call-ends")
    schema = tools.select("tool", *[(F.col(c) if c in tools.columns else F.lit(None)).cast(t).alias(c) for c, t in SCHEMA.items()])
    declared = stage(schema.fillna(False, ["required"]).groupBy("tool").agg(F.array_sort(F.collect_set(F.when(
        F.col("parameter").isNotNull(), F.struct(*SCHEMA)))).alias("_declared")), "tools")
    linked = rows.join(ends, ["conv_id", "call_id"], "left").join(declared, "tool", "left")
    arguments = F.try_parse_json(equal_numbers_alike(F.col("arguments")))
    result = is_result & ~is_call
    body = F.to_json(F.struct(
        F.coalesce(arguments, F.when(is_call, F.to_variant_object(F.struct(F.col("arguments").alias("text"))))).alias("arguments"),
        F.col("call_id").alias("call_id"), F.col("text").alias("content"), F.col("role").alias("role"), F.col("tool").alias("tool")))
    return linked.select(
        "conv_id", F.when(result, F.coalesce("_call_turn", "turn")).otherwise(F.col("turn")).alias("after_turn"),
        F.when(result & F.col("_call_turn").isNotNull(), 1).otherwise(0).alias("step"), "turn", "role", "call_id",
        F.when(is_call, F.coalesce(F.col("_answered") & (F.col("turn") == F.col("_call_turn")), F.lit(False)))
        .when(result, F.col("_call_turn").isNotNull()).alias("linked"),
        F.when(is_call, _argument_problems(arguments, F.col("_declared"))).alias("problems"), body.alias("json"))
