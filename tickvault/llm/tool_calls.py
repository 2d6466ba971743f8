"""Link tool calls to their results, check them, and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.storage import staged

#: JSON Schema's name for each kind of value that Spark's variant type reports.
KINDS = (("BIGINT", "integer"), ("DECIMAL", "number"), ("DOUBLE", "number"), ("STRING", "string"), ("BOOLEAN", "boolean"), ("OBJECT", "object"), ("ARRAY", "array"))


def _kind(value: Column) -> Column:
    name = F.schema_of_variant(value)
    kind = F.lit("null")
    for start, called in KINDS:
        kind = F.when(F.startswith(name, F.lit(start)), called).otherwise(kind)
    return kind


def call_depths(calls: DataFrame) -> DataFrame:
    """(``call_id``, ``depth``): how many calls have to come before each call, one after another.

    ``calls`` holds distinct ``call_id`` with ``after``, the call whose result a call
    needs.  Each pass doubles the distance that a call looks back, so a chain of n
    calls takes log2(n) passes.  Calls on or behind a cycle get a null depth.
    """
    known = calls.select(F.col("call_id").alias("after"))
    steps = calls.join(known, "after", "left_semi").select("call_id", F.col("after").alias("next"), F.lit(1).alias("depth"))
    steps = staged(steps.union(calls.join(known, "after", "left_anti").select("call_id", F.lit(None).alias("next"), F.lit(0))), "steps")
    reach, total = 1, steps.count()
    while steps.where("next is not null").limit(1).count():
        if reach > total:
            return steps.select("call_id", F.when(F.col("next").isNull(), F.col("depth")).alias("depth"))
        ahead = steps.select(F.col("call_id").alias("next"), F.col("next").alias("further"), F.col("depth").alias("more"))
        moved = steps.where("next is not null").join(ahead, "next").select("call_id", F.col("further").alias("next"), (F.col("depth") + F.col("more")).alias("depth"))
        steps, reach = staged(moved.union(steps.where("next is null")), "steps"), 2 * reach
    return steps.select("call_id", "depth")


def _problems(arguments: Column, types: Column, required: Column) -> Column:
    """What a tool's schema has against the arguments, sorted by parameter."""
    given = F.map_entries(arguments)
    names = F.map_keys(arguments)
    missing = F.transform(F.filter(required, lambda p: ~F.array_contains(names, p)), lambda p: F.concat(p, F.lit(": missing")))
    unknown = F.transform(F.filter(given, lambda e: ~F.map_contains_key(types, e["key"])), lambda e: F.concat(e["key"], F.lit(": unknown")))

    def misfits(e: Column) -> Column:
        wanted, kind = F.try_element_at(types, e["key"]), _kind(e["value"])
        return wanted.isNotNull() & (kind != wanted) & ~((wanted == "number") & (kind == "integer"))

    wrong = F.transform(F.filter(given, misfits), lambda e: F.concat(e["key"], F.lit(": not "), F.try_element_at(types, e["key"])))
    return F.array_sort(F.concat(missing, unknown, wrong))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call, with its result, its place and its canonical JSON, and one for each result without a call.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text), ``after``
    (the call whose result it needs, or null).  ``results``: ``conv_id``, ``call_id``, ``content``.
    ``tools``: ``name``, ``parameter``, ``type`` (as in JSON Schema), ``required``.

    Returns ``conv_id``, ``depth``, ``turn``, ``call_id``, ``name``, ``status``, ``problems`` and
    ``message``.  Within a conversation (``depth``, ``turn``) is a topological order: every
    call comes after the one it needs.  ``message`` has sorted keys and no
    spaces.  ``status`` is the first that holds of ``no_call``, ``cycle``, ``unknown_tool``, ``bad_json``,
    ``bad_arguments``, ``no_result`` and ``ok``.

    Ids belong to their conversation, so another one can use them again.  A call without an id is left out, as nothing can
    refer to it.  Of several calls with one id in a conversation, the earliest counts, and of several results the smallest text.  A needed call that
    doesn't exist is no obstacle.  Extra columns are ignored.
    """
    key = F.struct("conv_id", "call_id").alias("key")
    first = F.min(F.struct("turn", "name", "arguments", "after")).alias("call")
    calls = staged(calls.where("call_id is not null").groupBy(key).agg(first).select("key", "call.*"), "calls")
    needed = F.when(F.col("after").isNotNull(), F.struct(F.col("key.conv_id").alias("conv_id"), F.col("after").alias("call_id")))
    depths = call_depths(calls.select(F.col("key").alias("call_id"), needed.alias("after"))).withColumnRenamed("call_id", "key")
    answers = results.where("call_id is not null").groupBy(key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    parameter = F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type"))
    schemas = tools.groupBy("name").agg(
        F.map_from_entries(F.collect_set(parameter)).alias("types"), F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required")
    )
    linked = calls.join(depths, "key").withColumn("called", F.lit(True)).join(answers, "key", "full").join(schemas, "name", "left")
    linked = linked.withColumns({"conv_id": F.col("key.conv_id"), "call_id": F.col("key.call_id")})
    parsed = F.try_parse_json("arguments")
    linked = linked.withColumn("parsed", parsed).withColumn("given", F.expr("try_cast(parsed AS map<string, variant>)"))
    linked = linked.withColumn("problems", F.coalesce(_problems(F.col("given"), F.col("types"), F.col("required")), F.array().cast("array<string>")))
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(F.col("depth").isNull(), "cycle")
        .when(F.col("types").isNull(), "unknown_tool")
        .when(F.col("given").isNull(), "bad_json")
        .when(F.size("problems") > 0, "bad_arguments")
        .when(F.col("answered").isNull(), "no_result")
        .otherwise("ok")
    )
    message = F.to_json(F.to_variant_object(F.struct("call_id", "name", F.col("parsed").alias("arguments"), F.col("content").alias("result"))))
    return linked.select("conv_id", "depth", "turn", "call_id", "name", status.alias("status"), "problems", message.alias("message"))
