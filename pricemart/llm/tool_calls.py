"""Links tool calls to their results and writes them as canonical JSON.

Calls and results meet in a hash join on conversation and call id.  A call may
use the result of an earlier one (``after``); its level is its distance from the
start of that chain, so sorting by level never puts a call before one that it
uses.  Levels come from doubling the reach of every call per step: a chain of a
thousand calls takes ten joins.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["conv_id", "call_id"]


def _levels(calls: DataFrame, root: str) -> DataFrame:
    """``level`` of every call by KEY; null if its chain runs in a circle."""
    spark = calls.sparkSession
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    start = calls.select(*KEY, "after").join(known, ["conv_id", "after"], "left")
    next_call = F.when(F.col("known"), F.col("after")).alias("next")
    start.select(*KEY, next_call, F.when(F.col("known"), 1).otherwise(0).cast("long").alias("level")).write.parquet(f"{root}/levels-0")
    now, step = spark.read.parquet(f"{root}/levels-0"), 0
    longest = now.count()
    while 2**step <= longest and not now.where("next is not null").isEmpty():
        ahead = now.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("further"), F.col("level").alias("more"))
        moved = now.where("next is not null").join(ahead, ["conv_id", "next"])
        moved = moved.select(*KEY, F.col("further").alias("next"), (F.col("level") + F.col("more")).alias("level"))
        step += 1
        now.where("next is null").unionAll(moved).write.parquet(f"{root}/levels-{step}")
        now = spark.read.parquet(f"{root}/levels-{step}")
    return now.select(*KEY, F.when(F.col("next").isNull(), F.col("level")).alias("level"))


def _argument_problem(arguments: Column, parameters: Column) -> Column:
    """The first way in which the arguments (name to variant) break the schema, or null."""
    wrong = F.filter(
        parameters,
        lambda p: F.when(F.element_at(arguments, p["name"]).isNull(), p["required"]).otherwise(
            ~F.rlike(F.schema_of_variant(F.element_at(arguments, p["name"])), F.concat(F.lit("^("), p["type"], F.lit(r")(\(\d+,\d+\))?$")))
        ),
    )
    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.array_except(F.map_keys(arguments), names)
    return (
        F.when(F.size(wrong) > 0, F.concat(F.lit("argument missing or of another type: "), F.element_at(wrong, 1)["name"]))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown argument: "), F.array_min(unknown)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, root: str) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``level``, ``problem`` and the call's ``record``.

    * ``calls``: ``conv_id``, ``call_id``, ``after`` (null or the call whose result is used), ``name``, ``arguments`` (JSON text)
    * ``results``: ``conv_id``, ``call_id``, ``content``
    * ``tools``: ``name``, ``parameters`` (array of ``name``, ``type``, ``required``); a type is a pattern for
      all of Spark's name of a JSON value's type, such as ``STRING`` or ``BIGINT|DOUBLE|DECIMAL``

    ``record`` is JSON with sorted keys and no spaces.  ``problem`` is null for a
    valid call.  Of several calls with one id the smallest row counts and is
    reported as repeated; of several results the smallest.  An ``after`` that names
    no call is ignored.  Calls without an id are left out; other columns are
    ignored; empty tables are fine.
    """
    columns = ["after", "name", "arguments"]
    one = (
        calls.where("conv_id is not null and call_id is not null")
        .groupBy(*KEY)
        .agg(F.min(F.struct(*columns)).alias("call"), F.count("*").alias("times"))
        .select(*KEY, "call.*", "times")
    )
    one.write.parquet(f"{root}/calls")
    one = calls.sparkSession.read.parquet(f"{root}/calls")
    answers = results.groupBy(*KEY).agg(F.min("content").alias("content"), F.count("*").alias("answers"))
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = (
        one.join(_levels(one, root), KEY)
        .join(answers, KEY, "left")
        .join(schemas, "name", "left")
        .withColumn("values", F.from_json("arguments", "map<string,variant>"))
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    problem = (
        F.when(F.col("times") > 1, "repeated call id")
        .when(F.col("parameters").isNull(), "unknown tool")
        .when(F.col("parsed").isNull() | ~F.schema_of_variant("parsed").startswith("OBJECT"), "arguments are no JSON object")
        .when(F.col("level").isNull(), "calls wait for each other")
        .when(F.col("answers").isNull(), "no result")
        .otherwise(_argument_problem(F.col("values"), F.col("parameters")))
    )
    record = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "level", "name", F.col("content").alias("result"))
    )
    return linked.select(*KEY, "level", problem.alias("problem"), record.alias("record"))
