"""Chat turns with tool calls as canonical JSON lines in an order that respects every dependency.

Results are joined to calls by identifier. A call may need the results of earlier calls, so calls
and results are ordered topologically, as near to the order of the turns as that allows. The
arguments of each call are checked against the tool's parameters.

Only DataFrame functions are used. Each turn stays a row of its own, so a conversation of any
length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.storage import save

#: JSON types of a parameter, and how the type of a parsed value begins.
VALUE_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL|FLOAT",
               "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """(call, errors) for ``calls`` (call, tool, arguments) with at least one error: arguments that
    are no JSON object, an unknown tool, a missing, unknown or wrongly typed argument.

    ``parameters`` (tool, name, type, required) has one row per parameter; a tool without any has one
    row with a null name."""
    parsed = calls.withColumn("value", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False))
    names = F.when(is_object, F.json_object_keys("arguments"))
    tools = parameters.groupBy("tool").agg(
        F.collect_set(F.when(F.col("name").isNotNull(), F.struct("name", "type", "required"))).alias("wanted"))
    checked = (parsed.withColumns({"is_object": is_object, "names": names}).join(tools, "tool", "left")
               .select("call", "is_object", "names", "wanted", F.from_json(
                   F.when(F.col("is_object"), F.to_json("value")), "map<string,variant>").alias("values")))

    def wrong(p: Column) -> Column:
        value = F.get(F.map_values(F.map_filter("values", lambda k, _: k == p["name"])), F.lit(0))
        fits = F.lit(False)
        for name, pattern in VALUE_TYPES.items():
            fits = fits | ((p["type"] == name) & F.schema_of_variant(value).rlike(f"^({pattern})"))
        return (F.when(~F.array_contains("names", p["name"]), F.when(p["required"], F.concat(F.lit("missing "), p["name"])))
                .when(~F.coalesce(fits, F.lit(False)), F.concat(p["name"], F.lit(" is not of type "), p["type"])))

    known = F.transform("wanted", lambda p: p["name"])
    errors = (F.when(~F.col("is_object"), F.array(F.lit("arguments are not a JSON object")))
              .when(F.col("wanted").isNull(), F.array(F.lit("unknown tool")))
              .otherwise(F.array_sort(F.array_compact(F.concat(
                  F.transform("wanted", wrong),
                  F.transform(F.array_except("names", known), lambda n: F.concat(F.lit("unknown "), n)))))))
    return checked.select("call", errors.alias("errors")).where(F.size("errors") > 0)


def _call(call_id: str) -> Column:
    """A call is known by its conversation and identifier."""
    return F.struct("conv_id", F.col(call_id).alias("call_id"))


def _past_single_waits(waits: DataFrame, turns: DataFrame) -> DataFrame:
    """``waits`` with every need that itself waits for one call only replaced by that call, so that the
    links of a chain double in length each time."""
    single = (waits.groupBy("call").agg(F.count(F.lit(1)).alias("n"), F.first("need").alias("further"),
                                        F.first("steps").alias("more"), F.first("seen").alias("before"))
              .where("n = 1").join(turns.select("call", "turn", "answered"), "call").withColumnRenamed("call", "need"))
    # calls in a circle are never placed; the bound keeps their growing links from overflowing
    steps = F.least(F.col("steps") + F.coalesce("more", F.lit(0)), F.lit(1 << 40))
    return (waits.join(single, "need", "left")
            .select("call", F.coalesce("further", "need").alias("need"), steps.alias("steps"),
                    F.greatest("seen", "before", "turn", "answered").alias("seen"))
            .groupBy("call", "need").agg(F.max("steps").alias("steps"), F.max("seen").alias("seen")))


def _ordered(calls: DataFrame, results: DataFrame) -> DataFrame:
    """(call, after, level): the turn after which each call can stand, and its depth among calls of
    that turn. Calls that wait for each other in a circle, or for an unknown call, are left out.

    Each pass places the calls whose needs are placed and shortens the links of the others, so a chain of
    n calls takes about log2(n) passes. ``steps`` is the depth that a link adds, ``seen`` the last turn on it."""
    # a call waits for the last result of each call that it needs, or for the call if it has none
    last = results.groupBy("call").agg(F.max("turn").alias("answered"))
    turns = save(calls.select("call", "conv_id", "turn", "needs").join(last, "call", "left"), "calls")
    waits = save(turns.select("call", "conv_id", F.explode("needs").alias("need"))
                 .select("call", _call("need").alias("need")).distinct()
                 .withColumns({"steps": F.lit(2).cast("long"), "seen": F.lit(None).cast("long")}), "waits")
    placed = save(turns.join(waits, "call", "left_anti")
                  .select("call", F.col("turn").alias("after"), F.lit(0).alias("level"), "answered"), "ordered")
    done = placed
    while not waits.isEmpty():
        ready = (waits.join(done.withColumnRenamed("call", "need"), "need", "left").groupBy("call")
                 .agg(F.max(F.greatest("seen", "after", "answered")).alias("last"),
                      F.max(F.col("level") + F.col("steps")).alias("level"), F.count("after").alias("n"),
                      F.count(F.lit(1)).alias("all"))
                 .where("n = all"))
        fresh = save(ready.join(turns, "call").select(
            "call", F.greatest("turn", "last").alias("after"), F.col("level").cast("int").alias("level"), "answered"), "ordered")
        if fresh.isEmpty():
            break
        done = done.union(fresh)
        waits = save(_past_single_waits(waits.join(fresh, "call", "left_anti"), turns), "waits")
    return done.drop("answered")


def format_tool_calls(turns: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, role, status, sort keys (after, level) and line (JSON).

    ``turns`` has conv_id, turn (long), role, text, call_id, tool, arguments (JSON text) and needs (array of
    call_ids of the same conversation). A turn with a tool is a call, another one with a call_id is a result.
    Sorted by (after, level, turn), a conversation has each result after its call and each call after
    the results that it needs.

    Status is ``message``, ``call``, ``invalid`` (a call whose arguments have errors, which the line lists),
    ``result``, ``orphan`` (a result without a call), ``repeated`` (a later call of a used identifier, which no
    result is linked to) or ``circular`` (a call that waits for itself or for an unknown call).

    Lines have their keys in alphabetical order and no null fields; arguments are parsed and written with
    sorted keys, or kept as text if they are no JSON. Other columns of ``turns`` are ignored, and repeated
    rows come back repeated. Turns without a number sort first. An empty table gives no rows.
    """
    rows = turns.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "needs",
                        F.when(F.col("call_id").isNotNull(), _call("call_id")).alias("call"),
                        F.xxhash64("turn", "tool", "arguments", "text").alias("content"))
    is_call = F.col("tool").isNotNull()
    calls = (rows.where(is_call & F.col("call").isNotNull()).groupBy("call")
             .agg(F.min(F.struct("turn", "content", "conv_id", "tool", "arguments", "needs")).alias("c"))
             .select("call", "c.*"))
    calls = save(calls, "calls")
    results = rows.where(~is_call & F.col("call").isNotNull())
    about = (calls.select("call", F.col("turn").alias("call_turn"), F.col("content").alias("call_content"))
             .join(_ordered(calls, results), "call", "left").join(argument_errors(calls, parameters), "call", "left"))
    linked = rows.join(save(about, "calls"), "call", "left")
    first = (F.col("turn").eqNullSafe(F.col("call_turn"))) & (F.col("content") == F.col("call_content"))
    status = (F.when(is_call & F.col("call").isNotNull(), F.when(~first, "repeated").when(F.col("after").isNull(), "circular")
                     .when(F.col("errors").isNotNull(), "invalid").otherwise("call"))
              .when(is_call, "call").when(F.col("call").isNull(), "message")
              .when(F.col("call_content").isNull(), "orphan").otherwise("result"))
    canonical = F.to_json(F.try_parse_json("arguments"))
    fields = F.to_json(F.struct(
        F.when(canonical.isNull(), F.col("arguments")).alias("arguments_text"), "call_id", F.col("text").alias("content"),
        F.when(F.col("status") == "invalid", F.col("errors")).alias("errors"), F.coalesce("role", F.lit("")).alias("role"),
        "tool"))
    line = F.when(canonical.isNotNull(), F.concat(F.lit('{"arguments":'), canonical, F.lit(","), F.substr(fields, F.lit(2))))
    return (linked.withColumn("status", status).select(
        "conv_id", "turn", "role", "status",
        F.when(F.col("status").isin("call", "invalid", "result"), F.greatest("turn", "after")).otherwise(F.col("turn")).alias("after"),
        F.when(F.col("status").isin("call", "invalid"), F.coalesce("level", F.lit(0)))
        .when(F.col("status") == "result", F.col("level") + 1).otherwise(F.lit(0)).alias("level"),
        F.coalesce(line, fields).alias("line")))
