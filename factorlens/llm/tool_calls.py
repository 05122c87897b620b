"""Tool calls in chats: linked to their results, ordered, checked and written as canonical JSON.

Calls and results meet in a hash join on the conversation and the call's
identifier.  A call may name others whose results it uses; joins that halve the
chains of such needs give each call its depth below the calls it waits for, so
that an order by depth puts every result before its use.  Arguments are checked against the schema of
their tool.  Everything stays in DataFrame functions, and no conversation is
gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import start_positions
from ..session import materialize, release

#: what a JSON value's kind is called in a schema
KINDS = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _plain_number(token: Column) -> Column:
    """A number as JSON text that depends on its value alone; text that is no number stays."""
    value = token.try_cast("double")
    whole = F.when(value == F.rint(value), token.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(whole, F.replace(value.cast("string"), F.lit(".0E"), F.lit("E")), token)


def _plain_numbers(json: Column) -> Column:
    """JSON text, as ``to_json`` writes it, in which equal numbers look alike: 1e2 and 100.0 are 100."""
    # escapes out of the way, every second piece between quotes is a string
    hidden = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    tokens = F.lit(r"-?[0-9][0-9.eE+-]*|[^0-9-]+")

    def outside(piece: Column) -> Column:
        return F.array_join(F.transform(F.regexp_extract_all(piece, tokens, F.lit(0)), _plain_number), "")

    pieces = F.transform(F.split(hidden, '"'), lambda piece, i: F.when(i % 2 == 0, outside(piece)).otherwise(piece))
    return F.replace(F.replace(F.array_join(pieces, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def canonical_json(text: str | Column) -> Column:
    """JSON text with sorted keys, no spaces and equal numbers alike; null where the text is not JSON."""
    return _plain_numbers(F.to_json(F.try_parse_json(text)))


def _kind(value: Column) -> Column:
    name = F.schema_of_variant(value)
    out = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
    for kind, said in KINDS.items():
        out = out.when(name == kind, said)
    return out.otherwise("number")


def _by_call(rows: DataFrame) -> DataFrame:
    """Rows (conv, id, least, need, steps, moved) as one row for each call, with its open needs as an array."""
    longest = rows.groupBy("conv", "id", "need").agg(F.max("least").alias("least"), F.max("steps").alias("steps"), F.max("moved").alias("moved"))
    need = F.when(F.col("need").isNotNull(), F.struct("need", "steps"))
    return longest.groupBy("conv", "id").agg(F.max("least").alias("least"), F.collect_list(need).alias("open"), F.max("moved").alias("moved"))


def call_depths(calls: DataFrame) -> DataFrame:
    """``calls`` (conv, id, needs: array of ids) with ``depth``: 0 without needs, else one below the deepest.

    A need that is no call of the conversation counts as met.  Calls that wait
    for each other in a circle, or for such calls, have a null depth, and so
    have calls without an id or conversation.

    In each round a need that itself waits for at most one call is replaced by
    that call, with the steps added up.  Chains so halve in every round, and a
    call never has more needs than it began with.
    """
    named = calls.where("conv is not null and id is not null")
    keyed = named.select("conv", F.col("id").alias("need"), F.lit(1).cast("bigint").alias("steps")).distinct()
    # no path without a circle is longer than this
    limit = keyed.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    asked = named.select("conv", "id", F.explode_outer("needs").alias("need")).join(keyed, ["conv", "need"], "left")
    need = F.when(F.col("steps").isNotNull(), F.col("need"))
    start = asked.select("conv", "id", F.lit(0).cast("bigint").alias("least"), need.alias("need"), "steps", F.lit(True).alias("moved"))
    state = materialize(_by_call(start), "depths")
    while all(state.agg(F.coalesce(F.max("moved"), F.lit(False)), F.coalesce(F.max(F.size("open") > 0), F.lit(False))).first()):
        only = F.try_element_at("open", F.lit(1))
        short = state.where(F.size("open") <= 1).select(
            "conv", F.col("id").alias("need"), F.col("least").alias("_least"), only["need"].alias("_need"), only["steps"].alias("_steps")
        )
        waiting = state.where(F.size("open") > 0).select("conv", "id", "least", F.inline("open")).join(short, ["conv", "need"], "left")
        moved = F.col("_least").isNotNull() & (F.col("steps") <= limit)
        steps = F.when(F.col("_need") == F.col("id"), F.lit(limit + 1)).otherwise(F.col("steps") + F.col("_steps"))
        rows = waiting.select(
            "conv",
            "id",
            F.when(moved, F.greatest("least", F.col("steps") + F.col("_least"))).otherwise(F.col("least")).alias("least"),
            F.when(moved, F.col("_need")).otherwise(F.col("need")).alias("need"),
            F.when(moved, steps).otherwise(F.col("steps")).alias("steps"),
            moved.alias("moved"),
        )
        met = state.where(F.size("open") == 0).withColumn("moved", F.lit(False))
        after = materialize(met.unionByName(_by_call(rows)), "depths")
        release(state)
        state = after
    found = state.where(F.size("open") == 0).select("conv", "id", F.col("least").cast("int").alias("depth"))
    return calls.join(found, ["conv", "id"], "left")


def argument_faults(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``faults``: what is wrong with the arguments, sorted; empty when they fit the schema.

    ``tools`` has name and params, an array of (name, kind, required).  An
    unknown tool, arguments that are no JSON object, missing and unknown
    names and wrong kinds are faults; a whole number also fits ``number``.
    What lies inside objects and arrays is not checked.
    """
    schema = tools.groupBy(F.col("name").alias("_tool")).agg(F.first("params").alias("_params"))
    joined = calls.join(schema, F.col("name") == F.col("_tool"), "left")
    value = F.try_parse_json("arguments")
    given = F.when(F.schema_of_variant(value).startswith("OBJECT"), value.cast("map<string,variant>"))
    joined = joined.withColumn("_given", given)
    names = F.transform("_params", lambda p: p["name"])

    def fault(p: Column) -> Column:
        said = _kind(F.try_element_at("_given", p["name"]))
        wrong = (said != p["kind"]) & ~((said == "integer") & (p["kind"] == "number"))
        return F.when(~F.map_contains_key("_given", p["name"]), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
            wrong, F.concat(p["name"], F.lit(" is "), said)
        )

    known = F.filter(F.transform("_params", fault), lambda x: x.isNotNull())
    extra = F.transform(F.array_except(F.map_keys("_given"), names), lambda k: F.concat(F.lit("unknown "), k))
    faults = (
        F.when(F.col("_tool").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("_given").isNull(), F.array(F.lit("not a JSON object")))
        .otherwise(F.sort_array(F.concat(known, extra)))
    )
    return joined.withColumn("faults", faults).drop("_tool", "_params", "_given")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and result: the linked exchange, and its ``place`` in its conversation.

    ``calls``: conv, turn, id, name, arguments (JSON text), needs (array of
    ids); ``results``: conv, id, content.  Places count from 0 by depth, turn
    and id, so every call comes after those it needs; calls in circles and
    results without a call come last.  Returns conv, place, turn, id, depth,
    ``status`` (``linked``, ``unanswered``, ``orphan`` for a result without a
    call, or ``circular``), ``faults`` and ``line``, the exchange as canonical
    JSON.  A null id or
    conversation links to nothing.  A repeated call or result is linked
    once; different results for one id give a row each.  Without calls and
    results there are no rows.
    """
    asked = calls.select("conv", "turn", "id", "name", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    checked = argument_faults(call_depths(asked.distinct()), tools)
    answers = results.select("conv", "id", "content").distinct()
    both = checked.withColumn("_call", F.lit(True)).join(answers.withColumn("_result", F.lit(True)), ["conv", "id"], "full")
    status = (
        F.when(F.col("_call").isNull(), "orphan")
        .when(F.col("depth").isNull() & F.col("id").isNotNull() & F.col("conv").isNotNull(), "circular")
        .when(F.col("_result").isNull(), "unanswered")
        .otherwise("linked")
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    line = F.struct(arguments.alias("arguments"), "id", "name", F.col("content").alias("result"))
    linked = both.select(
        "conv",
        "turn",
        "id",
        "depth",
        status.alias("status"),
        F.coalesce("faults", F.array().cast("array<string>")).alias("faults"),
        _plain_numbers(F.to_json(line)).alias("line"),
        F.to_json(F.struct("conv")).alias("_conv"),  # a null does not join
    )
    order = [F.col("depth").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("id").asc_nulls_last(), F.col("line").asc()]
    placed = start_positions(linked, order, by=["_conv"])
    return placed.select("conv", F.col("_start").cast("bigint").alias("place"), "turn", "id", "depth", "status", "faults", "line")
