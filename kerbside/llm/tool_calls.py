"""Linking tool calls to their results in chat transcripts, as canonical JSON lines.

Calls and results are joined by conversation and call id, ordered so that
each call comes after the calls whose results it uses, checked against the
tools' parameters and written as JSON with sorted keys and no spaces. All
steps are DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.json_text import is_json
from kerbside.session import materialize

KEY = ["conv_id", "call_id"]
# JSON value types as the names that schema_of_variant gives them, before any type parameter.
JSON_TYPES = {"string": ["STRING"], "boolean": ["BOOLEAN"],
              "number": ["BIGINT", "DECIMAL", "DOUBLE"], "object": ["OBJECT"], "array": ["ARRAY"]}


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, and one per result that no call asked for.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``calls`` (array of
    id, name, arguments as JSON text, and ``uses``: ids of calls whose
    results it needs) and ``call_id`` (of a message that is a result).
    ``tools`` has ``name``, ``param``, ``type`` (a JSON type) and ``required``,
    one row per parameter; a tool without parameters has one row with a null
    ``param``. Other columns are not read.

    A row's ``status`` is ``ok`` or the first of these that applies:
    ``result without call``, ``no id``, ``repeated id`` (an earlier call has
    it), ``unknown tool``, ``malformed arguments``, ``invalid arguments``,
    ``unresolved use`` (of an unknown call, or in a circle), ``no result``.
    A message given twice counts once. Of several results the one of the lowest turn is taken. ``step`` orders
    the calls of a conversation: each follows all it uses. Rows are never
    gathered by conversation, so one of any length does no harm.
    """
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name",
        "call.arguments", F.coalesce("call.uses", F.array().cast("array<string>")).alias("uses"))
    # The content decides between different calls that claim one place and id.
    place = F.struct("turn", "place", F.xxhash64("name", "arguments", "uses").alias("content"))
    first = calls.where("call_id is not null").groupBy(*KEY).agg(F.min(place).alias("first"))
    calls = materialize(calls.join(first, KEY, "left").withColumn(
        "repeated", place != F.col("first")).drop("first").distinct(), "tool_calls")
    results = (messages.where("call_id is not null").groupBy(*KEY)
               .agg(F.min(F.struct("turn", "text")).alias("result")))

    known = calls.where("call_id is not null and not repeated")
    linked = (known.join(results, KEY, "full").join(call_steps(known), KEY, "left")
              .unionByName(calls.where("call_id is null or repeated"), allowMissingColumns=True))
    return _checked(linked, tools).select(
        "conv_id", "step", F.coalesce("turn", "result.turn").alias("turn"), "place", "call_id",
        "name", "status", _canonical_line().alias("line"))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that use no other, else one more than the latest used.

    Each round settles the calls whose used calls are all settled. Calls that
    use unknown ones or each other in a circle never settle and are left out.
    """
    uses = calls.select(*KEY, F.explode(F.array_distinct("uses")).alias("used"))
    waiting = uses.groupBy(*KEY).agg(F.count("*").alias("needed"))
    settled = calls.where(F.size("uses") == 0).select(*KEY, F.lit(0).alias("step"))
    step = 0
    if waiting.isEmpty():
        return settled
    uses = materialize(uses, "call_uses")
    while True:
        step += 1
        ready = (uses.join(settled.select("conv_id", F.col("call_id").alias("used")),
                           ["conv_id", "used"])
                 .groupBy(*KEY).agg(F.count("*").alias("found"))
                 .join(waiting, KEY).where("found = needed")
                 .join(settled, KEY, "left_anti").select(*KEY, F.lit(step).alias("step")))
        ready = materialize(ready, "call_steps")
        if ready.isEmpty():
            return settled
        settled = settled.union(ready)


def _checked(linked: DataFrame, tools: DataFrame) -> DataFrame:
    """Add parsed arguments and the status of each row."""
    params = tools.groupBy("name").agg(F.collect_list(
        F.when(F.col("param").isNotNull(), F.struct("param", "type", "required"))).alias("params"))
    given = F.from_json("arguments", "map<string,variant>")
    parsed = F.try_parse_json("arguments")
    rows = (linked.join(params, "name", "left")
            .withColumn("parsed", parsed).withColumn("given", given))
    well_formed = is_json(F.col("arguments")) & F.schema_of_variant("parsed").startswith("OBJECT")
    status = (
        F.when(F.col("turn").isNull(), "result without call")
        .when(F.col("call_id").isNull(), "no id")
        .when(F.col("repeated"), "repeated id")
        .when(F.col("params").isNull(), "unknown tool")
        .when(~F.coalesce(well_formed, F.lit(False)), "malformed arguments")
        .when(~_valid(F.col("given"), F.col("params")), "invalid arguments")
        .when(F.col("step").isNull(), "unresolved use")
        .when(F.col("result").isNull(), "no result").otherwise("ok"))
    return rows.withColumn("status", status)


def _valid(given: Column, params: Column) -> Column:
    """Whether required parameters are there, all given ones are known, and types fit."""

    def fits(param: Column) -> Column:
        value = F.element_at(given, param["param"])
        full_kind = F.schema_of_variant(value)
        kind = F.regexp_extract(full_kind, "^[A-Z]+", 0)
        whole = full_kind.rlike(r"^BIGINT$|,0\)$") | (
            (kind == "DOUBLE") & (F.try_variant_get(value, "$", "double") % 1 == 0))
        allowed = F.create_map(*[part for name, kinds in JSON_TYPES.items() for part in
                                 (F.lit(name), F.array(*map(F.lit, kinds)))])[param["type"]]
        there = F.array_contains(F.map_keys(given), param["param"])
        right = F.when(param["type"] == "integer", whole).otherwise(F.array_contains(allowed, kind))
        return F.when(there, F.coalesce(right, F.lit(False))).otherwise(
            ~F.coalesce(param["required"], F.lit(False)))

    names = F.transform(params, lambda param: param["param"])
    return F.forall(params, fits) & (F.size(F.array_except(F.map_keys(given), names)) == 0)


def _canonical_line() -> Column:
    """Call and result as JSON: keys in order, no spaces, arguments re-written the same way.

    Arguments that are not JSON stay text. A variant keeps its keys sorted
    and writes numbers without needless zeros; the ``.0`` of numbers that came
    with an exponent is taken off here. From 10^7 on those keep an exponent.
    """
    text = F.to_json(F.struct(F.col("arguments").alias("v")))
    parsed = F.regexp_replace(F.to_json("parsed"), r'("(?:[^"\\]++|\\.)*+")|\.0(?![0-9E])', "$1")
    arguments = F.coalesce(F.when(is_json(F.col("arguments")), parsed), F.regexp_extract(text, r'(?s)^\{"v":(.*)\}$', 1))
    ends = F.to_json(F.struct(F.col("call_id").alias("id"), "name",
                              F.col("result.text").alias("result")))
    return F.when(F.col("arguments").isNull(), ends).otherwise(
        F.concat(F.lit('{"arguments":'), arguments,
                 F.when(ends == "{}", "}").otherwise(F.concat(F.lit(","), F.substring(ends, 2, 1 << 30)))))
