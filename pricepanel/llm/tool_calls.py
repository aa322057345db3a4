"""Linking tool calls in conversations to their results, for training on tool use.

Calls and results are joined by their identifier. A call may use the results of
other calls; each call gets its level in that order: 0 if it needs none, else
one more than the deepest call it needs. Arguments are checked against the
tools' JSON Schemas, nested objects and arrays included, and every call becomes
one line of canonical JSON (sorted keys, no spaces), so equal calls give equal
text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch

KEY = ["conv_id", "call_id"]
ORDERED_AT_ONCE = 2000

# One place in the arguments: its path and value, and what the schema says about it.
_NODE = """named_struct('path', {path}, 'value', {value}, 'rules', {rules},
    'properties', try_variant_get({rules}, '$.properties', 'map<string,variant>'), 'items', try_variant_get({rules}, '$.items', 'variant'))"""
_MEMBERS = "map_entries(try_variant_get(e.value, '$', 'map<string,variant>'))"
_INSIDE = f"""flatten(transform({{level}}, e -> concat(
    coalesce(transform(filter({_MEMBERS}, m -> map_contains_key(e.properties, m.key)),
        m -> {_NODE.format(path="concat(e.path, if(e.path = '', '', '.'), m.key)", value="m.value", rules="e.properties[m.key]")}), array()),
    coalesce(if(e.items is null, null, transform(try_variant_get(e.value, '$', 'array<variant>'),
        v -> {_NODE.format(path="concat(e.path, '[]')", value="v", rules="e.items")})), array()))))"""
_FITS = """(t = kind.name or (t = 'null' and kind.name = 'void') or (t = 'boolean' and kind.name = 'boolean')
    or (t = 'array' and kind.name like 'array%') or (t = 'object' and kind.name like 'object%')
    or (kind.name rlike '^(bigint|double|decimal)' and (t = 'number'
        or (t = 'integer' and (kind.text rlike '^-?[0-9]+([.]0*)?$' or (kind.name = 'double' and cast(kind.text as double) % 1 = 0))))))"""
_PROBLEMS = f"""flatten(transform({{nodes}}, e -> concat(
    transform(filter(array(named_struct('name', lower(schema_of_variant(e.value)), 'text', try_variant_get(e.value, '$', 'string'),
            'types', filter(coalesce(try_variant_get(e.rules, '$.type', 'array<string>'), array(try_variant_get(e.rules, '$.type', 'string'))), t -> t is not null))),
        kind -> size(kind.types) > 0 and not exists(kind.types, t -> {_FITS})), kind -> concat('type:', e.path)),
    coalesce(transform(filter(array(try_variant_get(e.rules, '$.enum', 'array<variant>')), allowed -> not exists(allowed, a -> to_json(a) = to_json(e.value))),
        allowed -> concat('value:', e.path)), array()),
    coalesce(transform(filter(try_variant_get(e.rules, '$.required', 'array<string>'), n -> not exists({_MEMBERS}, m -> m.key = n)),
        n -> concat('missing:', e.path, if(e.path = '', '', '.'), n)), array()),
    coalesce(transform(filter({_MEMBERS}, m -> not map_contains_key(e.properties, m.key) and not coalesce(try_variant_get(e.rules, '$.additionalProperties', 'boolean'), false)),
        m -> concat('unknown:', e.path, if(e.path = '', '', '.'), m.key)), array()))))"""


def parameter_schemas(parameters: DataFrame) -> DataFrame:
    """``(tool, schema)`` for tools described by a flat list: ``tool, name, type, required``.

    A parameter listed with several types may have any of them, and is required
    if one of its rows says so. Rows without a tool or name are left out.
    """
    each = parameters.dropna(subset=["tool", "name"]).groupBy("tool", "name").agg(F.sort_array(F.collect_set("type")).alias("type"), F.bool_or("required").alias("required"))
    properties = F.map_from_entries(F.collect_list(F.struct("name", F.struct("type"))))
    required = F.array_compact(F.collect_list(F.when(F.col("required"), F.col("name"))))
    return each.groupBy("tool").agg(F.to_json(F.struct(F.lit("object").alias("type"), properties.alias("properties"), required.alias("required"))).alias("schema"))


def _schema_depth(tools: DataFrame) -> int:
    """How many levels of objects and arrays the schemas describe, one look at the tools per level."""
    inside = """concat(coalesce(map_values(try_variant_get(rules, '$.properties', 'map<string,variant>')), array()),
        array_compact(array(try_variant_get(rules, '$.items', 'variant'))))"""
    level, depth = tools.select("rules").selectExpr(f"explode({inside}) as rules"), 0
    while not level.isEmpty():
        level, depth = level.selectExpr(f"explode({inside}) as rules"), depth + 1
    return depth


def _argument_problems(checked: DataFrame, depth: int) -> tuple[DataFrame, Column]:
    """``checked`` with the places in ``given`` that ``rules`` describe, level by level, and what is wrong in them."""
    root = _NODE.format(path="''", value="if(given is null, parse_json('{}'), body)", rules="rules")
    checked = checked.withColumn("level_0", F.expr(f"if(rules is null, array(), array({root}))"))
    for i in range(depth):
        checked = checked.withColumn(f"level_{i + 1}", F.expr(_INSIDE.format(level=f"level_{i}")))
    return checked, F.concat(*(F.expr(_PROBLEMS.format(nodes=f"level_{i}")) for i in range(depth + 1)))


def _levels_at_once(calls: DataFrame) -> DataFrame:
    """``(call, level)`` for conversations whose calls fit into one row each; null where there is no order.

    Every id starts at level 0 and is put behind what it needs, as often as there
    are ids. Only a cycle, or a need that no call meets, lifts an id beyond their number.
    """
    each = calls.select("conv_id", "call_id", F.struct("call", F.coalesce("needs", F.array().cast("array<string>")).alias("needs")).alias("call"))
    ids = each.groupBy(*KEY).agg(F.collect_list("call").alias("calls"))
    rows = ids.groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "calls")).alias("ids"))
    places = "transform({needs}, n -> coalesce(array_position(ids.call_id, n), 0))"
    behind = "aggregate({places}, 0, (a, p) -> greatest(a, 1 + if(p = 0, size(ids), get(depths, cast(p - 1 as int)))))"
    rows = rows.withColumn("wanted", F.expr(f"transform(ids, i -> {places.format(needs='array_distinct(flatten(i.calls.needs))')})"))
    rows = rows.withColumn("depths", F.expr(f"aggregate(sequence(1, size(ids)), transform(ids, i -> 0), (depths, r) -> transform(wanted, w -> {behind.format(places='w')}))"))
    found = f"flatten(transform(ids, i -> transform(i.calls, c -> named_struct('call', c.call, 'level', {behind.format(places=places.format(needs='c.needs'))}, 'ids', size(ids)))))"
    # Ids without an order have reached the number of ids, so whatever needs them lies above it.
    return rows.select(F.explode(F.expr(found)).alias("c")).select("c.call", F.when(F.col("c.level") <= F.col("c.ids"), F.col("c.level")).alias("level"))


def call_levels(needs: DataFrame, scratch: Scratch) -> DataFrame:
    """``(call, level)`` of the calls that need others; calls in a cycle, or behind one, are missing.

    ``needs`` has ``call`` (unique, as several calls can share an id),
    ``conv_id``, ``call_id`` and ``needed``. Each round drops the needs that are
    settled: those whose id has no call left with needs. So a call's level is
    the number of rounds that it takes part in, and there are as many rounds as
    levels.
    """
    open_needs = scratch.save(needs.distinct(), "needs")
    left, rounds = open_needs.count(), []
    while left:
        rounds.append(open_needs.select("call", F.lit(len(rounds) + 1).alias("level"), F.lit(False).alias("stuck")))
        waiting = open_needs.select(F.col("conv_id").alias("waiting_conv"), F.col("call_id").alias("waiting_id")).distinct()
        same = F.col("conv_id").eqNullSafe(F.col("waiting_conv")) & F.col("needed").eqNullSafe(F.col("waiting_id"))
        open_needs = scratch.save(open_needs.join(waiting, same, "left_semi"), "needs")
        before, left = left, open_needs.count()
        if left == before:
            rounds.append(open_needs.select("call", F.lit(0).alias("level"), F.lit(True).alias("stuck")))
            break
    if not rounds:
        return open_needs.select("call", F.lit(0).alias("level"))
    seen = reduce(DataFrame.unionByName, rounds).groupBy("call").agg(F.max("level").alias("level"), F.bool_or("stuck").alias("stuck"))
    return seen.where("not stuck").drop("stuck")


def _call_order(known: DataFrame, ids: DataFrame, scratch: Scratch) -> DataFrame:
    """``(call, level)`` of the calls with needs: each conversation in one row, or in rounds if it is very long."""
    entries = known.groupBy("conv_id").agg(F.sum(1 + F.coalesce(F.array_size("needs"), F.lit(0))).alias("entries"), F.bool_or(F.size("needs") > 0).alias("any"))
    short = scratch.save(entries.where(F.col("any") & F.col("conv_id").isNotNull() & (F.col("entries") <= ORDERED_AT_ONCE)).select("conv_id"), "short")
    needs = known.join(short, "conv_id", "left_anti").select("call", *KEY, F.explode("needs").alias("needed"))
    # A need that no call meets points to the call itself, which never settles.
    there = ids.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("there"))
    needs = needs.join(there, ["conv_id", "needed"], "left").select("call", *KEY, F.when(F.col("there"), F.col("needed")).otherwise(F.col("call_id")).alias("needed"))
    return _levels_at_once(known.join(short, "conv_id", "left_semi")).unionByName(call_levels(needs, scratch))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``(conv_id, call_id, tool, level, problems, json)``: one row per call.

    ``calls``: ``conv_id, call_id, tool, arguments`` (JSON text) and ``needs``
    (ids of calls whose results it uses). ``results``: ``conv_id, call_id,
    content``. ``tools``: ``tool`` and ``schema``, the JSON Schema of its
    arguments (see :func:`parameter_schemas` for flat lists). Of a schema,
    ``type``, ``enum``, ``properties``, ``required``, ``items`` and a true
    ``additionalProperties`` are read, at any depth.

    ``problems`` lists what is wrong, sorted: ``arguments`` that are no JSON
    object, ``missing:`` and ``unknown:`` parameters, a wrong ``type:`` or a
    ``value:`` outside its ``enum`` (each with its path, like ``filter.days[]``),
    an unknown ``tool``, no ``result``, several different ones (``results``; the
    smallest text is kept), and an ``order`` that does not exist because needed
    calls are unknown or form a cycle (its level is null). Equal calls with the
    same id count once; different ones each keep their row, marked ``conflict``,
    and a call that needs their id comes after all of them. A call without an
    id or conversation is marked ``id`` and has no result; results without one
    are left out. A tool whose schema is no JSON is unknown; of several schemas
    the smallest text counts. Other columns are not read. An empty table of
    calls gives no rows.
    """
    scratch = Scratch(calls.sparkSession, "tool-calls")
    # Without an id, nothing tells that equal calls are the same one.
    apart = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.monotonically_increasing_id())
    each = calls.select(*KEY, "tool", "arguments", "needs", apart.alias("apart")).distinct().drop("apart")
    known = scratch.save(each.withColumn("call", F.monotonically_increasing_id()), "calls")
    ids = scratch.save(known.dropna(subset=KEY).groupBy(*KEY).agg((F.count("*") > 1).alias("shared")), "ids")
    answers = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min("content").alias("content"), (F.min("content") != F.max("content")).alias("several"))
    levels = scratch.save(_call_order(known, ids, scratch), "levels")
    schemas = scratch.save(tools.groupBy("tool").agg(F.min("schema").alias("schema")), "tools").select("tool", F.try_parse_json("schema").alias("rules"))
    linked = known.join(answers.withColumn("answered", F.lit(True)), KEY, "left").join(ids.where("shared"), KEY, "left")
    linked = linked.join(levels, "call", "left").join(schemas, "tool", "left")
    read = linked.withColumn("body", F.try_parse_json("arguments")).withColumn("given", F.try_variant_get("body", "$", "map<string,variant>"))
    read, in_arguments = _argument_problems(read, _schema_depth(schemas))
    around = F.expr("""
        array_compact(array(if(given is null, 'arguments', null), if(rules is null, 'tool', null), if(answered is null, 'result', null),
            if(several, 'results', null), if(shared, 'conflict', null), if(conv_id is null or call_id is null, 'id', null),
            if(level is null and size(needs) > 0, 'order', null)))""")
    line = F.to_json(F.struct(F.coalesce("body", F.to_variant_object(F.struct())).alias("arguments"), F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    level = F.coalesce("level", F.when(F.coalesce(F.size("needs"), F.lit(0)) <= 0, 0))
    problems = F.array_sort(F.array_distinct(F.concat(around, in_arguments)))
    return read.select(*KEY, "tool", level.alias("level"), problems.alias("problems"), line.alias("json"))
