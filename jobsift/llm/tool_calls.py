"""Links tool calls in conversations to their results, checks their arguments and writes them as canonical JSON.

A call's arguments may use the result of another call of the conversation as ``{"$ref": "<call id>"}``. Calls are put in
an order in which each comes after those it uses. Arguments are checked against the tool's JSON schema at every depth: ``type``
(one or a list), ``enum``, ``required``, ``properties``, ``additionalProperties`` and ``items``. Other keywords are not checked.
Canonical JSON has sorted keys and no blanks.

Everything is a column expression or a join by conversation and call id, so a conversation may have any number of calls.

Edge cases: a repeated call id takes the results with that id in turn order, and a reference to it means the last such call
before the one that refers, or else the first. A call without a result, of an unknown tool,
with arguments that are no JSON object or break the schema, or that waits for itself or for a call that does not exist is
kept and says so in ``problem``. Results without a call are left out. Null ids match nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.common import stored

REFERENCE = r'"\$ref"\s*:\s*"([^"]+)"'
LONGEST_CHAIN = 1 << 40
# How a JSON schema's types show in the type of a parsed value.
TYPE_PATTERNS = {
    "string": "^STRING$",
    "integer": r"^(BIGINT|DECIMAL\([0-9]+,0\))$",
    "number": "^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
    "null": "^VOID$",
}


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number rows that share a conversation and a call id."""
    same = Window.partitionBy("conversation", "call_id").orderBy(*order)
    return rows.withColumn("occurrence", F.row_number().over(same))


def exploded_calls(messages: DataFrame) -> DataFrame:
    """One row per call of the messages' ``tool_calls`` (array of ``id``, ``name``, ``arguments``)."""
    calls = messages.select("conversation", "turn", F.posexplode("tool_calls").alias("place", "call"))
    fields = calls.select("conversation", "turn", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments")
    return numbered(fields, "turn", "place")


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``conversation``, ``call_id``, ``occurrence`` and ``level`` of calls: 0 without references, else one more than all they use."""
    key = ["conversation", "call_id", "occurrence"]
    needs = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))
    all_calls = calls.select(*key, "turn", "place", F.coalesce(needs, F.array().cast("array<string>")).alias("needs"))
    user = F.struct("call_id", "occurrence").alias("user")
    asked = all_calls.where(F.size("needs") > 0).select(
        "conversation", F.explode("needs").alias("call_id"), F.lit(None).cast("int").alias("occurrence"), "turn", "place", user
    )
    made = all_calls.select(*key, "turn", "place").withColumn("user", F.lit(None).cast(asked.schema["user"].dataType))
    before = Window.partitionBy("conversation", "call_id").orderBy("turn", "place", F.col("user").isNull())
    meant = F.coalesce(F.last("occurrence", True).over(before), F.lit(1))
    placed = made.unionByName(asked).withColumn("occurrence", meant)
    uses = placed.where(F.col("user").isNotNull()).select("conversation", F.col("user").alias("call"), F.struct("call_id", "occurrence").alias("used"))
    one_step = F.struct("used", F.lit(1).cast("bigint").alias("steps"))
    waiting = stored(uses.groupBy("conversation", "call").agg(F.lit(0).cast("bigint").alias("least"), F.collect_set(one_step).alias("uses")), "waiting")
    free = all_calls.where(F.size("needs") == 0)
    levels = free.select("conversation", F.struct("call_id", "occurrence").alias("call"), F.lit(0).cast("bigint").alias("least"))
    while True:
        waiting = stored(shortened(waiting, levels), "waiting")
        solved = waiting.where(F.size("uses") == 0).select(*levels.columns)
        if solved.isEmpty():
            return levels.select("conversation", "call.*", F.col("least").cast("int").alias("level"))
        levels, waiting = levels.unionByName(solved), waiting.where(F.size("uses") > 0)


def shortened(waiting: DataFrame, levels: DataFrame) -> DataFrame:
    """Let every waiting call look past the calls it uses.

    A waiting call has a ``least`` level, and is so many ``steps`` above each call in ``uses``. A used call whose level is known
    only raises ``least``. One that waits for a single other call is replaced by that one, so chains of such calls halve
    each time; each call still holds no more calls than it named.
    """
    single = waiting.where(F.size("uses") == 1).select("conversation", F.col("call").alias("used"), F.col("least").alias("base"), F.col("uses")[0].alias("next"))
    known = levels.select("conversation", F.col("call").alias("used"), F.col("least").alias("base")).unionByName(single, allowMissingColumns=True)
    each = waiting.select("conversation", "call", "least", F.explode("uses").alias("use")).select("conversation", "call", "least", "use.*")
    met = each.join(known, ["conversation", "used"], "left")
    # Calls that wait for each other in a circle go round for as long as others are solved.
    above = lambda steps: F.least(F.col("steps") + steps, F.lit(LONGEST_CHAIN))
    ahead = (
        F.when(F.col("base").isNull(), F.struct("used", "steps"))
        .when(F.col("next").isNotNull(), F.struct(F.col("next.used").alias("used"), above(F.col("next.steps")).alias("steps")))
    )
    rows = met.groupBy("conversation", "call").agg(
        F.greatest(F.max("least"), F.max(F.when(F.col("base").isNotNull(), above(F.col("base"))))).alias("least"), F.sort_array(F.collect_set(ahead)).alias("uses")
    )
    # Of several ways to the same call the longest counts, which comes last.
    longest = F.filter("uses", lambda use, i: (i == F.size("uses") - 1) | (use["used"] != F.get("uses", i + 1)["used"]))
    return rows.withColumn("uses", longest)


def schema_depth(schema: object) -> int:
    """How many levels of values a JSON schema describes."""
    if not isinstance(schema, dict):
        return 1
    properties = schema.get("properties")
    inner = [*(properties.values() if isinstance(properties, dict) else ()), schema.get("additionalProperties"), schema.get("items")]
    return 1 + max((schema_depth(part) for part in inner if part is not None), default=0)


def deepest(schemas: DataFrame) -> int:
    """The largest depth of the JSON schemas in the column ``parameters``; they are read one by one."""
    depth = 1
    for row in schemas.toLocalIterator():
        try:
            depth = max(depth, schema_depth(json.loads(row["parameters"] or "{}")))
        except ValueError:
            continue
    return depth


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def fits_schema(value: Column, schema: Column, depth: int) -> Column:
    """Whether a JSON value (a variant) fits a JSON schema (a variant) of at most ``depth`` levels."""
    read = lambda source, path, kind: F.try_variant_get(source, path, kind)
    kind_of = lambda part: F.coalesce(F.schema_of_variant(part), F.lit("VOID"))
    number = lambda part: F.regexp_like(kind_of(part), F.lit(TYPE_PATTERNS["number"]))
    written = lambda part: F.when(number(part), read(part, "$", "double").cast("string")).otherwise(F.coalesce(F.to_json(part), F.lit("null")))

    def of_type(seen: Column, name: Column) -> Column:
        fits = F.lit(True)
        for type_name, pattern in TYPE_PATTERNS.items():
            fits = F.when(name == type_name, F.regexp_like(seen, F.lit(pattern))).otherwise(fits)
        return fits

    def check(at: Column) -> Column:
        types, members, allowed = at["types"], at["members"], at["enum"]
        own = types.isNull() | F.exists(types, lambda name: of_type(at["kind"], name))
        own &= F.when(allowed.isNull(), True).otherwise(F.exists(allowed, lambda one: written(one) == written(at["value"])))
        own &= members.isNull() | at["required"].isNull() | F.forall(at["required"], lambda name: F.map_contains_key(members, name))
        if depth > 1:
            child = lambda part, rule: F.struct(part.alias("value"), rule.alias("schema"))
            rule_of = lambda name: F.when(F.map_contains_key(at["properties"], name), F.element_at(at["properties"], name)).otherwise(at["others"])
            none = F.array().cast("array<struct<value: variant, schema: variant>>")
            named = F.transform(F.map_entries(members), lambda entry: child(entry["value"], rule_of(entry["key"])))
            listed = F.transform(at["elements"], lambda part: child(part, at["items"]))
            inner = F.concat(F.coalesce(named, none), F.coalesce(listed, none))
            own &= F.forall(inner, lambda part: part["schema"].isNull() | fits_schema(part["value"], part["schema"], depth - 1))
        refers = members.isNotNull() & F.map_contains_key(members, F.lit("$ref"))
        return F.coalesce(refers, F.lit(False)) | (~at["never"] & own)

    facts = F.struct(
        value.alias("value"),
        kind_of(value).alias("kind"),
        F.when(kind_of(value).startswith("OBJECT"), read(value, "$", "map<string, variant>")).alias("members"),
        F.when(kind_of(value).startswith("ARRAY"), read(value, "$", "array<variant>")).alias("elements"),
        F.coalesce(F.to_json(schema) == "false", F.lit(False)).alias("never"),
        F.coalesce(read(schema, "$.type", "array<string>"), F.when(read(schema, "$.type", "string").isNotNull(), F.array(read(schema, "$.type", "string")))).alias("types"),
        read(schema, "$.enum", "array<variant>").alias("enum"),
        read(schema, "$.required", "array<string>").alias("required"),
        F.coalesce(read(schema, "$.properties", "map<string, variant>"), F.create_map().cast("map<string, variant>")).alias("properties"),
        read(schema, "$.additionalProperties", "variant").alias("others"),
        read(schema, "$.items", "variant").alias("items"),
    )
    return with_value(facts, check)


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call with its result.

    ``messages``: ``conversation``, ``turn``, ``role``, ``text``, ``tool_calls`` and, for results, ``call_id``.
    ``tools``: ``name`` and ``parameters`` (a JSON schema); a name that repeats uses the first schema in order.
    Returns ``conversation``, ``turn``, ``place``, ``level``, ``call_id``, ``name``, ``problem`` (null if none) and ``record``.
    Sort a conversation by ``level``, ``turn`` and ``place`` to have every call after those it uses.
    """
    calls = stored(exploded_calls(messages), "calls")
    results = numbered(messages.where("role = 'tool' and call_id is not null"), "turn").select(
        "conversation", "call_id", "occurrence", F.col("text").alias("result"), F.lit(True).alias("answered")
    )
    parameters = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    depth = deepest(parameters)
    schemas = parameters.select("name", F.try_parse_json("parameters").alias("schema"))
    linked = (
        calls.join(results, ["conversation", "call_id", "occurrence"], "left")
        .join(dependency_levels(calls), ["conversation", "call_id", "occurrence"], "left")
        .join(schemas, "name", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("is_object", F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False)))
    )
    problem = (
        F.when(F.col("schema").isNull(), "unknown tool")
        .when(~F.col("is_object"), "arguments are no object")
        .when(~fits_schema(F.col("parsed"), F.col("schema"), depth), "arguments break the schema")
        .when(F.col("level").isNull(), "waits for a missing call")
        .when(F.col("answered").isNull(), "no result")
    )
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return linked.select("conversation", "turn", "place", "level", "call_id", "name", problem.alias("problem"), record.alias("record"))
