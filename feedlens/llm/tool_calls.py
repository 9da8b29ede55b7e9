"""Tool calls of conversations, linked to their results and written as canonical JSON."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}
HALF = re.compile("[\ud800-\udfff]")


def faults(value, schema: dict | bool, path: str = "$") -> list[str]:
    """Where a value breaks a JSON schema of types, enums, ranges, properties and items."""
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    kinds = schema.get("type", [])
    kinds = kinds if isinstance(kinds, list) else [kinds]
    found = [f"{path}: the schema has an unknown type {kind}" for kind in kinds if kind not in KINDS]
    if kinds and not found and not any(isinstance(value, KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool)) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, inner in sorted(value.items()):
            if name in known:
                found += faults(inner, known[name], f"{path}.{name}")
            elif not schema.get("additionalProperties", True):
                found.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [f for i, inner in enumerate(value) for f in faults(inner, schema["items"], f"{path}[{i}]")]
    return found


def whole(text: str) -> str:
    """The text with halves of surrogate pairs, which no UTF-8 text can hold, written as JSON escapes."""
    return HALF.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no optional space, so equal values give equal text."""
    return whole(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def checked(arguments: str | None, schema: str | None) -> tuple[object, list[str]]:
    """The value of a call's arguments (the text itself if it is not JSON), and what is wrong with them."""
    try:
        value = json.loads(arguments or "{}")
        written = canonical(value)
    except (ValueError, RecursionError):
        return arguments, ["arguments are not JSON"]
    halves = ["arguments hold half a character"] if written != json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False) else []
    if schema is None:
        return value, ["unknown tool", *halves]
    try:
        return value, [whole(fault) for fault in faults(value, json.loads(schema))] + halves
    except (ValueError, TypeError, AttributeError, RecursionError):
        return value, ["the tool's schema is broken", *halves]


def _written(rows: pd.DataFrame) -> pd.DataFrame:
    errors, messages = [], []
    for call_id, called, name, arguments, schema, results in zip(
            rows.call_id, rows.called, rows.name, rows.arguments, rows.schema, rows.results):
        given = [r for r in results if r is not None] if results is not None else []
        result = given if len(given) > 1 else given[0] if given else None
        if not called:
            errors.append(["no call"])
            messages.append(canonical({"id": call_id, "result": result}))
            continue
        value, found = checked(arguments, schema)
        errors.append(found + ["no result"] * (not given))
        messages.append(canonical({"id": call_id, "name": name, "arguments": value, "result": result}))
    return pd.DataFrame({"errors": errors, "message": messages})


def call_depths(calls: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): the most calls that must come one after the other before each one.

    ``prerequisites`` (conv_id, call_id, after) has a row for each call that another needs; those that do not
    exist are left out. In every pass a link to a call with one link itself moves on to where that leads, and
    links of a call to the same place become the longest of them. So there are never more links than at first,
    and a chain of a thousand calls takes ten passes; calls with several prerequisites that build on each other
    can take one each. A call on a cycle, or behind one, has depth null.
    """
    key = ["conv_id", "call_id"]
    known = stored(calls.select(*key).where("conv_id is not null and call_id is not null").distinct(), "calls")
    longest = known.count()
    needed = (prerequisites.select(*key, "after").distinct()
              .join(known.select("conv_id", F.col("call_id").alias("after")), ["conv_id", "after"], "left_semi"))
    links = stored(known.join(needed, key, "left")
                   .select(*key, "after", F.col("after").isNotNull().cast("bigint").alias("steps")), "call-links")
    moving = True
    while moving:
        ahead = (links.groupBy(*key).agg(F.count("*").alias("links"), F.min("after").alias("next"), F.max("steps").alias("more"))
                 .where("links = 1").select("conv_id", F.col("call_id").alias("after"), "next", "more"))
        # no path is longer than the number of calls, unless it runs in a circle
        moves = F.coalesce(F.col("steps") + F.col("more") <= longest, F.lit(False))
        moved = (links.where("after is not null").join(ahead, ["conv_id", "after"], "left")
                 .select(*key, F.when(moves, F.col("next")).otherwise(F.col("after")).alias("after"),
                         F.when(moves, F.col("steps") + F.col("more")).otherwise(F.col("steps")).alias("steps"), moves.alias("moved")))
        links = stored(links.where("after is null").select(*key, "after", "steps", F.lit(False).alias("moved")).union(moved)
                       .groupBy(*key, "after").agg(F.max("steps").alias("steps"), F.max("moved").alias("moved")), "call-links")
        moving = links.where("moved").limit(1).count() > 0
    return links.groupBy(*key).agg(F.when(F.count("after") == 0, F.max("steps")).alias("depth"))


def linked_calls(calls: DataFrame, prerequisites: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, turn, call_id, depth, errors, message), one row for every row of ``calls``, one for each conv_id and
    call_id that has results but no call, and one for every result without conv_id or call_id.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text); ``prerequisites`` conv_id, call_id and
    after (a call_id that must come first), any number for a call; ``results`` conv_id, turn, call_id and result;
    ``schemas`` name and schema (JSON text). In the order (depth, turn, call_id) every call of a conversation
    stands behind those it needs. A call without id, result or known tool keeps its row and says so in errors. The
    message is the call with its result as canonical JSON; several results are a list in the order of their turns.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    given = (results.where(named).groupBy("conv_id", "call_id").agg(F.array_sort(F.collect_list(F.struct("turn", "result"))).alias("given"))
             .select("conv_id", "call_id", F.col("given")[0]["turn"].alias("given_turn"), F.col("given.result").alias("results")))
    rules = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    joined = (calls.select("conv_id", "turn", "call_id", "name", "arguments", F.lit(True).alias("called"))
              .join(given, ["conv_id", "call_id"], "full")
              .withColumn("turn", F.when(F.col("called"), F.col("turn")).otherwise(F.col("given_turn")))
              .withColumn("called", F.coalesce("called", F.lit(False)))
              .join(call_depths(calls, prerequisites), ["conv_id", "call_id"], "left").join(rules, "name", "left"))
    lost = results.where(~named).select("conv_id", "call_id", "turn", F.lit(False).alias("called"), F.array("result").alias("results"))
    joined = joined.unionByName(lost, allowMissingColumns=True)

    @F.pandas_udf("errors array<string>, message string")
    def write(call_id: pd.Series, called: pd.Series, name: pd.Series, arguments: pd.Series, schema: pd.Series,
              results: pd.Series) -> pd.DataFrame:
        return _written(pd.DataFrame({"call_id": call_id, "called": called, "name": name, "arguments": arguments,
                                      "schema": schema, "results": results}, dtype=object))

    return (joined.withColumn("written", write("call_id", "called", "name", "arguments", "schema", "results"))
            .select("conv_id", "turn", "call_id", "depth", "written.errors", "written.message"))
