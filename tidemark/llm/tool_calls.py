"""Link the tool calls of conversations to their results, as training records.

An assistant's message can make several calls at once, and their arguments can
use each other's results: ``{"$result": "<call id>"}`` stands for the result of
a call. The calls of a message are put in an order in which every result is
there before it is used, their arguments are checked against the tool's schema,
and each call is joined to its result by the conversation's and the call's id.

Schemas are JSON Schema with type, enum, properties, required,
additionalProperties (false or left out) and items. A reference to a result
fits any type. Canonical JSON has sorted keys, no blanks, and characters as
they are.

Defined results: a call without a result has status ``no result``, and one of
a null conversation or call id never has one. If an id has several results, the
first turn counts, then the lesser text; several calls of one id share it. Calls that use
each other in a ring come last, in their own order, with status ``circular``. A
reference to a call that the message does not make is a problem, too. Half
characters, such as ``"\\ud800"``, stay escaped.
Messages without calls give no rows. Other columns are not read.
"""

from __future__ import annotations

import json
import re
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REFERENCE = "$result"
TYPES = {"object": dict, "array": list, "string": str, "number": (int, float), "integer": int, "boolean": bool, "null": type(None)}
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")
_CHECKED = "array<struct<place:int,call_id:string,name:string,arguments:string,problem:string>>"


def escaped(text: str) -> str:
    """Half characters, which JSON can name but UTF-8 cannot hold, as their escapes."""
    return _HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: Any) -> str:
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def references(value: Any) -> set[str]:
    """Ids of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            return {str(value[REFERENCE])}
        return set().union(*map(references, value.values()))
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def mismatch(value: Any, schema: dict, where: str = "arguments") -> str | None:
    """The first way in which a value breaks its schema."""
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return None
    kinds = schema.get("type", list(TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{where}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{where}: {name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{where}: {name} is unknown"
            if found := mismatch(value[name], known.get(name, {}), f"{where}.{name}"):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := mismatch(item, schema.get("items", {}), f"{where}[{i}]"):
                return found
    return None


def checked_calls(calls: list[dict | None], schemas: dict[str, dict]) -> list[dict]:
    """The calls of one message in order of use, with canonical arguments and what is wrong with them."""
    found, uses = [], {}
    for i, call in enumerate(c for c in calls if c):
        problem, arguments, used = None, call["arguments"], set()
        try:
            value = json.loads(arguments or "{}")
            arguments, used = canonical(value), references(value)
            schema = schemas.get(call["name"])
            problem = "unknown tool" if schema is None else mismatch(value, schema)
        except (ValueError, RecursionError):
            problem = "arguments: not JSON"
        found.append({"call_id": call["id"], "name": call["name"], "arguments": arguments, "problem": problem and escaped(problem)})
        uses[i] = used
    by_id: dict[str, int] = {}
    for i, call in enumerate(found):
        by_id.setdefault(call["call_id"], i)
    before = {i: {by_id[u] for u in used if u in by_id} for i, used in uses.items()}
    for i, used in uses.items():
        if unknown := sorted(str(u) for u in used if u not in by_id):
            found[i]["problem"] = found[i]["problem"] or escaped(f"arguments: no call {unknown[0]} in this message")
    order: list[int] = []
    sorter = TopologicalSorter(before)
    try:
        sorter.prepare()
    except CycleError:
        pass  # what lies outside the ring can still be ordered
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    for i in sorted(set(before) - set(order)):
        found[i]["problem"] = found[i]["problem"] or "circular"
        order.append(i)
    return [found[i] | {"place": place} for place, i in enumerate(order)]


def _check(calls: Column, schemas: dict[str, dict]) -> Column:
    @F.arrow_udf(_CHECKED)
    def check(column: pa.Array) -> pa.Array:
        fields = [("place", pa.int32()), *((n, pa.string()) for n in ("call_id", "name", "arguments", "problem"))]
        return pa.array([checked_calls(c or [], schemas) for c in column.to_pylist()], pa.list_(pa.struct(fields)))

    return check(calls)


def _record(*parts: Column) -> Column:
    @F.arrow_udf("string")
    def record(ids: pa.Array, names: pa.Array, arguments: pa.Array, results: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (ids, names, arguments, results)))
        # The arguments are canonical already, and "arguments" is the first key.
        return pa.array([f'{{"arguments":{a},{canonical({"id": i, "name": n, "result": r})[1:]}' for i, n, a, r in rows], pa.string())

    return record(*parts)


def linked_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call in ``messages``.

    ``messages`` has conv_id, turn, text, tool_calls (array of id, name and
    arguments as JSON text) and, where a message is a result, tool_call_id.
    ``turn`` and ``place`` order the calls of a conversation. ``record`` is
    null where the call has a problem or no result.
    """
    made = messages.where(F.size("tool_calls") > 0).select("conv_id", "turn", F.explode(_check(F.col("tool_calls"), schemas)).alias("call"))
    made = made.select("conv_id", "turn", "call.*")
    given = messages.where("tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
    results = given.agg(F.min(F.struct("turn", "text")).alias("first")).select("conv_id", "call_id", F.col("first.text").alias("result"), F.lit(True).alias("given"))
    linked = made.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
    status = F.coalesce("problem", F.when(F.col("given"), "ok").otherwise("no result"))
    complete = F.when(F.col("problem").isNull() & F.col("given"), F.col("arguments"))
    return linked.withColumn("status", status).select(
        "conv_id", "turn", "place", "call_id", "name", "status",
        F.when(complete.isNotNull(), _record(F.col("call_id"), F.col("name"), F.coalesce(complete, F.lit("{}")), F.col("result"))).alias("record"),
    )
