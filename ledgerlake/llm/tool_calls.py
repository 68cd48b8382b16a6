"""Link the tool calls of conversations to their results and write them in one canonical form.

A call may use the result of another call of its conversation (``after``).
Calls and results are joined by identifier, calls are ordered so that each
comes after the one it needs, arguments are checked against the tool's schema,
and every linked call becomes one canonical JSON record.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

KEY = ("conv_id", "call_id")
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}

SURROGATE = re.compile("[\ud800-\udfff]")


def argument_error(schema: dict | None, arguments: object) -> str | None:
    """The first way in which arguments break a tool's schema, or None.

    A schema has ``properties`` (name to ``{"type": ...}`` with one type or a
    list of them, optionally with ``enum``) and ``required`` names; other
    arguments are not allowed. Without a type, any value will do.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    for name in sorted(schema.get("required", ())):
        if name not in arguments:
            return f"missing {name}"
    for name, value in sorted(arguments.items()):
        rule = schema.get("properties", {}).get(name)
        if rule is None:
            return f"unexpected {name}"
        kinds = rule.get("type", list(TYPES))
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
            return f"{name} is not of type {' or '.join(kinds)}"
        if "enum" in rule and value not in rule["enum"]:
            return f"{name} is not an allowed value"
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and plain Unicode; half of a surrogate pair stays escaped.

    Numbers that JSON cannot write are a ValueError, too deep nesting is a RecursionError.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def call_order(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: how many calls must come before each call.

    Every round doubles the distance that a call looks back, so a chain of n
    calls takes log n rounds. A call that needs an unknown one starts a chain.
    Calls that wait for each other in a circle, or for such calls, get null.
    """
    named = calls.select(*KEY)
    state = stored(calls.select(*KEY, "after").join(
        named.withColumnRenamed("call_id", "after").withColumn("known", F.lit(True)), ["conv_id", "after"], "left")
        .select(*KEY, F.when(F.col("known"), F.col("after")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step")))
    for _ in range(math.ceil(math.log2(state.count() + 1)) + 1):
        if state.filter("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        state = stored(state.join(above, ["conv_id", "up"], "left").select(
            *KEY, F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``turn``, ``step``, ``error`` and ``record``.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments``
    (JSON text) and ``after`` (a call's id or null); ``results`` has
    ``conv_id``, ``call_id`` and ``content``. Rows without an identifier are
    left out; of repeated ones the earliest call and the smallest result
    count. Reading a conversation by ``step``, ``turn`` and ``call_id`` puts
    every call after the one it needs. ``error`` names what is wrong with the
    call (arguments, a circle, no result) and is null for a good one. Arguments
    that cannot be read stay as text in ``record``. Other columns are ignored.
    """
    calls = calls.dropna(subset=list(KEY)).groupBy(*KEY).agg(
        F.min(F.struct("turn", "name", "arguments", "after")).alias("call")).select(*KEY, "call.*")
    results = results.dropna(subset=list(KEY)).groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = calls.join(results, list(KEY), "left").join(call_order(calls), list(KEY)).select(
        *KEY, "turn", "step", "name", "arguments", "content", F.coalesce("answered", F.lit(False)).alias("answered"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, records = [], []
            for row in batch.to_pylist():
                try:
                    arguments = json.loads(row["arguments"] or "null")
                    canonical(arguments)
                    error = argument_error(schemas.get(row["name"]), arguments)
                except ValueError:
                    arguments, error = row["arguments"], "arguments are not JSON"
                except RecursionError:
                    arguments, error = row["arguments"], "arguments are nested too deeply"
                if error is None and row["step"] is None:
                    error = "waits for itself"
                if error is None and not row["answered"]:
                    error = "no result"
                errors.append(error)
                records.append(canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}))
            kept = {n: batch.column(n) for n in (*KEY, "turn", "step")}
            yield pa.RecordBatch.from_pydict(kept | {"error": pa.array(errors, pa.string()), "record": pa.array(records, pa.string())})

    kind = {f.name: f.dataType.simpleString() for f in linked.schema}
    return linked.mapInArrow(write, f"conv_id {kind['conv_id']}, call_id {kind['call_id']}, turn {kind['turn']}, step long, error string, record string")
