"""Link tool calls with their results and write them as canonical JSON for chat training data.

Calls and results are hash-joined by conversation and call id.  Calls may build on other
calls of their conversation; a level orders them so that a call comes after all it needs.
Arguments are checked against the tool's JSON schema.  No step gathers a conversation in one
task: the output has a row per call, and (level, turn, call_id) sorts a conversation.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import map_batches, saved

MOST_TOOLS = 10_000
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_error(value: Any, schema: dict, at: str = "$") -> str | None:
    """The first place where ``value`` breaks ``schema``, or None.

    Understands type, enum, minimum, maximum, required, properties, additionalProperties
    (true or false) and items.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds)
    if kinds and not fits:
        return f"{at}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not in enum"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if name in known and (error := schema_error(value[name], known[name], f"{at}.{name}")):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def canonical(value: Any) -> str:
    """JSON with sorted keys, no blanks and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level of every call that needs others: 1 + the highest level it needs.

    ``calls`` has conv_id, call_id and needs, an array of call ids.  Ids that aren't calls of
    the conversation are ignored.  Calls in or behind a circle get level -1.  There is one
    round per level, and each looks only at the calls still waiting.
    """
    edges = calls.select("conv_id", "call_id", F.explode(F.array_distinct("needs")).alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    waiting = edges.join(known, ["conv_id", "need"], "left_semi").transform(saved)
    left = waiting.count()
    found = [calls.select("conv_id", "call_id", F.lit(0).alias("level")).limit(0)]
    while left:
        blocked = waiting.select("conv_id", F.col("call_id").alias("need")).distinct()
        still = waiting.join(blocked, ["conv_id", "need"], "left_semi").transform(saved)
        after = still.count()
        if after == left:
            found.append(waiting.select("conv_id", "call_id", F.lit(-1).alias("level")).distinct())
            break
        ready = waiting.select("conv_id", "call_id").distinct().join(still, ["conv_id", "call_id"], "left_anti")
        found.append(ready.withColumn("level", F.lit(len(found))))
        waiting, left = still, after
    return reduce(DataFrame.union, found)


def link(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, or per result without a call: conv_id, level, turn, call_id, status, error, message.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), needs (array of call ids).
    ``results``: conv_id, call_id, turn, content.  ``tools``: tool, schema (JSON text).
    ``status`` is ok, no_result, no_call, unknown_tool, bad_json, bad_arguments or circular;
    ``message`` is the canonical JSON of every row, with arguments as text if they don't parse.
    Of calls that share an id the first by turn, then arguments, counts, and so with results.
    Rows whose conv_id or call_id is null are left out.  A null schema takes any arguments.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = calls.filter(named).groupBy("conv_id", "call_id").agg(F.min(F.struct(
        F.col("turn").cast("long").alias("turn"), "arguments", "tool", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))).alias("call"))
    first = first.select("conv_id", "call_id", "call.*").transform(saved)
    answers = results.filter(named).groupBy("conv_id", "call_id").agg(
        F.min(F.struct(F.col("turn").cast("long").alias("result_turn"), "content")).alias("result"))
    joined = (first.join(levels(first), ["conv_id", "call_id"], "left").withColumn("called", F.lit(True))
              .join(answers, ["conv_id", "call_id"], "full")
              .select("conv_id", F.coalesce("level", F.lit(0)).alias("level"), F.coalesce("turn", "result.result_turn").alias("turn"), "call_id",
                      F.coalesce("called", F.lit(False)).alias("called"), "tool", "arguments", F.col("result").isNotNull().alias("answered"), F.col("result.content").alias("content")))
    rows = tools.select("tool", "schema").limit(MOST_TOOLS + 1).collect()
    if len(rows) > MOST_TOOLS:
        raise ValueError(f"more than {MOST_TOOLS} tools")
    schemas = {r.tool: json.loads(r.schema or "{}") for r in rows}

    def state(row: dict) -> tuple[str, str | None, Any]:
        if not row["called"]:
            return "no_call", None, None
        try:
            arguments = json.loads(row["arguments"] or "", parse_constant=_no_constant)
            canonical(arguments).encode()  # numbers beyond a double and half characters parse, but have no text
        except (ValueError, RecursionError) as problem:
            return "bad_json", str(problem), row["arguments"]
        if row["tool"] not in schemas:
            return "unknown_tool", None, arguments
        if error := schema_error(arguments, schemas[row["tool"]]):
            return "bad_arguments", error, arguments
        return "circular" if row["level"] < 0 else "ok" if row["answered"] else "no_result", None, arguments

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                status, error, arguments = state(row)
                done.append((status, error, canonical({"arguments": arguments, "id": row["call_id"], "result": row["content"], "tool": row["tool"]})))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(4)] + [pa.array([d[i] for d in done], pa.string()) for i in range(3)],
                ["conv_id", "level", "turn", "call_id", "status", "error", "message"])

    kind = dict(joined.dtypes)["conv_id"]
    return map_batches(joined, write, f"conv_id {kind}, level int, turn long, call_id string, status string, error string, message string")
