"""Tool calls of conversations, linked to their results and put in order.

Calls and results are joined by identifier. A call may use results of other
calls, named in its arguments as ``{"$result": "<call id>"}``; it comes after
them. Arguments are checked against the tool's schema, and everything is
written as canonical JSON: sorted keys, no spaces, one form for each value.
"""

from __future__ import annotations

import json

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import written

_TYPES = {"string": str, "integer": (int, float), "number": (int, float), "boolean": bool, "array": list,
          "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; whole numbers have no fraction."""
    def plain(x: object) -> object:
        if isinstance(x, float) and x.is_integer() and abs(x) < 2**53:
            return int(x)
        if isinstance(x, dict):
            return {key: plain(y) for key, y in x.items()}
        return [plain(y) for y in x] if isinstance(x, list) else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where ``value`` breaks ``schema``: type, enum, required, properties, items.

    A reference to another call's result fits any type. Values that are written
    alike are equal, so 1.0 is an integer, and ``true`` is not 1.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind])
                 or isinstance(value, bool) and kind in ("integer", "number")
                 or isinstance(value, float) and kind == "integer" and not value.is_integer()):
        return [f"{path}: not {kind}"]
    allowed = "enum" not in schema or canonical(value) in map(canonical, schema["enum"])
    errors = [] if allowed else [f"{path}: not allowed"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{path}.{name}")
            elif not schema.get("additionalProperties", True):
                errors.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for at, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{at}]")
    return errors


def references(value: object) -> set[str]:
    """The calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return {str(value["$result"])}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def _read(arguments: pd.Series, tools: pd.Series, schemas: dict[str, dict]) -> pd.DataFrame:
    rows = []
    for text, tool in zip(arguments, tools, strict=True):
        try:
            value = json.loads(text or "")
            text = canonical(value)
            text.encode()  # half a surrogate pair is no text
        except (ValueError, RecursionError):
            rows.append((None, ["$: not JSON"], []))
            continue
        errors = schema_errors(value, schemas[tool]) if tool in schemas else ["$: unknown tool"]
        rows.append((text, errors, sorted(references(value))))
    return pd.DataFrame(rows, columns=["arguments", "errors", "uses"])


def topological_steps(uses: dict[str, list[str]]) -> dict[str, int]:
    """The step of each call: 0 if it uses no other, else one more than the last that it uses.

    Calls that use unknown ones, are in a circle, or use such calls, get no step.
    """
    users: dict[str, list[str]] = {}
    for call, used in uses.items():
        for other in used:
            users.setdefault(other, []).append(call)
    missing = {call: len(used) for call, used in uses.items()}
    steps = {call: 0 for call, n in missing.items() if n == 0}
    ready = list(steps)
    for call in ready:  # grows while it is read; a call follows all those it uses
        for user in users.get(call, ()):
            missing[user] -= 1
            if not missing[user]:
                steps[user] = steps[call] + 1
                ready.append(user)
    return steps


def _order_conversation(calls: pa.Table) -> pa.Table:
    """Conversations meet here one at a time, with identifiers only."""
    ids = calls["call_id"].to_pylist()
    steps = topological_steps(dict(zip(ids, calls["uses"].to_pylist(), strict=True)))
    return pa.table({"conv_id": calls["conv_id"], "call_id": calls["call_id"],
                     "step": pa.array(list(map(steps.get, ids)), pa.int32())})


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, with its result, its place and its canonical JSON.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments``, ``results`` has
    ``conv_id, call_id, content``; other columns are left out. Returns
    ``conv_id, turn, call_id, step, status, errors, message``: ordering a
    conversation by ``step, turn, call_id`` puts each call after those it uses.
    ``status`` is the first that holds of ``invalid`` arguments, ``unresolved``
    uses (of unknown calls, or in a circle), ``unanswered`` and ``linked``.

    Calls without conversation or identifier can't be linked and are left out.
    Of calls or results that repeat an identifier in a conversation, the first
    by turn, then by text, counts.
    """
    @F.pandas_udf("arguments string, errors array<string>, uses array<string>")
    def read(arguments: pd.Series, tools: pd.Series) -> pd.DataFrame:
        return _read(arguments, tools, schemas)

    key = ["conv_id", "call_id"]
    first = (calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key)
             .agg(F.min(F.struct("turn", "tool", "arguments")).alias("call"))
             .select(*key, "call.*").withColumn("read", read("arguments", "tool")))
    first = written(first.select(*key, "turn", "tool", "read.*"))
    answers = (results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key)
               .agg(F.min("content").alias("content"), F.lit(True).alias("answered")))
    made = f"conv_id {first.schema['conv_id'].dataType.simpleString()}, call_id string, step int"
    steps = first.select(*key, "uses").groupBy("conv_id").applyInArrow(_order_conversation, made)

    @F.pandas_udf("string")
    def write(ids: pd.Series, tools: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([canonical({
            "id": call_id, "name": tool, "arguments": None if text is None else json.loads(text),
            "result": content}) for call_id, tool, text, content in
            zip(ids, tools, arguments, contents, strict=True)], dtype=object)

    status = (F.when(F.size("errors") > 0, "invalid").when(F.col("step").isNull(), "unresolved")
              .when(F.col("answered").isNull(), "unanswered").otherwise("linked"))
    return (first.join(answers, key, "left").join(steps, key, "left")
            .select("conv_id", "turn", "call_id", "step", status.alias("status"), "errors",
                    write("call_id", "tool", "arguments", "content").alias("message")))
