"""Training lines from conversations with tool calls.

Results are linked to the calls they answer by a join on (conversation, call id),
each message is put after what it depends on, arguments are validated against the
tool's JSON schema, and every message becomes one line of canonical JSON (sorted
keys, no spaces).

A result depends on its call alone, and all other messages on the turn before, so
sorting by (``after_turn``, ``place``) is a topological order; it needs no task to
hold a conversation.

Defined results: a result without a call keeps its own turn and is not linked; of
calls with one id in a conversation the first is answered; arguments that are null,
no JSON object, or of an unknown tool are invalid and are written as they came, as are
those with NaN or infinite numbers, which JSON lacks; half a surrogate pair is written as
an escape; of a tool listed twice the schema that sorts first holds, and a tool without a
schema takes any object; repeated rows stay repeated; a null text becomes a JSON null; an
empty table gives an empty result.
"""

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOOL_ROLE = "tool"
CALL = "struct<id: string, name: string, arguments: string>"
TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message of ``messages`` (conv_id, turn, role, text, tool_calls:
    array of id, name and arguments, tool_call_id).

    ``tools`` has a ``name`` and a JSON ``schema`` each. Returns ``conv_id``, ``turn``,
    the order ``after_turn`` and ``place``, ``linked`` (null except for results),
    ``errors`` (of the message's calls) and ``line``.
    """
    rows = messages.select(
        "conv_id", "turn", "role", "text", F.col("tool_calls").cast(f"array<{CALL}>"), "tool_call_id"
    )
    calls = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("nth", "call"))
    first = (
        calls.where("call.id is not null")
        .groupBy("conv_id", F.col("call.id").alias("tool_call_id"))
        .agg(F.min(F.struct("turn", "nth")).alias("asked"))
    )
    is_result = F.col("role") == TOOL_ROLE
    results = rows.where(is_result).join(first, ["conv_id", "tool_call_id"], "left")
    others = rows.where(~is_result | F.col("role").isNull()).withColumn("asked", F.lit(None))
    ordered = results.unionByName(others).withColumn("linked", F.when(is_result, F.col("asked").isNotNull()))
    known = tools.groupBy("name").agg(F.coalesce(F.min("schema"), F.lit("{}")).alias("schema"))
    used = calls.select(F.col("call.name").alias("name")).distinct().join(known, "name")
    schemas = calls.select("conv_id", "turn", F.col("call.name").alias("name")).distinct().join(used, "name")
    per_message = schemas.groupBy("conv_id", "turn").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "schema"))).alias("schemas")
    )
    return (
        ordered.join(per_message, ["conv_id", "turn"], "left")
        .withColumn("written", _written("role", "text", "tool_calls", "tool_call_id", "schemas"))
        .select(
            "conv_id",
            "turn",
            F.coalesce("asked.turn", "turn").alias("after_turn"),
            F.coalesce(F.col("asked.nth") + 1, F.lit(0)).alias("place"),
            "role",
            "linked",
            "written.errors",
            "written.line",
        )
    )


def canonical(value: object) -> str:
    return escaped(json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":")))


def escaped(text: str) -> str:
    """``text`` with single halves of surrogate pairs, which UTF-8 can't hold, as escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def read_json(text: str) -> object:
    """The value of a JSON text; ValueError for anything else."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON number")

    try:
        return json.loads(text, parse_constant=refuse)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def has_type(value: object, kind: str) -> bool:
    """Whether ``value`` is of a JSON schema type; a whole number is an integer, however
    it is written."""
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, TYPES.get(kind, object))


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """What of type, enum, required, properties, additionalProperties and items in a
    JSON schema ``value`` breaks."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not an allowed value")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, own in sorted(value.items()):
            if name in known:
                errors += schema_errors(own, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, own in enumerate(value) for e in schema_errors(own, schema["items"], f"{at}[{i}]")]
    return errors


def _written(*columns: str) -> Column:
    @F.pandas_udf("errors array<string>, line string")
    def write(
        role: pd.Series, text: pd.Series, calls: pd.Series, answers: pd.Series, schemas: pd.Series
    ) -> pd.DataFrame:
        rows = zip(role, text, calls, answers, schemas, strict=True)
        return pd.DataFrame([message_line(*row) for row in rows], columns=["errors", "line"])

    return write(*columns)


def message_line(role, text, calls, answers, schemas) -> tuple[list[str], str]:
    """A message's errors and its line of canonical JSON."""
    message, errors = {"role": role, "content": text}, []
    schemas = dict(schemas) if schemas is not None else {}
    if calls is not None and len(calls):
        message["tool_calls"] = []
        for call in calls:
            arguments = call["arguments"]
            try:
                arguments = read_json(arguments)
            except (TypeError, ValueError):
                errors.append(f"{call['id']}: arguments are no JSON")
            else:
                schema = schemas.get(call["name"])
                found = ["unknown tool"] if schema is None else schema_errors(
                    arguments, {"type": "object"} | json.loads(schema)
                )
                errors += [f"{call['id']}: {e}" for e in found]
            message["tool_calls"].append({"id": call["id"], "name": call["name"], "arguments": arguments})
    if answers is not None:
        message["tool_call_id"] = answers
    return [escaped(e) for e in errors], canonical(message)
