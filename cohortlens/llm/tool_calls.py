"""Tool calls of conversations, linked to their results and ready for chat training.

Calls and results are joined by their identifier, ordered so that each call
comes after those whose results it uses, checked against the tool's JSON
schema, and written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays

#: An argument ``{"$result": "<call id>"}`` stands for the result of another call.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "integer": int,
    "number": (int, float),
    "null": type(None),
}


#: Schema keywords that calls are checked against, and those that demand nothing of a call.
_CHECKED = frozenset("type enum required properties additionalProperties items minimum maximum".split())
_REMARKS = frozenset("title description default examples deprecated readOnly writeOnly format definitions $defs $schema $id $comment".split())


#: What the value of a checked keyword must be; a schema that breaks this can't be checked.
_SHAPES = {"enum": list, "required": list, "properties": dict, "items": dict, "minimum": (int, float), "maximum": (int, float)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spare white space and text as it is, but for halves of characters."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    try:
        text.encode()
    except UnicodeEncodeError:
        return json.dumps(value, sort_keys=True, separators=(",", ":"))
    return text


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parsed(text: str | None) -> object:
    """The value of a JSON text; ``NaN`` and ``Infinity`` are errors like any other bad text."""
    return json.loads(text or "", parse_constant=_no_constant)


def _same(one: object, other: object) -> bool:
    """Equal as JSON: 1 and 1.0 are, true and 1 aren't."""
    if isinstance(one, bool) or isinstance(other, bool):
        return one is other
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_same, one, other))
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(_same(v, other[k]) for k, v in one.items())
    return one == other


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def unchecked_keyword(schema: object) -> str | None:
    """The first part of a JSON schema that ``schema_error`` can't check, or None."""
    if not isinstance(schema, dict):
        return json.dumps(schema)
    if unknown := sorted(set(schema) - _CHECKED - _REMARKS):
        return unknown[0]
    if not isinstance(schema.get("additionalProperties", True), bool):
        return "additionalProperties"
    if wrong := [word for word, shape in _SHAPES.items() if word in schema and (not isinstance(schema[word], shape) or isinstance(schema[word], bool))]:
        return wrong[0]
    kinds = schema.get("type", [])
    if unknown := [k for k in (kinds if isinstance(kinds, list) else [kinds]) if not isinstance(k, str) or k not in _TYPES]:
        return f"type {unknown[0]}"
    inner = [*schema.get("properties", {}).values(), *([schema["items"]] if "items" in schema else [])]
    return next((found for part in inner if (found := unchecked_keyword(part))), None)


def schema_error(value: object, schema: dict, place: str = "arguments") -> str | None:
    """The first departure from a JSON schema, or None.

    Knows ``type``, ``enum``, ``required``, ``properties``,
    ``additionalProperties: false``, ``items``, ``minimum`` and ``maximum``.
    A reference to another call's result fits everywhere.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", list(_TYPES))
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if not any(_is(value, kind) for kind in kinds):
        return f"{place} is not {' or '.join(kinds)}"
    if "enum" in schema and not any(_same(value, permitted) for permitted in schema["enum"]):
        return f"{place} is not one of the permitted values"
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{place} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{place}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if error := schema_error(value[name], known[name], f"{place}.{name}"):
                    return error
            elif schema.get("additionalProperties") is False:
                return f"{place}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((e for i, v in enumerate(value) if (e := schema_error(v, schema["items"], f"{place}[{i}]"))), None)
    return None


def _argument_problem(arguments: object, parameters: str | None) -> str | None:
    """What is wrong with parsed arguments by the JSON text of their schema, or None."""
    if parameters is None:
        return "unknown tool"
    try:
        schema = parsed(parameters)
    except (ValueError, RecursionError):
        return "schema is not JSON"
    unchecked = unchecked_keyword(schema)
    return f"schema has {unchecked}, which is not checked" if unchecked else schema_error(arguments, schema)


def _serialised(row: dict) -> tuple[str | None, str]:
    """What is wrong with a call, and its canonical JSON."""
    arguments = row["arguments"]
    try:
        arguments = parsed(arguments)
        problem = _argument_problem(arguments, row["parameters"])
        canonical(arguments)
    except ValueError:
        problem = "arguments are not JSON"
    except RecursionError:
        arguments, problem = row["arguments"], "arguments are nested too deeply"
    if row["level"] is None:
        problem = problem or "calls wait for each other"
    if row["n_results"] != 1:
        problem = problem or ("no result" if not row["n_results"] else "several results")
    call = {"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["result"]}
    return problem, canonical(call)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_serialised(row) for row in batch.to_pylist()]
        columns = {name: batch.column(name) for name in ("conv_id", "turn", "call_id", "level")}
        columns["problem"] = pa.array([problem for problem, _ in found], pa.string())
        columns["json"] = pa.array([text for _, text in found], pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def levels(n: int, used: np.ndarray, user: np.ndarray) -> np.ndarray:
    """Level of each of ``n`` calls where ``user[i]`` uses ``used[i]``: one above the highest call used, -1 in or behind a cycle."""
    order = np.argsort(used, kind="stable")
    first = np.searchsorted(used[order], np.arange(n + 1)).tolist()
    users, waits = user[order].tolist(), np.bincount(user, minlength=n).tolist()
    level = [0 if not w else -1 for w in waits]
    ready = [call for call in range(n) if not waits[call]]
    highest = [0] * n
    for call in ready:
        for above in users[first[call] : first[call + 1]]:
            highest[above] = max(highest[above], level[call] + 1)
            waits[above] -= 1
            if not waits[above]:
                level[above] = highest[above]
                ready.append(above)
    return np.array(level, np.int32)


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of all calls of whole conversations; ``key`` and ``uses`` hold hashes of identifiers."""
    for table in arrays.whole_keys(batches, "conv_id"):
        table = table.combine_chunks()
        keys, first, call = np.unique(table.column("key").to_numpy(), return_index=True, return_inverse=True)
        uses = table.column("uses").combine_chunks()
        used = uses.flatten().to_numpy()
        user = np.repeat(call, np.diff(uses.offsets.to_numpy()))
        at = np.minimum(np.searchsorted(keys, used), len(keys) - 1)
        known = keys[at] == used
        level = levels(len(keys), at[known], user[known])
        settled = level >= 0
        rows = table.select(["conv_id", "call_id"]).take(pa.array(first[settled])).append_column("level", pa.array(level[settled]))
        yield from rows.to_batches()


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)``: 0 for calls that use no other call's result, else one above those used.

    Calls that wait for each other, and those behind them, get no row. A
    conversation is ordered by one task, which holds its identifiers and hashes
    but none of its texts: about 100 bytes a call, however long the texts or the
    chains are.
    """
    uses = F.expr(f"regexp_extract_all(coalesce(arguments, ''), r'{REFERENCE}', 1)")
    return (
        calls.where("conv_id is not null and call_id is not null")
        .select(
            "conv_id", "call_id", F.xxhash64("conv_id", "call_id").alias("key"),
            F.transform(uses, lambda used: F.xxhash64("conv_id", used)).alias("uses"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id")
        .mapInArrow(_ordered, "conv_id long, call_id string, level int")
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Join calls with results and give each its order, problem and canonical JSON.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text);
    ``results``: ``conv_id, turn, call_id, content``; ``tools``: ``name,
    parameters`` (JSON schema). Returns ``conv_id, turn, call_id, level,
    problem, json`` for every call; by ``level`` and ``turn`` a call comes after
    all it uses. The result of the earliest turn counts. ``problem`` is null for
    a sound call, and names bad or unknown arguments, an unknown tool, a schema
    that isn't JSON or can't be checked in full, calls that wait for each other,
    and missing or several results. A call without an identifier has neither
    result nor level; calls that share one share both. Texts of any length are
    kept whole, one row at a time.
    """
    keys = ["conv_id", "call_id"]
    answered = results.groupBy(keys).agg(
        F.min(F.struct("turn", "content"))["content"].alias("result"), F.count("*").alias("n_results")
    )
    schemas = tools.where("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    return (
        calls.select("conv_id", "turn", "call_id", "name", "arguments")
        .join(answered, keys, "left")
        .join(call_levels(calls), keys, "left")
        .join(schemas, "name", "left")
        .select("conv_id", "turn", "call_id", "level", "name", "arguments", "parameters", "result", F.coalesce("n_results", F.lit(0)).alias("n_results"))
        .mapInArrow(_checked, "conv_id long, turn long, call_id string, level int, problem string, json string")
    )
