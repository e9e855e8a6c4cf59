"""Chat formatting with linked tool calls.

Assistant messages hold tool calls, and tool messages hold their results, each
naming its call.  Both are joined by that identifier, arguments are checked against the tool's
schema, and everything is put in an order in which a result follows its call and
a call follows the results that it uses.  Every entry is serialised as canonical JSON.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import stored

CALLS = "array<struct<id: string, name: string, arguments: string>>"
#: Where an argument is {"$result": "<call id>"}, it stands for that call's result.
USES = r'\{\s*"\$result"\s*:\s*"([^"\\]+)"\s*\}'
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "number": (int, float), "integer": int, "null": type(None)}
_KEY = ["conv_id", "call_id"]


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks and no escapes beyond the needed ones."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is_of(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def schema_fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first departure of ``value`` from ``schema``; null if there is none.

    Knows ``type`` (one or a list of several; 1.0 is an integer), ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``, ``additionalProperties: false``
    and ``items``.  A value that stands for another call's result fits any schema.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of(value, kind) for kind in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        faults = [f"{at}.{k} is missing" for k in schema.get("required", []) if k not in value]
        faults += [f"{at}.{k} is not known" for k in sorted(value) if k not in known and schema.get("additionalProperties") is False]
        return next(iter(faults), None) or next(filter(None, (schema_fault(value[k], known[k], f"{at}.{k}") for k in sorted(value) if k in known)), None)
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (schema_fault(x, schema["items"], f"{at}[{i}]") for i, x in enumerate(value))), None)
    return None


def _call_entry(call_id: pd.Series, name: pd.Series, arguments: pd.Series, schema: pd.Series) -> pd.DataFrame:
    known = lru_cache(json.loads)
    rows = []
    for i, n, a, s in zip(call_id, name, arguments, schema, strict=True):
        call = {"role": "assistant", "tool_call": {"arguments": a, "id": i, "name": n}}
        try:
            value = json.loads(a or "{}", parse_constant=_no_number)
            entry = canonical(call | {"tool_call": {"arguments": value, "id": i, "name": n}})
            entry.encode()  # half of a surrogate pair is no text
            fault = "unknown tool" if s is None else schema_fault(value, known(s))
        except (ValueError, RecursionError) as error:
            entry, fault = canonical(call), f"arguments are {'nested too deeply' if isinstance(error, RecursionError) else 'not JSON'}"
        rows.append((entry, fault))
    return pd.DataFrame(rows, columns=["entry", "fault"])


def _text_entry(role: pd.Series, text: pd.Series, call_id: pd.Series) -> pd.Series:
    return pd.Series([canonical({"role": r, "content": t} | ({} if i is None else {"tool_call_id": i}))
                      for r, t, i in zip(role, text, call_id, strict=True)], dtype="object")


def placed_calls(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, turn, level`` of the calls (``conv_id, call_id, turn, uses``) that can be made.

    A call comes at its own turn, or later if a call whose result it uses does; ``level`` counts
    the calls before it in such a chain.  Calls that use an unknown result, or each other's, are not in the result.
    Takes as many rounds as the longest chain has calls.
    """
    needs = stored(calls.where(F.size("uses") > 0).select(*_KEY, "turn", F.size("uses").alias("n"), F.explode("uses").alias("use")), "used-results")
    newest = calls.where(F.size("uses") == 0).select(*_KEY, "turn", F.lit(0).alias("level"))
    done = newest = stored(newest, "placed-calls")
    met = None
    while not needs.isEmpty() and not newest.isEmpty():
        source = newest.select("conv_id", F.col("call_id").alias("use"), F.col("turn").alias("from"), "level")
        found = needs.join(source, ["conv_id", "use"]).select(*_KEY, "turn", "n", "from", "level")
        met = stored(found if met is None else met.union(found), "met-uses")
        whole = (met.groupBy(*_KEY).agg(F.greatest(F.max("from"), F.max("turn")).alias("turn"), (F.max("level") + 1).alias("level"),
                                        F.count("*").alias("k"), F.max("n").alias("n")).where("k = n"))
        newest = stored(whole.select(*_KEY, "turn", "level").join(done.select(*_KEY), _KEY, "left_anti"), "placed-calls")
        done = done.union(newest)
    return done


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, turn, level, part, id, entry, fault``: an entry for each message, tool call and result.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (an array of ``id, name, arguments``, the arguments as
    JSON) and ``call_id`` (of a result); ``tools`` has ``name, schema``.  Ordering by ``conv_id, turn, level, part, id`` gives
    the chat: ``part`` is 0 for messages, 1 for calls and 2 for results.  ``entry`` is canonical JSON.

    ``fault`` tells what is wrong, else it is null: ``no id``, ``repeated id`` (all but the first call or result of an
    id), ``unknown tool``, ``arguments ...``, ``can't be ordered``, ``no result``, ``no call``.  Faulty entries stay at their own turn.
    Rows without a conversation are one conversation; a null text stays null.
    """
    call_entry = F.pandas_udf(_call_entry, "entry string, fault string")
    text_entry = F.pandas_udf(_text_entry, "string")
    own = messages.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "role", "text",
                          F.coalesce(F.col("calls").cast(CALLS), F.array().cast(CALLS)).alias("calls"), "call_id")
    own = own.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    is_result = F.col("role").eqNullSafe("tool")
    plain = own.where(~is_result & (F.col("text").isNotNull() | (F.size("calls") == 0))).select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("id"),
        text_entry("role", "text", F.lit(None).cast("string")).alias("entry"), F.lit(None).cast("string").alias("fault"))

    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    calls = own.where(~is_result).select("conv_id", "turn", F.posexplode("calls").alias("at", "call")).select(
        "conv_id", "turn", "at", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"))
    calls = calls.join(schemas, "name", "left").withColumn("made", call_entry("call_id", "name", "arguments", "schema"))
    uses = F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(USES), F.lit(1)))
    row = F.monotonically_increasing_id().alias("row")  # tells repeated rows apart; written with them, so it stays
    calls = stored(calls.select(row, "conv_id", "turn", "at", "call_id", uses.alias("uses"), "made.*"), "tool-calls")
    results = stored(own.where(is_result).select(row, "conv_id", "turn", "call_id", text_entry("role", "text", "call_id").alias("entry")), "tool-results")

    first_calls = (calls.where("call_id is not null").groupBy(*_KEY)
                   .agg(F.min_by(F.struct("turn", F.col("row").alias("first_row"), "uses"), F.struct("turn", "at", "row")).alias("c")).select(*_KEY, "c.*"))
    first_results = (results.where("call_id is not null").groupBy(*_KEY).agg(F.min(F.struct("turn", "row")).alias("r"))
                     .select(*_KEY, F.col("r.turn").alias("answered"), F.col("r.row").alias("answer_row")))
    linked = stored(first_calls.join(placed_calls(first_calls).withColumnRenamed("turn", "place"), _KEY, "left")
                    .join(first_results, _KEY, "left").withColumnRenamed("turn", "first_turn").drop("uses"), "linked-calls")

    is_first = F.col("row") == F.col("first_row")
    call_fault = (F.when(F.col("call_id").isNull(), "no id").when(~is_first, "repeated id").when(F.col("fault").isNotNull(), F.col("fault"))
                  .when(F.col("place").isNull(), "can't be ordered").when(F.col("answered").isNull(), "no result"))
    moved = F.when(is_first, F.col("place"))
    call_rows = calls.join(linked, _KEY, "left").select(
        "conv_id", F.coalesce(moved, "turn").alias("turn"), F.when(moved.isNotNull(), F.col("level")).otherwise(0).alias("level"),
        F.lit(1).alias("part"), F.col("call_id").alias("id"), "entry", call_fault.alias("fault"))
    answers = F.col("row") == F.col("answer_row")
    result_fault = (F.when(F.col("call_id").isNull(), "no id").when(F.col("first_turn").isNull(), "no call").when(~answers, "repeated id"))
    result_rows = results.join(linked, _KEY, "left").select(
        "conv_id", F.coalesce(F.when(answers, F.coalesce("place", "first_turn")), "turn").alias("turn"), F.coalesce("level", F.lit(0)).alias("level"),
        F.lit(2).alias("part"), F.col("call_id").alias("id"), "entry", result_fault.alias("fault"))
    return plain.unionByName(call_rows).unionByName(result_rows)
