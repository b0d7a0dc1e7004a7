"""Typed access to parsed JSON (VARIANT) values.

``try_variant_get(v, path, 'string')`` would also turn numbers and booleans
into text, so every string field is read behind an explicit type test.  A
field of the wrong type reads as null, which is how the extraction rules treat
it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at(v: Column, path: str) -> Column:
    """The value at a JSON path, still a VARIANT (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def is_string(v: Column) -> Column:
    """True when the VARIANT holds a JSON string."""
    return F.schema_of_variant(v) == F.lit("STRING")


def string_at(v: Column, path: str = "$") -> Column:
    """The JSON string at ``path``, or null when absent or not a string."""
    field = at(v, path) if path != "$" else v
    return F.when(is_string(field), F.try_variant_get(field, "$", "string"))


def array_at(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ARRAY<VARIANT>, or null when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def parse_whole(text: Column) -> Column:
    """``text`` parsed as JSON (VARIANT) if it is one JSON value and nothing else.

    The JSON reader alone stops after the first value; as the only element of a
    list, a value can have nothing after it.
    """
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.get(F.get(F.filter(F.array(elements), lambda e: F.size(e) == 1), 0), 0)
