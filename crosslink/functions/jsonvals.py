"""Reading loosely typed JSON values held as VARIANT (from ``try_parse_json``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(v: Column, name: str) -> Column:
    """The raw VARIANT at key ``name``; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null (SQL null if absent)."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def as_text(v: Column) -> Column:
    """A JSON string as text, byte for byte; other kinds and nulls give null."""
    return F.when(kind(v) == "string", F.variant_get(v, "$", "string"))


def as_bool(v: Column) -> Column:
    return F.when(kind(v) == "boolean", F.variant_get(v, "$", "boolean"))


def text_number(text: Column) -> Column:
    """Text that is a decimal number as double; other text, ``NaN`` and ``1d`` included, gives null."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"), text.try_cast("double"))


def as_double(v: Column) -> Column:
    """A JSON number, or a string holding a number, as double; anything else null."""
    k = kind(v)
    return (
        F.when(k == "number", F.try_variant_get(v, "$", "double"))
        .when(k == "string", text_number(F.variant_get(v, "$", "string")))
    )


def as_bigint(v: Column) -> Column:
    """A JSON number without its fraction, or a string holding an integer, as bigint; anything else null."""
    k = kind(v)
    text = F.variant_get(v, "$", "string")
    return (
        F.when(k == "number", F.coalesce(F.try_variant_get(v, "$", "bigint"), F.try_variant_get(v, "$", "double").try_cast("bigint")))
        .when(k == "string", text.try_cast("bigint"))
    )


def array_items(v: Column) -> Column:
    """The elements of a JSON array as array<variant>; null when not an array."""
    return F.when(kind(v) == "array", F.variant_get(v, "$", "array<variant>"))


def as_scalar_text(v: Column) -> Column:
    """A JSON string as its text, or a JSON number as its literal; other kinds give null."""
    k = kind(v)
    return F.when(k == "string", F.variant_get(v, "$", "string")).when(k == "number", F.to_json(v))
