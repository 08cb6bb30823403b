"""Typed reads of parsed JSON values (Spark VARIANT).

A JSON leaf only counts when it has the expected JSON kind: a quoted number,
``true`` or an object is not a number, and a number with a fraction or an
exponent is not an integer. Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT = "map<string,variant>"
STATS = "struct<n: variant, p25: variant, p50: variant, p75: variant>"


def parse(text: Column) -> Column:
    """Parse JSON text to VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def as_object(value: Column) -> Column:
    """The members of a JSON object as a map; NULL for any other kind."""
    return F.try_variant_get(value, "$", OBJECT)


def as_struct(value: Column, schema: str) -> Column:
    """A JSON object read into the named fields; NULL for any other kind."""
    return F.try_variant_get(value, "$", schema)


def kind(value: Column) -> Column:
    """The JSON kind of a scalar as Spark names it (BIGINT, DECIMAL(p,s), DOUBLE, STRING, ...)."""
    return F.schema_of_variant(value)


def number(value: Column) -> Column:
    """A JSON number as a double; NULL for null, text, booleans and containers."""
    k = kind(value)
    is_number = k.isin("BIGINT", "DOUBLE") | k.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def integer(value: Column) -> Column:
    """A JSON integer (digits only, no fraction or exponent) as an int; NULL otherwise."""
    return F.when(kind(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def text(value: Column) -> Column:
    """A JSON string; NULL for any other kind."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_list(value: Column) -> Column:
    """A JSON array of integers as array<int>; NULL when it is not an array."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.transform(items, integer)


def member(obj: Column, name: str) -> Column:
    """Member ``name`` of an object map: SQL NULL when absent, a JSON null stays a value."""
    return F.try_element_at(obj, F.lit(name))
