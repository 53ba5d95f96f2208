"""JSON payload helpers built on Spark's VARIANT type.

Replies are parsed with ``from_json`` into maps or arrays of VARIANT values,
so a malformed or truncated body becomes null instead of failing the job, and
each value keeps its JSON type (number, string, boolean, null, object).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import finite, parse_number

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"


def parse_object(body: str | Column) -> Column:
    """A JSON object body as map<string,variant>; null when it is not an object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, OBJECT)


def parse_array(body: str | Column) -> Column:
    """A JSON array body as array<variant>; null when it is not an array."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, ARRAY)


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = vtype(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith(
        "DECIMAL")


def is_string(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def as_text(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_number(v: Column) -> Column:
    """A finite JSON number, or a string holding only a decimal number, as a double."""
    return F.when(is_number(v), finite(F.try_variant_get(v, "$", "double"))).when(
        is_string(v), parse_number(F.try_variant_get(v, "$", "string")))
