"""Packing attributes into JSON text and reading typed fields back out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def object_construct(**fields: Column) -> Column:
    """JSON object text of the named fields; NULL fields are left out."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; invalid JSON gives NULL."""
    return F.try_parse_json(text)


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def typed_field(variant: Column, key: str, kind: str) -> Column:
    """Top-level field ``key`` of a parsed object as ``kind``, strictly typed.

    ``kind`` is 'string', 'int', 'bigint' or 'double'.  A missing key, a JSON
    null or a value of another JSON type gives NULL: the text "12" is not an
    integer, and 1.5 is not an integer either.
    """
    return path_field(variant, _path(key), kind)


def path_field(variant: Column, path: str, kind: str) -> Column:
    """Field at a JSON path (for example ``$.data[0].x``), strictly typed as in ``typed_field``."""
    value = F.try_variant_get(variant, path, "variant")
    vtype = F.schema_of_variant(value)
    if kind == "string":
        ok = vtype == F.lit("STRING")
    elif kind in ("int", "bigint"):
        ok = vtype.isin(*_INTEGRAL)
    elif kind == "double":
        ok = vtype.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | vtype.startswith("DECIMAL")
    else:
        raise ValueError(f"unsupported kind {kind!r}")
    return F.when(ok, F.try_variant_get(value, "$", kind))
