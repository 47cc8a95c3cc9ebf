"""Typed JSON paths over text columns.

A document is parsed once into a ``VARIANT`` (``try_parse_json``; malformed
text gives null) and values are read by dotted paths with ``[i]`` steps.
A value is returned only when the JSON type matches: an integer path does
not accept a fraction or a boolean, a string path does not accept a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SQL_TYPES = {"long": "bigint", "int": "int", "string": "string", "double": "double", "boolean": "boolean"}


def parse(text) -> Column:
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def _json_path(path: str) -> str:
    return "$" if not path else "$." + path if not path.startswith("[") else "$" + path


def typed_path(doc: Column, path: str, kind: str, digits_as_long: bool = False) -> Column:
    """The value at ``path`` when its JSON type fits ``kind``, else null.

    ``kind`` is one of ``long``, ``int``, ``string``, ``double``,
    ``boolean`` or ``raw`` (the JSON text of any value).  With
    ``digits_as_long`` a string of decimal digits is accepted as a long.
    """
    p = _json_path(path)
    sub = F.try_variant_get(doc, p, "variant")
    if kind == "raw":
        return F.to_json(sub)
    jtype = F.schema_of_variant(sub)
    value = F.try_variant_get(doc, p, _SQL_TYPES[kind])
    if kind in ("long", "int"):
        ok = jtype.isin(*_INTEGER_TYPES)
        if digits_as_long:
            ok = ok | ((jtype == "STRING") & F.try_variant_get(doc, p, "string").rlike("^[0-9]+$"))
    elif kind == "string":
        ok = jtype == "STRING"
    elif kind == "double":
        ok = jtype.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | jtype.startswith("DECIMAL")
    elif kind == "boolean":
        ok = jtype == "BOOLEAN"
    else:
        raise ValueError(kind)
    return F.when(ok, value)
