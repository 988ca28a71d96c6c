"""Checks on JSON text that ``from_json`` alone cannot make.

``from_json`` is permissive: truncated text, arrays and scalars all decode to a
struct of NULLs, and text after the first object is ignored. Quarantine and
line classification need to know whether text holds exactly one complete JSON
object. The text is therefore parsed once, strictly, as the first element of an
array that ends in a mark: with a second value, or brackets that close too
early, the mark is not the second element.

Nor does ``from_json`` mind a number or an object where text is expected: it
gives their JSON text. Schemas with text fields are therefore read with
``loose`` types first, which remember what each value was, and then ``typed``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_SPACE = "[ \\t\\n\\r]"

_MARK = "end of the one value 6d1f0a"

# Spark reads some text as JSON that is none.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: Column | str) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_col(text), "^\\uFEFF", "")


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object, white space around it allowed.

    Keys may repeat. NULL text gives NULL; callers treat that as not an object.
    """
    t = _col(text)
    starts_with_brace = t.rlike(f"^{_JSON_SPACE}*\\{{")
    marked = F.from_json(F.concat(F.lit("["), t, F.lit(f',"{_MARK}"]')), "array<string>", _STRICT)
    return starts_with_brace & F.coalesce(F.get(marked, F.lit(1)) == _MARK, F.lit(False))


def loose(schema: T.DataType) -> T.DataType:
    """``schema`` with any value allowed in its text fields."""
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, loose(f.dataType)) for f in schema.fields])
    return T.VariantType() if isinstance(schema, T.StringType) else schema


def typed(value: Column, schema: T.DataType) -> Column:
    """A value read with ``loose`` types in its real ones; a text field that held no text is NULL."""
    if isinstance(schema, T.StructType):
        fields = [typed(value.getField(f.name), f.dataType).alias(f.name) for f in schema.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value
