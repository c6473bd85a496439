"""Strict JSON documents as Spark VARIANT values, and checks of their JSON kinds.

Records are parsed once into a VARIANT with Spark's strict parser (RFC 8259: no
single quotes, comments, NaN, leading zeros, trailing commas or raw control
characters in strings).  That parser stops at the end of the first value and ignores
whatever follows, so a record is a single JSON object only when both

  * '[' + text + ']'   parses to an array of exactly one element, and
  * '[' + text + ',1]' counts exactly two elements,

which together rule out any trailing content.  All work stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfold import specs as S

_INTEGER = "BIGINT"
_NUMBER_RE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def wrap_array(text: Column) -> Column:
    """Strict parse of '[' + text + ']' (NULL when that is not valid JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def single_object(text: Column, wrapped: Column) -> Column:
    """struct(doc VARIANT, ok BOOLEAN) from a text and its `wrap_array` parse.

    ok is true when the text is exactly one JSON object; doc is that object.
    """
    first = F.variant_get(wrapped, "$[0]", "variant")
    only_one = F.variant_get(wrapped, "$[1]", "variant").isNull()
    nothing_after = F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]"))) == 2
    ok = (
        text.startswith("{")
        & wrapped.isNotNull()
        & only_one
        & F.coalesce(nothing_after, F.lit(False))
    )
    return F.struct(F.when(ok, first).alias("doc"), F.coalesce(ok, F.lit(False)).alias("ok"))


def json_path(name: str) -> str:
    """JSONPath of a top-level key, quoted so that any key text is safe."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def member(doc: Column, name: str) -> Column:
    """The VARIANT value of a top-level key; SQL NULL when the key is absent."""
    return F.variant_get(doc, json_path(name), "variant")


def present(v: Column) -> Column:
    """True when a value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def as_map(v: Column) -> Column:
    """An object as MAP<STRING, VARIANT>; NULL for anything else (or JSON null)."""
    return v.try_cast("map<string,variant>")


def kind_ok(v: Column, kind: str) -> Column:
    """Whether a present, non-null value has the declared JSON kind.

    BIGINT needs an integer literal within signed 64 bits (no fraction or exponent);
    DOUBLE any number; arrays need elements of their kind or null; the check-in map
    needs objects of integer counts (inner objects and counts may be null).
    """
    schema = F.schema_of_variant(v)
    if kind == S.STRING:
        return schema == "STRING"
    if kind == S.BOOLEAN:
        return schema == "BOOLEAN"
    if kind == S.BIGINT:
        return schema == _INTEGER
    if kind == S.DOUBLE:
        return schema.rlike(_NUMBER_RE)
    if kind == S.STRING_ARRAY:
        return schema.isin("ARRAY<STRING>", "ARRAY<VOID>")
    if kind == S.BIGINT_ARRAY:
        return schema.isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    if kind == S.OBJECT:
        return as_map(v).isNotNull()
    if kind == S.NESTED_COUNTS:
        days = as_map(v)
        return days.isNotNull() & F.forall(
            F.map_values(days),
            lambda d: F.is_variant_null(d)
            | (
                as_map(d).isNotNull()
                & F.forall(
                    F.map_values(as_map(d)),
                    lambda n: F.is_variant_null(n) | (F.schema_of_variant(n) == _INTEGER),
                )
            ),
        )
    raise ValueError(f"unknown kind {kind}")


#: A string or a number of a JSON text.
_TOKEN = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'''
#: No valid JSON text holds this control character as it is.
_MARK = "\x01"
#: Begins a string that stands for a number; made of characters that texts don't use.
_NUMBER = "\uffff#"


def parse_with_number_text(text: Column) -> Column:
    """A valid JSON text as VARIANT whose numbers are strings that keep how they were written,
    for `to_json_text` to write them again."""
    marked = F.replace(F.regexp_replace(text, _TOKEN, f"$1{_MARK}$2{_MARK}"), F.lit(_MARK * 2), F.lit(""))
    return F.try_parse_json(
        F.regexp_replace(marked, f"{_MARK}([^{_MARK}]++){_MARK}", f'"{_NUMBER}$1"'))


def to_json_text(v: Column) -> Column:
    """Compact JSON text of a VARIANT value ('null' for JSON null)."""
    return F.regexp_replace(F.to_json(v), f'"{_NUMBER}([^"]*+)"', "$1")


def top_level_keys(doc: Column) -> Column:
    """Keys of a JSON object, in document order."""
    return F.map_keys(as_map(doc))
