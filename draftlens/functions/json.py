"""Checks on JSON text that stay inside the JVM.

Typed fields are read with ``from_json`` and an explicit schema. These helpers
answer the questions a schema cannot: is the text JSON at all, is it an object
or an array, is a value an integer or a string. They use the ``VARIANT`` parser
(``try_parse_json``), which returns NULL for text that is not JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only string (Unicode white space)."""
    return text.rlike(r"(?U)^\s*$")


_EDGE_SPACE = " \t\r\n\f\u000b\u00a0"


def looks_like_object(text: Column) -> Column:
    """True when the text starts with ``{`` and ends with ``}``, surrounding white space aside.

    Spark's JSON reader accepts an object followed by junk and may unwrap a
    top-level array; this check rejects both. Only a text with something else at
    an edge is trimmed, which copies it.
    """
    core = F.btrim(text, F.lit(_EDGE_SPACE))
    return F.when(text.startswith("{") & text.endswith("}"), F.lit(True)).otherwise(core.startswith("{") & core.endswith("}"))


def json_kind(value: Column) -> Column:
    """Type name of a scalar VARIANT value: STRING, BIGINT, DECIMAL, BOOLEAN, VOID ... or NULL.

    It describes the whole value, so use :func:`is_object` and :func:`is_array`
    for objects and arrays rather than describing a large document.
    """
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z_]+)", 1)


def is_object(value: Column, path: str = "$") -> Column:
    """True when the VARIANT value at ``path`` is a JSON object (checked without reading its fields)."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def is_array(value: Column, path: str = "$") -> Column:
    """True when the VARIANT value at ``path`` is a JSON array."""
    return F.try_variant_get(value, path, "array<variant>").isNotNull()


def enclosed(text: Column) -> Column:
    """The text as the only element of a list, with a mark after it.

    JSON readers stop after the first complete value. Here that value is the
    outer object, so anything after the text's own value makes the list longer,
    breaks it, or hides the mark.
    """
    return F.concat(F.lit('{"value":['), text, F.lit('],"closed":true}'))


def enclosed_schema(schema: T.StructType) -> T.StructType:
    """The schema of :func:`enclosed` text whose own value has ``schema``."""
    return T.StructType([T.StructField("value", T.ArrayType(schema)), T.StructField("closed", T.BooleanType())])


def parse_json_text(text: Column) -> Column:
    """VARIANT of the text, or NULL when the text is not exactly one JSON value."""
    return _only_value(F.try_parse_json(enclosed(text)))


def _only_value(whole: Column) -> Column:
    """The value of parsed :func:`enclosed` text, NULL when anything stands beside it."""
    alone = F.try_variant_get(whole, "$.closed", "boolean") & F.try_variant_get(whole, "$.value[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(whole, "$.value[0]", "variant"))


def with_parsed_json(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the VARIANT ``v`` of column ``text`` (see :func:`parse_json_text`), parsed once a row.

    The value comes out of one-row generators. Spark would copy a plain column's
    expression, the parse included, into every filter and column that uses it.
    """
    def once(df: DataFrame, value: Column, name: str) -> DataFrame:
        return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))

    whole = once(rows, F.try_parse_json(enclosed(F.col(text))), "_whole")
    return once(whole, _only_value(F.col("_whole")), "v").drop("_whole")


def is_json(text: Column) -> Column:
    """True when the text parses as one JSON value."""
    return parse_json_text(text).isNotNull()


def json_int(value: Column, path: str, cast: str = "bigint") -> Column:
    """The integer at ``path`` of a VARIANT value; NULL when absent or not an integer."""
    v = F.try_variant_get(value, path, "variant")
    return F.when(json_kind(v) == "BIGINT", F.try_variant_get(value, path, cast))


def json_string(value: Column, path: str) -> Column:
    """The string at ``path`` of a VARIANT value; NULL when absent or not a string."""
    v = F.try_variant_get(value, path, "variant")
    return F.when(json_kind(v) == "STRING", F.try_variant_get(value, path, "string"))


def has_top_level(value: Column, key: str) -> Column:
    """True when a VARIANT object holds ``key`` at top level, even with a JSON null."""
    return F.coalesce(F.try_variant_get(value, f"$.{key}", "variant").isNotNull(), F.lit(False))
