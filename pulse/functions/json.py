"""JSON expressions for message payloads: parsing with a declared schema, validity and key
tests, and compact message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space between JSON tokens.
JSON_SPACE = " \t\n\r"

# Declared schema of one federated post as published on the post topic.
TOOT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("replies_count", T.LongType()),
    T.StructField("sensitive", T.BooleanType()),
    T.StructField("account", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("acct", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("url", T.StringType()),
    ])),
    # As JSON text: any value other than null marks a repost, whatever its type.
    T.StructField("reblog", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
])


def narrow_schema(schema: T.StructType, fields: list[str]) -> T.StructType:
    """The part of ``schema`` holding only the given dotted field paths (a struct path keeps
    all of its fields). Parsing with a narrow schema skips building unused values."""
    out = []
    for field in schema.fields:
        wanted = [f for f in fields if f == field.name or f.startswith(field.name + ".")]
        if not wanted:
            continue
        inner = [f[len(field.name) + 1:] for f in wanted if f != field.name]
        dtype = field.dataType
        if inner and len(inner) == len(wanted):
            if isinstance(dtype, T.StructType):
                dtype = narrow_schema(dtype, inner)
            elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
                dtype = T.ArrayType(narrow_schema(dtype.elementType, inner), dtype.containsNull)
        out.append(T.StructField(field.name, dtype, field.nullable))
    return T.StructType(out)


def utf8(c: Column | str) -> Column:
    """Message bytes as text; invalid sequences become replacement characters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def valid_utf8(c: Column | str) -> Column:
    """Message bytes as text; null where they aren't valid UTF-8, and so can't be JSON."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_validate_utf8(c.cast("string"))


def parse_json(c: Column | str, schema: T.StructType = TOOT_SCHEMA) -> Column:
    """Parse JSON text into a struct of ``schema``. Malformed text gives a struct of nulls,
    so test the text with :func:`is_object` first; pass a schema narrowed to the fields
    the caller reads (:func:`narrow_schema`) to skip building the others."""
    c = F.col(c) if isinstance(c, str) else c
    return F.from_json(c, schema)


def _is_one_value(c: Column) -> Column:
    # A scan of a JSON text stops where its value ends. As an element of an array of two, a text with
    # anything after its value gives another length or no array at all. It must do so as the first
    # and as the last element, since a text may close the array itself.
    return ((F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2)
            & (F.json_array_length(F.concat(F.lit("[0,"), c, F.lit("]"))) == 2))


def is_object(c: Column | str) -> Column:
    """True when the text is a well-formed JSON object (not an array, scalar, empty or
    truncated text); a cheap scan that skips over nested values without building them."""
    c = F.col(c) if isinstance(c, str) else c
    # One well-formed value that starts with a brace is an object; its keys needn't be listed.
    braced = F.ltrim(c, F.lit(JSON_SPACE)).startswith("{")
    return F.coalesce(braced & _is_one_value(c), F.lit(False))


def object_keys(c: Column | str) -> Column:
    """Top-level keys of a JSON object text; null for anything that is not an object."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(_is_one_value(c), F.json_object_keys(c))


def has_key(c: Column | str, key: str) -> Column:
    """True when the object has ``key``, even with a null value; null if not an object."""
    return F.array_contains(object_keys(c), F.lit(key))


def json_payload(**fields: Column) -> Column:
    """Compact JSON text of the given fields in sorted key order, nulls written as null."""
    ordered = [fields[k].alias(k) for k in sorted(fields)]
    return F.to_json(F.struct(*ordered), {"ignoreNullFields": "false"})
