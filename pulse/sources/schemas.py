"""Schema inference for JSON messages: infer once from a bounded read, then freeze the
schema so streaming jobs parse with a declared schema instead of inferring per batch."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.functions.json import is_object


# A name in quotes or a type, as they stand in a merged schema. Bare names come before a colon.
_SCHEMA_PART = re.compile(r"`(?:[^`]|``)*`|OBJECT<>?|(?:VOID|VARIANT|DECIMAL\(\d+,\s*[1-9]\d*\))(?=[,>]|$)")


def _declared(part: re.Match) -> str:
    found = part[0]
    if found.startswith("`"):
        return found
    if found == "OBJECT<":
        return "STRUCT<"
    # What is never set, has no fields or has several types is kept as text; fractions are doubles.
    return "DOUBLE" if found.startswith("DECIMAL") else "STRING"


def infer_json_schema(texts: DataFrame, column: str = "value") -> T.StructType:
    """One merged schema over the JSON objects in ``texts[column]``, found in one aggregation that
    merges the fields of each part of the data before anything is shuffled. Texts that are not JSON
    objects are left out. Bound ``texts`` (an offset range) on large topics."""
    objects = texts.where(is_object(column)).select(F.try_parse_json(column).alias("v"))
    merged = objects.agg(F.schema_of_variant_agg("v")).first()[0]
    if merged in (None, "VOID", "OBJECT<>"):
        return T.StructType([])
    return T.StructType.fromDDL(f"merged {_SCHEMA_PART.sub(_declared, merged)}")["merged"].dataType


def freeze_schema(schema: T.StructType, path: str) -> None:
    """Save a schema as JSON where the streaming jobs can load it."""
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1) \
        .write.mode("overwrite").text(path)


def load_frozen_schema(spark: SparkSession, path: str) -> T.StructType:
    """A schema saved by :func:`freeze_schema`."""
    return T.StructType.fromJson(json.loads(spark.read.text(path).first()[0]))


def schema_fields(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Every field of a schema as (path, data_type); nested fields use dotted paths and
    array elements the suffix '[]'."""
    rows = []

    def walk(dtype, prefix):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                path = f"{prefix}.{f.name}" if prefix else f.name
                rows.append((path, f.dataType.simpleString()))
                walk(f.dataType, path)
        elif isinstance(dtype, T.ArrayType):
            walk(dtype.elementType, f"{prefix}[]")

    walk(schema, "")
    return spark.createDataFrame(rows, "path string, data_type string")
