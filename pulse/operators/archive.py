"""The post archive: every post of a topic as one typed row, parsed with an inferred schema.

An inferred schema holds only the fields that the posts had when it was inferred. A field it
lacks reads as null, and one it holds as text is looked up inside that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.functions.json import is_object, narrow_schema, parse_json, valid_utf8
from pulse.functions.time import local_date, parse_iso_utc

# Archive column: path in the post and type.
FIELDS = {
    "language": ("language", "string"), "content": ("content", "string"), "url": ("url", "string"),
    "replies_count": ("replies_count", "bigint"), "sensitive": ("sensitive", "boolean"),
    "acct": ("account.acct", "string"), "username": ("account.username", "string"),
    "followers_count": ("account.followers_count", "bigint"), "reblog_id": ("reblog.id", "string"),
    "reblog_acct": ("reblog.account.acct", "string"),
}
READ = ["id", "created_at", "tags", *[path for path, _ in FIELDS.values()]]
# What decides which record of a post arrived first.
ARRIVED = ["timestamp", "partition", "offset"]


def is_post(value: str = "value") -> Column:
    """Whether message bytes hold one JSON object with an id."""
    text = valid_utf8(value)
    return F.coalesce(is_object(text) & F.get_json_object(text, "$.id").isNotNull(), F.lit(False))


def inferred_field(post: Column, schema: T.StructType, path: str) -> Column:
    """The field at a dotted ``path`` of a post parsed with ``schema``; null if it has none."""
    kind, names = schema, path.split(".")
    for i, name in enumerate(names):
        if isinstance(kind, T.StructType) and name in kind.names:
            post, kind = post.getField(name), kind[name].dataType
        elif isinstance(kind, T.StringType):
            return F.get_json_object(post, ".".join(["$", *names[i:]]))
        else:
            return F.lit(None).cast("string")
    return post


def _tag_names(post: Column, schema: T.StructType) -> Column:
    tags = inferred_field(post, schema, "tags")
    kind = schema["tags"].dataType if "tags" in schema.names else None
    if isinstance(kind, T.ArrayType):
        return F.transform(tags, lambda tag: inferred_field(tag, kind.elementType, "name")
                           .cast("string"))
    return F.from_json(F.get_json_object(tags, "$[*].name"), "array<string>")


def archive_rows(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Each record that :func:`is_post` as one typed row with its place of arrival, on a stream
    or a table."""
    schema = narrow_schema(schema, READ)
    # Parsed once: filters and projections aren't merged across a generator.
    parsed = records.where(is_post()).select(
        *ARRIVED, F.explode(F.array(parse_json(valid_utf8("value"), schema))).alias("j"))
    j = F.col("j")
    return parsed.select(
        inferred_field(j, schema, "id").cast("string").alias("id"),
        local_date("timestamp", "UTC").alias("arrival_day"),
        parse_iso_utc(inferred_field(j, schema, "created_at").cast("string")).alias("created_at"),
        *[inferred_field(j, schema, path).try_cast(kind).alias(name)
          for name, (path, kind) in FIELDS.items()],
        _tag_names(j, schema).alias("tags"), *ARRIVED)


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per post id: the one that arrived first."""
    columns = [c for c in rows.columns if c not in ARRIVED]
    first = F.min_by(F.struct(*columns), F.struct(*ARRIVED))
    return rows.groupBy("id").agg(first.alias("post")).select(*[f"post.{c}" for c in columns])
