"""Operators over records of the federated-post topic: parsing, payloads, plain text,
per-account and per-language summaries, instance counts and a hashtag timeline.

Records carry Kafka's row schema (topic, partition, offset, timestamp, key, value). A record
counts as parsed only when its value is a well-formed JSON object; each value is then
parsed once, with the declared post schema narrowed to the fields each operator reads.
Every operator works on a batch DataFrame and, unless it sorts or ranks, on a streaming
one too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.functions.html import html_text
from pulse.functions.json import (TOOT_SCHEMA, is_object, json_payload, narrow_schema,
                                  object_keys, parse_json, valid_utf8)
from pulse.functions.time import parse_iso_utc
from pulse.operators.social import one_per_key

EPOCH_FLOOR = "0001-01-01 00:00:00"
# The content with its JSON type, which tells a string from a number or an object.
CONTENT_SCHEMA = T.StructType([T.StructField("content", T.VariantType())])


def parse_records(records: DataFrame, *keep: str, fields: list[str] | None = None,
                  schema: T.StructType = TOOT_SCHEMA) -> DataFrame:
    """Records whose value is a JSON object, with the post as struct column ``j`` and the
    ``keep`` columns (by default partition, offset and timestamp). ``fields`` names the
    (dotted) post fields the caller reads; only those are parsed. ``schema`` is the
    declared post schema, or one inferred and frozen by
    :func:`pulse.sources.schemas.infer_json_schema`."""
    keep = keep or ("partition", "offset", "timestamp")
    schema = narrow_schema(schema, fields) if fields else schema
    # The text and the parsed post come out of one-element generators, so later filters on them
    # stay above; pushed below, each filter would decode or parse the message once more.
    texts = records.select(*keep, F.explode(F.array(valid_utf8("value"))).alias("_text"))
    post = F.explode(F.array(parse_json("_text", schema))).alias("j")
    return texts.where(is_object("_text")).select(*keep, post)


def is_original(j: Column | None = None) -> Column:
    """A post is original when its reblog is absent or null."""
    j = F.col("j") if j is None else j
    return j["reblog"].isNull()


def compact_payloads(records: DataFrame) -> DataFrame:
    """Each parsed record reduced to {"data", "missatge", "usuari"} as one compact JSON
    text with sorted keys: creation time, content and the account's acct. The account and the
    broker time come with it."""
    parsed = parse_records(records, fields=["created_at", "content", "account.acct"])
    payload = json_payload(data=F.col("j.created_at"), missatge=F.col("j.content"),
                           usuari=F.col("j.account.acct"))
    return parsed.select("partition", "offset", "timestamp", F.col("j.account.acct").alias("acct"),
                         payload.alias("payload"))


def plain_text(records: DataFrame) -> DataFrame:
    """Plain text of every parsed record whose content is a string (reposts included)."""
    parsed = parse_records(records, schema=CONTENT_SCHEMA)
    texts = parsed.where(F.schema_of_variant("j.content") == "STRING")
    return texts.select("partition", "offset",
                        html_text(F.col("j.content").cast("string")).alias("text"))


def language_key_state(records: DataFrame) -> DataFrame:
    """Messages counted by whether the language key is absent, present with null, or set.
    Absent and null stay apart, which the parsed struct alone cannot tell."""
    text = valid_utf8("value")
    # The keys are listed once; the one-element generator keeps the filter on them from
    # being pushed below, where it would list them a second time.
    keys = records.select(F.explode(F.array(F.struct(
        object_keys(text).alias("keys"),
        F.get_json_object(text, "$.language").isNull().alias("no_value")))).alias("m"))
    parsed = keys.where(F.col("m.keys").isNotNull())
    state = (F.when(~F.array_contains("m.keys", "language"), F.lit("absent"))
             .when(F.col("m.no_value"), F.lit("null"))
             .otherwise(F.lit("set")))
    return parsed.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("messages"))


def latest_followers(records: DataFrame) -> DataFrame:
    """Last seen follower count per account: the record with the greatest creation time
    (unreadable counts as earliest), then broker time, partition and offset. A max over a
    struct, so it aggregates partially on the map side and a busy account stays cheap."""
    parsed = parse_records(records, fields=["created_at", "account.acct",
                                            "account.followers_count"])
    parsed = parsed.where(F.col("j.account.acct").isNotNull())
    created = parse_iso_utc(F.col("j.created_at"))
    order = F.struct(F.coalesce(created, F.to_timestamp(F.lit(EPOCH_FLOOR))).alias("t"),
                     F.col("timestamp").alias("b"), F.col("partition").alias("p"),
                     F.col("offset").alias("o"),
                     F.col("j.account.followers_count").alias("followers_count"),
                     created.alias("created_at"))
    return (parsed.groupBy(F.col("j.account.acct").alias("acct"))
            .agg(F.max(order).alias("m"))
            .select("acct", "m.followers_count", "m.created_at"))


def most_followed_per_language(records: DataFrame) -> DataFrame:
    """Per language of original posts: the account with most followers (null as 0; ties to
    the greatest acct), its count, and the number of originals in the language."""
    parsed = parse_records(records, fields=["language", "reblog.id", "account.acct",
                                            "account.followers_count"]).where(
        is_original() & F.col("j.language").isNotNull() & F.col("j.account.acct").isNotNull())
    best = F.max(F.struct(F.coalesce(F.col("j.account.followers_count"), F.lit(0))
                          .alias("followers"), F.col("j.account.acct").alias("user")))
    return (parsed.groupBy(F.col("j.language").alias("language"))
            .agg(best.alias("b"), F.count(F.lit(1)).alias("posts"))
            .select("language", F.col("b.user").alias("user"),
                    F.col("b.followers").alias("followers"), "posts"))


def server_of(acct: Column) -> Column:
    """The lower-cased part of an account name after its last '@'; null where there is none."""
    server = F.lower(F.substring_index(acct, "@", -1))
    return F.when(acct.contains("@") & (server != ""), server)


def instance_of(j: Column | None = None) -> Column:
    """Server of the posting account: the part of acct after its last '@', or else the
    host of the account url; lower-cased; null when neither exists."""
    j = F.col("j") if j is None else j
    acct, url = j["account"]["acct"], j["account"]["url"]
    host = F.lower(F.split_part(F.split_part(url, F.lit("//"), F.lit(2)), F.lit("/"), F.lit(1)))
    return F.coalesce(server_of(acct), F.when(host != "", host))


def kind_of(j: Column | None = None) -> Column:
    """'original' or 'reblog'."""
    j = F.col("j") if j is None else j
    return F.when(is_original(j), F.lit("original")).otherwise(F.lit("reblog"))


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Parsed records with ``event_time``, the creation time read as UTC; records whose
    creation time cannot be read are dropped."""
    return (parsed.withColumn("event_time", parse_iso_utc(F.col("j.created_at")))
            .where(F.col("event_time").isNotNull()))


def instance_window_counts(records: DataFrame, size: str = "1 minute") -> DataFrame:
    """Originals and reposts per event-time tumbling window and server instance."""
    parsed = parse_records(records, fields=["created_at", "account.acct", "account.url",
                                            "reblog.id"])
    timed = with_event_time(parsed).select(
        "event_time", instance_of().alias("mastodon_instance"), kind_of().alias("kind"))
    return (timed.where(F.col("mastodon_instance").isNotNull())
            .groupBy(F.window("event_time", size).alias("w"), "mastodon_instance", "kind")
            .agg(F.count(F.lit(1)).cast("int").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "mastodon_instance", "kind", "count"))


def leading_tag(records: DataFrame) -> str | None:
    """The hashtag, in lower case, that most original posts carry, each post id counted once; of
    equal ones the first in code-point order."""
    posts = parse_records(records, fields=["id", "reblog.id", "tags.name"]).where(is_original())
    tags = posts.select(F.col("j.id").alias("id"), F.explode("j.tags.name").alias("tag"))
    first = (tags.where("tag is not null").groupBy(F.lower("tag").alias("tag"))
             .agg(F.count_distinct("id").alias("n")).orderBy(F.desc("n"), "tag").first())
    return first and first.tag


def tag_timeline(records: DataFrame, tag: str | None, n: int = 20) -> DataFrame:
    """The n newest original posts carrying ``tag`` (case-insensitive, leading '#'
    ignored; every original post when ``tag`` is None), one per post id; ties by numeric
    id, newest first. Each partition keeps its own n newest; one small merge ranks them."""
    parsed = parse_records(records, fields=["id", "created_at", "content", "account.acct",
                                            "reblog.id", "tags.name"]).where(is_original())
    if tag is not None:
        wanted = tag.removeprefix("#").lower()
        parsed = parsed.where(F.exists(F.col("j.tags"), lambda t: F.lower(t["name"]) == wanted))
    posts = parsed.select(F.col("j.id").alias("id"),
                          parse_iso_utc(F.col("j.created_at")).alias("created_at"),
                          F.col("j.account.acct").alias("acct"),
                          F.col("j.content").alias("content"))
    one_per_id = one_per_key(posts, "id")
    order = [F.desc_nulls_last("created_at"), F.desc(F.col("id").try_cast("decimal(38,0)")),
             F.desc("id")]
    top = one_per_id.orderBy(*order).limit(n)
    return (top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "id", "created_at", "acct", "content").orderBy("rank"))


def read_range(records: DataFrame, start: dict[int, int] | None = None,
               end: dict[int, int] | None = None) -> DataFrame:
    """Records with start <= offset < end in their partition (start inclusive, default the
    earliest; end exclusive, default one past the latest), columns unchanged. The offset
    predicates reach the Parquet scan as pushed filters."""
    cond = F.lit(True)
    for p, o in (start or {}).items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") >= o))
    for p, o in (end or {}).items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") < o))
    return records.where(cond).select("topic", "partition", "offset", "timestamp", "key", "value")
