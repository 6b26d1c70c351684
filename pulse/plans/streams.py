"""Streaming jobs over the post topic. Each job reads the topic as a stream from its
earliest record in bounded micro-batches, runs until the input is drained, writes through an
exactly-once sink and returns the sink's content read back as a batch DataFrame.

A job keeps its output and its checkpoint in ``folder``. Called again with the same folder it
goes on where it stopped, and reads only what has arrived since. Without one it takes a new folder
below the session's checkpoint folder and starts from the beginning.

The SQL constants state each job's final result over the whole topic for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.functions.json import is_object, parse_json, utf8, valid_utf8
from pulse.functions.time import hour_of_day, local_date, parse_iso_utc
from pulse.operators import archive
from pulse.operators.toots import compact_payloads, parse_records, plain_text, read_range
from pulse.plans.toots import HTML_TO_TEXT_SQL, OBJECTS_SQL_CTE
from pulse.session import is_directory, run_folder, table_path
from pulse.sources.schemas import (freeze_schema, infer_json_schema, load_frozen_schema,
                                   schema_fields)
from pulse.sources.tables import read_table
from pulse.streaming import aggregates as agg
from pulse.streaming.changes import ChangeLog, start_changes
from pulse.streaming.queries import publish_changed_windows
from pulse.streaming.sinks import (AVRO_FORMAT, finish, land_avro, land_by_time, land_text,
                                   latest_snapshot, start_append, start_snapshots)
from pulse.streaming.sources import kafka_stream, topic_stream
from pulse.streaming.state import start_feeds

ARRIVAL = "timestamp"


# Session settings that point the streaming jobs at a Kafka topic instead of topic files.
KAFKA_SERVERS_CONF = "pulse.kafka.servers"
KAFKA_TOPIC_CONF = "pulse.kafka.topic"
# Session settings that bound a micro-batch: by bytes of topic files, or by Kafka records.
BATCH_BYTES_CONF, BATCH_RECORDS_CONF = "pulse.batch.bytes", "pulse.batch.records"
BATCH_BYTES, BATCH_RECORDS = 64 << 30, 100_000_000


def post_stream(spark: SparkSession, root: str):
    """The post topic as a stream, from its earliest record: a Kafka topic when the
    session sets ``pulse.kafka.servers`` (and ``pulse.kafka.topic``), otherwise the topic
    files of the data folder (the table's folder of parts, or its single file)."""
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        return kafka_stream(spark, servers, spark.conf.get(KAFKA_TOPIC_CONF, "toot_records"),
                            max_offsets_per_trigger=int(spark.conf.get(BATCH_RECORDS_CONF, str(BATCH_RECORDS))))
    return topic_files(spark, root, "toot_records")


def topic_files(spark: SparkSession, root: str, name: str):
    """The topic records of one table of the data folder as a stream."""
    path, most = table_path(root, name), int(spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES)))
    if is_directory(spark, path):
        return topic_stream(spark, path, max_bytes_per_trigger=most)
    return topic_stream(spark, root, f"{name}.parquet", max_bytes_per_trigger=most)


def _snapshot_job(spark, name, stream, empty_schema, folder) -> DataFrame:
    run = folder or run_folder(spark, name)
    finish(start_snapshots(stream, f"{run}/out", f"{run}/checkpoint", keep=2))
    return latest_snapshot(spark, f"{run}/out", empty_schema)


def _append_job(spark, name, stream, folder, fmt="parquet") -> str:
    run = folder or run_folder(spark, name)
    finish(start_append(stream, f"{run}/out", f"{run}/checkpoint", fmt))
    return run


def _change_job(spark, name, stream, keys, folder) -> DataFrame:
    """Run a stream aggregation that writes only what changes; returns the newest row per key."""
    run = folder or run_folder(spark, name)
    log = ChangeLog(spark, f"{run}/changes", stream.schema, keys)
    finish(start_changes(stream, log, f"{run}/checkpoint"))
    return log.newest()


# ---- running and windowed counts ---------------------------------------------------------

def running_original_total(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running count of original posts on the stream (complete mode)."""
    stream = agg.running_total(agg.originals(post_stream(spark, root)))
    return _snapshot_job(spark, "running_original_total", stream, "count bigint", folder)


_ORIGINAL_SQL = "coalesce(json_type(s, '$.reblog'), 'NULL') = 'NULL'"
ORIGINALS_SQL_CTE = f"""{OBJECTS_SQL_CTE},
orig AS (SELECT *, s->>'$.language' AS language, s->>'$.content' AS content,
                s->>'$.account.acct' AS acct,
                try_cast(s->>'$.account.followers_count' AS BIGINT) AS followers,
                try_cast(s->>'$.created_at' AS TIMESTAMPTZ) AS created
         FROM obj WHERE {_ORIGINAL_SQL})"""

RUNNING_ORIGINAL_TOTAL_SQL = f"WITH {ORIGINALS_SQL_CTE} SELECT count(*) AS count FROM orig"


def interval_original_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Originals per five-second arrival interval."""
    stream = agg.window_counts(agg.originals(post_stream(spark, root), ARRIVAL), ARRIVAL,
                               "5 seconds")
    return _change_job(spark, "interval_original_counts", stream, ["window_start", "window_end"], folder)


def _tumbling_sql(ts: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return (f"to_timestamp(epoch_us({ts}) // {us} * {seconds}) AS window_start, "
            f"to_timestamp(epoch_us({ts}) // {us} * {seconds} + {seconds}) AS window_end")


INTERVAL_ORIGINAL_COUNTS_SQL = f"""WITH {ORIGINALS_SQL_CTE}
SELECT {_tumbling_sql('"timestamp"', 5)}, count(*) AS count FROM orig GROUP BY 1, 2"""


LANGUAGE_WINDOW = ["window_start", "window_end", "language"]


def _top_languages(counts: DataFrame, k: int) -> DataFrame:
    return agg.top_per_window(counts, k, [F.desc("count"), F.asc("language")])


def interval_top_languages(spark: SparkSession, root: str, k: int = 10,
                           folder: str | None = None) -> DataFrame:
    """The ten most frequent languages of each five-second arrival interval."""
    posts = agg.originals(post_stream(spark, root), ARRIVAL)
    stream = agg.window_counts(posts, ARRIVAL, "5 seconds", key=agg.language("Unknown"))
    return _top_languages(_change_job(spark, "interval_top_languages", stream, LANGUAGE_WINDOW, folder), k)


INTERVAL_TOP_LANGUAGES_SQL = f"""WITH {ORIGINALS_SQL_CTE},
c AS (SELECT {_tumbling_sql('"timestamp"', 5)}, coalesce(language, 'Unknown') AS language,
             count(*) AS count FROM orig GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start
                 ORDER BY count DESC, language)::INTEGER AS rank FROM c) WHERE rank <= 10"""


def running_language_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running originals per non-null language, largest first."""
    stream = agg.running_counts(agg.originals(post_stream(spark, root)), agg.language())
    result = _snapshot_job(spark, "running_language_counts", stream,
                           "language string, count bigint", folder)
    return result.orderBy(F.desc("count"), F.asc("language"))


RUNNING_LANGUAGE_COUNTS_SQL = f"""WITH {ORIGINALS_SQL_CTE}
SELECT language, count(*) AS count FROM orig WHERE language IS NOT NULL
GROUP BY 1 ORDER BY count DESC, language"""


def _sliding_sql(ts: str, size: int, slide: int) -> str:
    # Each row is repeated once per window holding it (SLIDING_SQL_CTE), index i.
    return f"""SELECT to_timestamp(epoch_us({ts}) // {slide * 1_000_000} * {slide} - i * {slide})
                 AS window_start,
               to_timestamp(epoch_us({ts}) // {slide * 1_000_000} * {slide} - i * {slide} + {size})
                 AS window_end"""


# Sliding windows, in seconds.
SIZE, SLIDE = 60, 5
DASHBOARD_KEYS = ["window_start", "window_end", "lang"]


def sliding_top_languages(spark: SparkSession, root: str, k: int = 10,
                          folder: str | None = None) -> DataFrame:
    """The ten most frequent languages of the last minute, every five seconds."""
    posts = agg.originals(post_stream(spark, root), ARRIVAL)
    stream = agg.window_counts(posts, ARRIVAL, f"{SLIDE} seconds", key=agg.language("Unknown"))
    panes = _change_job(spark, "sliding_top_languages", stream, LANGUAGE_WINDOW, folder)
    return _top_languages(agg.sliding_counts(panes, SIZE, SLIDE), k)


SLIDING_SQL_CTE = """,
slide AS (SELECT o.*, unnest(range(12)) AS i FROM orig o)"""

SLIDING_TOP_LANGUAGES_SQL = f"""WITH {ORIGINALS_SQL_CTE}{SLIDING_SQL_CTE},
c AS ({_sliding_sql('"timestamp"', 60, 5)}, coalesce(language, 'Unknown') AS language,
      count(*) AS count FROM slide GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start
                 ORDER BY count DESC, language)::INTEGER AS rank FROM c) WHERE rank <= 10"""


def _top_dashboard(panes: DataFrame, k: int) -> DataFrame:
    return agg.top_per_window(agg.dashboard(panes, SIZE, SLIDE), k, [F.desc("num_toots"), F.asc("lang")],
                              rank=None)


def _dashboard_panes(spark: SparkSession, root: str) -> DataFrame:
    return agg.dashboard_panes(agg.originals(post_stream(spark, root), ARRIVAL), ARRIVAL, SLIDE)


def language_dashboard(spark: SparkSession, root: str, k: int = 10,
                       folder: str | None = None) -> DataFrame:
    """Per sliding minute and language: posts, mean content length, most-followed account,
    for the ten busiest languages of each window."""
    return _top_dashboard(_change_job(spark, "language_dashboard", _dashboard_panes(spark, root),
                                      DASHBOARD_KEYS, folder), k)


LANGUAGE_DASHBOARD_SQL = f"""WITH {ORIGINALS_SQL_CTE}{SLIDING_SQL_CTE},
u AS (SELECT {_sliding_sql('"timestamp"', 60, 5).removeprefix("SELECT")}, language AS lang,
             content, acct, coalesce(followers, 0) AS f
      FROM slide WHERE language IS NOT NULL AND content IS NOT NULL),
c AS (SELECT window_start, window_end, lang, count(*) AS num_toots,
             avg(length(content)) AS avg_len_content,
             arg_max(acct, (f, acct)) AS "user", max(f) AS followers
      FROM u GROUP BY 1, 2, 3)
SELECT window_start, window_end, lang, num_toots, avg_len_content, "user", followers FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY num_toots DESC, lang) AS rk
  FROM c) WHERE rk <= 10"""


def _event_time(records):
    posts = agg.originals(records)
    return posts.withColumn("event_time", parse_iso_utc(F.col("j.created_at"))).where(
        F.col("event_time").isNotNull())


def _newest_first(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("window_start"), F.desc("count"), F.asc_nulls_first("language"))


def tumbling_language_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Originals per language in five-minute event-time windows, newest window first."""
    stream = agg.window_counts(_event_time(post_stream(spark, root)), "event_time",
                               "5 minutes", key=agg.language())
    return _newest_first(_change_job(spark, "tumbling_language_counts", stream, LANGUAGE_WINDOW, folder))


TUMBLING_LANGUAGE_COUNTS_SQL = f"""WITH {ORIGINALS_SQL_CTE}
SELECT {_tumbling_sql('created', 300)}, language, count(*) AS count
FROM orig WHERE created IS NOT NULL GROUP BY 1, 2, 3
ORDER BY window_start DESC, count DESC, language NULLS FIRST"""


def sliding_language_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Originals per language in one-minute event-time windows sliding by five seconds."""
    stream = agg.window_counts(_event_time(post_stream(spark, root)), "event_time",
                               f"{SLIDE} seconds", key=agg.language())
    panes = _change_job(spark, "sliding_language_counts", stream, LANGUAGE_WINDOW, folder)
    return _newest_first(agg.sliding_counts(panes, SIZE, SLIDE))


SLIDING_LANGUAGE_COUNTS_SQL = f"""WITH {ORIGINALS_SQL_CTE}{SLIDING_SQL_CTE}
{_sliding_sql('created', 60, 5)}, language, count(*) AS count
FROM slide WHERE created IS NOT NULL GROUP BY 1, 2, 3
ORDER BY window_start DESC, count DESC, language NULLS FIRST"""


# ---- record-level stream jobs ---------------------------------------------------------

TOOT_POST_COLUMNS = ("id string, created_at timestamp, content string, language string, "
                     "username string, followers_count bigint")


def toot_posts(records: DataFrame) -> DataFrame:
    """Original posts with a non-null id, flattened."""
    fields = ["id", "created_at", "content", "language", "account.username",
              "account.followers_count", "reblog.id"]
    posts = parse_records(records, "partition", "offset", fields=fields).where(
        F.col("j.id").isNotNull() & F.col("j.reblog").isNull())
    return posts.select(F.col("j.id").alias("id"),
                        parse_iso_utc(F.col("j.created_at")).alias("created_at"),
                        F.col("j.content").alias("content"),
                        F.col("j.language").alias("language"),
                        F.col("j.account.username").alias("username"),
                        F.col("j.account.followers_count").alias("followers_count"))


def toot_post_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The post stream as a flat, appended table of original posts."""
    run = _append_job(spark, "toot_post_table", toot_posts(post_stream(spark, root)), folder)
    return spark.read.parquet(f"{run}/out")


TOOT_POST_TABLE_SQL = f"""WITH {OBJECTS_SQL_CTE}
SELECT s->>'$.id' AS id, try_cast(s->>'$.created_at' AS TIMESTAMPTZ) AS created_at,
       s->>'$.content' AS content, s->>'$.language' AS language,
       s->>'$.account.username' AS username,
       try_cast(s->>'$.account.followers_count' AS BIGINT) AS followers_count
FROM obj WHERE s->>'$.id' IS NOT NULL AND {_ORIGINAL_SQL}"""


def toot_text_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """A stateless appended feed of the plain text of every post with content."""
    run = _append_job(spark, "toot_text_feed", plain_text(post_stream(spark, root)), folder)
    return spark.read.parquet(f"{run}/out")


TOOT_TEXT_FEED_SQL = HTML_TO_TEXT_SQL


def land_toot_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every message landed as one line of text files; the landing read back."""
    lines = post_stream(spark, root).select(utf8("value").alias("value"))
    run = folder or run_folder(spark, "land_toot_lines")
    finish(land_text(lines, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.text(f"{run}/out")


LAND_TOOT_LINES_SQL = """
SELECT translate(decode(value), chr(13) || chr(10), '  ') AS value FROM toot_records"""


def arrival_hour(ts: str = ARRIVAL):
    """yyyy-MM-dd-HH of an instant in UTC, independent of the session time zone."""
    return F.concat(F.date_format(local_date(ts, "UTC"), "yyyy-MM-dd"), F.lit("-"),
                    F.lpad(hour_of_day(ts, "UTC").cast("string"), 2, "0"))


def land_toots_by_hour(spark: SparkSession, root: str, max_records: int = 100,
                       folder: str | None = None) -> DataFrame:
    """Messages landed in one folder per arrival hour, at most 100 records per file."""
    lines = post_stream(spark, root).select(utf8("value").alias("value"),
                                            arrival_hour().alias("hour"))
    run = folder or run_folder(spark, "land_toots_by_hour")
    finish(land_by_time(lines, f"{run}/out", f"{run}/checkpoint", "hour", max_records))
    landed = spark.read.schema("value string, hour string").text(f"{run}/out")
    return landed.select("hour", "value")


LAND_TOOTS_BY_HOUR_SQL = """
SELECT strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS hour,
       translate(decode(value), chr(13) || chr(10), '  ') AS value
FROM toot_records"""


AVRO_EVENT_SCHEMA = "headers map<string,string>, body binary"


def land_toots_avro(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Compact posts landed as real Avro event files; the events read back."""
    run = land_compact_avro(spark, post_stream(spark, root), folder)
    return spark.read.format(AVRO_FORMAT).load(f"{run}/out")


def land_compact_avro(spark: SparkSession, records: DataFrame, folder: str | None = None) -> str:
    """Land compact posts of a record stream as Avro events; returns the run folder."""
    millis = F.unix_millis(F.col("timestamp")).cast("string")
    events = compact_payloads(records).select(
        F.create_map(F.lit("timestamp"), millis).alias("headers"),
        F.encode("payload", "UTF-8").alias("body"))
    run = folder or run_folder(spark, "land_toots_avro")
    finish(land_avro(events, f"{run}/out", f"{run}/checkpoint"))
    return run


LAND_TOOTS_AVRO_SQL = f"""WITH {OBJECTS_SQL_CTE}
SELECT MAP {{'timestamp': (epoch_us("timestamp") // 1000)::VARCHAR}} AS headers,
       encode(json_object('data', s->>'$.created_at', 'missatge', s->>'$.content',
                          'usuari', s->>'$.account.acct')::VARCHAR) AS body
FROM obj"""

COMPACT_POST_SCHEMA = T.StructType([T.StructField("data", T.StringType()),
                                    T.StructField("missatge", T.StringType()),
                                    T.StructField("usuari", T.StringType())])


def read_avro_events(spark: SparkSession, path: str) -> DataFrame:
    """Landed Avro events back as compact-post records; bodies that do not parse drop."""
    events = spark.read.format(AVRO_FORMAT).load(path)
    body = utf8("body")
    parsed = events.where(is_object(body)).select(parse_json(body, COMPACT_POST_SCHEMA).alias("j"))
    return parsed.select("j.data", "j.missatge", "j.usuari")


def read_landed_avro(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the compact posts as Avro, then read the events back as records."""
    run = land_compact_avro(spark, post_stream(spark, root), folder)
    return read_avro_events(spark, f"{run}/out")


READ_LANDED_AVRO_SQL = f"""WITH {OBJECTS_SQL_CTE}
SELECT s->>'$.created_at' AS data, s->>'$.content' AS missatge, s->>'$.account.acct' AS usuari
FROM obj"""


# ---- per-batch publishing and schema inference -------------------------------------------

def per_batch_dashboard_publish(spark: SparkSession, root: str, k: int = 10,
                                folder: str | None = None) -> DataFrame:
    """Publish the ranked language dashboard of the windows that each micro-batch changed to a
    folder per batch id; returns all published batches with their batch_id."""
    run = folder or run_folder(spark, "per_batch_dashboard_publish")
    panes = _dashboard_panes(spark, root)
    log = ChangeLog(spark, f"{run}/changes", panes.schema, DASHBOARD_KEYS)
    finish(publish_changed_windows(panes, log, SIZE, SLIDE, lambda rows: _top_dashboard(rows, k),
                                   f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def infer_toot_schema(spark: SparkSession, root: str, start: dict[int, int] | None = None,
                      end: dict[int, int] | None = None) -> DataFrame:
    """Infer one merged schema from the records between the offsets ``start`` and ``end`` of each
    partition (by default all), freeze it as JSON in the run folder for streaming jobs, and list its
    fields (path and type)."""
    run = run_folder(spark, "infer_toot_schema")
    bounded = read_range(read_table(spark, root, "toot_records"), start, end)
    schema = infer_json_schema(bounded.select(valid_utf8("value").alias("value")))
    freeze_schema(schema, f"{run}/schema.json")
    return schema_fields(spark, schema)


# ---- feeds: repeats and batches -----------------------------------------------------------

def _run_feeds(spark: SparkSession, root: str, job: str, folder: str | None, n: int | None = None) -> str:
    both = post_stream(spark, root).unionByName(topic_files(spark, root, "poll_records"))
    run = folder or run_folder(spark, job)
    finish(start_feeds(both, run, n))
    return run


def stream_repeat_drop(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Live over the post topic and the poll topic: each record that differs from the one just
    before it in its partition."""
    run = _run_feeds(spark, root, "stream_repeat_drop", folder)
    return spark.read.parquet(f"{run}/kept").drop("batch_id")


_FEEDS_SQL_CTE = """
both_topics AS (SELECT * FROM toot_records UNION ALL SELECT * FROM poll_records),
kept AS (
  SELECT topic, "partition", "offset", value FROM (
    SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM both_topics
    WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
  WHERE rn = 1 OR prev IS DISTINCT FROM value)"""

STREAM_REPEAT_DROP_SQL = f"WITH {_FEEDS_SQL_CTE} SELECT * FROM kept"


def stream_batch_packing(spark: SparkSession, root: str, n: int = 5,
                         folder: str | None = None) -> DataFrame:
    """The records that :func:`stream_repeat_drop` keeps, packed live into JSON arrays of ``n``; an
    incomplete array waits for the records of later batches."""
    run = _run_feeds(spark, root, "stream_batch_packing", folder, n)
    return spark.read.parquet(f"{run}/packed").drop("batch_id")


STREAM_BATCH_PACKING_SQL = f"""WITH {_FEEDS_SQL_CTE},
num AS (SELECT *, (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1)
                  // 5 AS batch_no FROM kept)
SELECT topic, "partition", batch_no, min("offset") AS first_offset, max("offset") AS last_offset,
       to_json(list(decode(value) ORDER BY "offset"))::VARCHAR AS payload
FROM num GROUP BY topic, "partition", batch_no HAVING count(*) = 5"""


# ---- the post archive ----------------------------------------------------------------------

def load_archive(spark: SparkSession, records: DataFrame, sample: DataFrame,
                 folder: str) -> DataFrame:
    """Stream the posts of ``records`` into the archive in ``folder``, by arrival day, and return
    the archive, one row per post. Records that hold no post go to its quarantine unchanged.

    The first run infers the schema from the records of ``sample`` and stores it; later runs on
    the same folder parse with it and go on where the last one stopped."""
    if not is_directory(spark, f"{folder}/schema.json"):
        texts = sample.select(valid_utf8("value").alias("value"))
        freeze_schema(infer_json_schema(texts), f"{folder}/schema.json")
    schema = load_frozen_schema(spark, f"{folder}/schema.json")
    posts = archive.archive_rows(records, schema)
    started = [start_append(posts, f"{folder}/posts", f"{folder}/checkpoint/posts",
                            partition_by=["arrival_day"]),
               start_append(records.where(~archive.is_post()), f"{folder}/quarantine",
                            f"{folder}/checkpoint/quarantine")]
    for query in started:
        finish(query)
    return archive.first_arrivals(
        spark.read.schema(posts.schema).parquet(f"{folder}/posts").select(*posts.columns))


def toot_archive_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load every post of the topic, reposts included, into a clean table by arrival day that
    survives restarts; give ``folder`` to go on with an earlier archive."""
    return load_archive(spark, post_stream(spark, root), read_table(spark, root, "toot_records"),
                        folder or run_folder(spark, "toot_archive_load"))


TOOT_ARCHIVE_LOAD_SQL = f"""WITH {OBJECTS_SQL_CTE},
f AS (SELECT *, s->>'$.id' AS id, row_number() OVER (PARTITION BY s->>'$.id'
               ORDER BY "timestamp", "partition", "offset") AS k
      FROM obj WHERE s->>'$.id' IS NOT NULL)
SELECT id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS arrival_day,
       try_cast(s->>'$.created_at' AS TIMESTAMPTZ) AS created_at, s->>'$.language' AS language,
       s->>'$.content' AS content, s->>'$.url' AS url,
       try_cast(s->>'$.replies_count' AS BIGINT) AS replies_count,
       try_cast(s->>'$.sensitive' AS BOOLEAN) AS sensitive, s->>'$.account.acct' AS acct,
       s->>'$.account.username' AS username,
       try_cast(s->>'$.account.followers_count' AS BIGINT) AS followers_count,
       s->>'$.reblog.id' AS reblog_id, s->>'$.reblog.account.acct' AS reblog_acct,
       CASE WHEN json_type(s, '$.tags') = 'ARRAY'
            THEN json_extract_string(s, '$.tags[*].name') END AS tags
FROM f WHERE k = 1"""
