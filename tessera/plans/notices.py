"""Batch jobs over object-store notifications (``bucket_notices``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_seconds_floor, parse_instant, utc_date
from tessera.sinks.tables import replace_rows
from tessera.sources.files import read_json_documents
from tessera.sources.notices import distinct_messages, payload_fields, whole_number
from tessera.sources.tables import read_table

FINALIZE, DELETE, METADATA = "OBJECT_FINALIZE", "OBJECT_DELETE", "OBJECT_METADATA_UPDATE"


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_messages(read_table(spark, tables_dir, "bucket_notices"))


def rebuild_history(spark: SparkSession, archive: str, history: str) -> list[str]:
    """Replaces the history table with the notifications in the archived JSON files.

    A file holds one notification or an array of them.  A text field takes only JSON text, a
    whole number may also be written as text, and a value that does not fit is null.  Returns
    the files whose rows are stored, which their owner may delete from then on.  A file that is
    no JSON stops the job; until all is stored, the earlier history stays in place.
    """
    names = ("message_id", "bucketId", "objectId", "eventType", "eventTime", "objectGeneration", "size", "contentType")
    documents = read_json_documents(spark, archive, ", ".join(f"{n} variant" for n in names), mode="FAILFAST")

    def text(name: str) -> Column:
        return F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string"))

    def number(name: str) -> Column:
        return whole_number(F.try_variant_get(name, "$", "string"))

    kinds = {"eventTime": lambda name: parse_instant(text(name)), "objectGeneration": number, "size": number}
    rows = documents.select(*[kinds.get(name, text)(name).alias(name) for name in names])
    replace_rows(rows, history, utc_date(F.col("eventTime")))
    return documents.inputFiles()


def timestamp_to_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole epoch seconds of each notification's event time text."""
    text = F.col("attributes")["eventTime"]
    return _notices(spark, tables_dir).select(
        "message_id", text.alias("event_time_text"), epoch_seconds_floor(parse_instant(text)).alias("epoch_seconds")
    )


def bucket_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and UTC day: creations, overwrites, deletions, metadata updates, bytes and objects."""
    a = F.col("attributes")
    events = _notices(spark, tables_dir).select(
        a["bucketId"].alias("bucketId"),
        utc_date(parse_instant(a["eventTime"])).alias("day"),
        a["eventType"].alias("event_type"),
        a["objectId"].alias("object_id"),
        a["overwroteGeneration"].isNotNull().alias("overwrote"),
        a["overwrittenByGeneration"].isNotNull().alias("overwritten"),
        whole_number(payload_fields(F.col("data"))["size"]).alias("size"),
    )
    finalize = F.col("event_type") == FINALIZE
    return events.groupBy("bucketId", "day").agg(
        F.count_if(finalize).alias("finalized"),
        F.count_if(finalize & F.col("overwrote")).alias("overwrites"),
        F.count_if((F.col("event_type") == DELETE) & ~F.col("overwritten")).alias("deleted"),
        F.count_if(F.col("event_type") == METADATA).alias("metadata_updates"),
        F.coalesce(F.sum(F.when(finalize, F.col("size"))), F.lit(0)).cast("long").alias("bytes_finalized"),
        F.count_distinct("object_id").alias("objects"),
    )


def generation_spans(notices: DataFrame) -> DataFrame:
    """Per object generation: its bytes, the day it was stored and the day it was deleted."""
    a = F.col("attributes")
    day = utc_date(parse_instant(a["eventTime"]))
    stored = a["eventType"] == FINALIZE
    events = notices.select(
        a["bucketId"].alias("bucketId"),
        a["objectId"].alias("object"),
        a["objectGeneration"].alias("generation"),
        day.alias("day"),
        F.when(stored, day).alias("stored"),
        F.when(a["eventType"] == DELETE, day).alias("deleted"),
        F.when(stored, whole_number(payload_fields(F.col("data"))["size"])).alias("size"),
    ).dropna(subset=["bucketId", "object", "generation", "day"])
    return events.groupBy("bucketId", "object", "generation").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min("stored").alias("stored"),
        F.min("deleted").alias("deleted"),
        F.coalesce(F.max("size"), F.lit(0)).alias("size"),
    )


def bucket_daily_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and day, the object generations live at its end and the bytes they hold.

    A generation adds itself on the day it is stored and takes itself away on the day it is
    deleted.  These changes are summed per bucket and day first; a running sum over the days
    then gives the state, so no generation makes a row for every day of its life.
    """
    spans = generation_spans(_notices(spark, tables_dir))
    lives = F.col("stored").isNotNull() & (F.col("deleted").isNull() | (F.col("deleted") > F.col("stored")))

    def change(day: str, sign: int, when: Column) -> Column:
        counts = when.cast("long") * sign
        return F.struct(F.col(day).alias("day"), counts.alias("generations"), (counts * F.col("size")).alias("bytes"))

    # The first and last event only make sure that the bucket has these days.
    nothing = F.lit(False)
    changes = spans.select(
        "bucketId",
        F.inline(
            F.array(
                change("stored", 1, lives),
                change("deleted", -1, lives),
                change("first_day", 1, nothing),
                change("last_day", 1, nothing),
            )
        ),
    ).where("day IS NOT NULL")
    daily = changes.groupBy("bucketId", "day").agg(F.sum("generations").alias("generations"), F.sum("bytes").alias("bytes"))
    over = Window.partitionBy("bucketId").orderBy("day")
    running = daily.select(
        "bucketId",
        "day",
        F.sum("generations").over(over).alias("live_generations"),
        F.sum("bytes").over(over).alias("live_bytes"),
        F.coalesce(F.date_sub(F.lead("day").over(over), 1), "day").alias("_until"),
    )
    # A day without changes is like the one before it.
    return running.select(
        "bucketId", F.explode(F.sequence("day", "_until")).alias("day"), "live_generations", "live_bytes"
    )


def generation_facts(notices: DataFrame) -> DataFrame:
    """Per object generation: whether it was finalized or deleted, its finalize size and
    type, and its latest event time.  Every column is an order-free merge (max / or), so
    merging the facts of any batch split, or the same batch twice, gives the same facts."""
    a = F.col("attributes")
    payload = payload_fields(F.col("data"))
    finalize = a["eventType"] == FINALIZE
    events = notices.select(
        a["bucketId"].alias("bucket"),
        a["objectId"].alias("name"),
        whole_number(a["objectGeneration"]).alias("generation"),
        finalize.alias("is_finalize"),
        (a["eventType"] == DELETE).alias("is_delete"),
        F.when(finalize, whole_number(payload["size"])).alias("size"),
        F.when(finalize, payload["contentType"]).alias("content_type"),
        parse_instant(a["eventTime"]).alias("event_time"),
    )
    return merge_generation_facts(events)


def merge_generation_facts(facts: DataFrame) -> DataFrame:
    """Re-aggregates generation facts (raw events or earlier facts) to one row per generation."""
    return facts.groupBy("bucket", "name", "generation").agg(
        F.bool_or("is_finalize").alias("is_finalize"),
        F.bool_or("is_delete").alias("is_delete"),
        F.max("size").alias("size"),
        F.max("content_type").alias("content_type"),
        F.max("event_time").alias("event_time"),
    )


def current_state(facts: DataFrame) -> DataFrame:
    """Per object: the largest live generation (finalized, never deleted) or else the
    largest generation seen, its size and type, and the latest event time."""
    live = F.col("is_finalize") & ~F.col("is_delete")
    ranked = facts.withColumn("_live", live)
    per_object = ranked.groupBy("bucket", "name").agg(
        F.bool_or("_live").alias("is_live"),
        F.max_by(F.struct("generation", "size", "content_type", "is_finalize"), F.struct("_live", "generation")).alias("_g"),
        F.max("event_time").alias("last_event_time"),
    )
    g = F.col("_g")
    return per_object.select(
        "bucket",
        "name",
        g["generation"].alias("generation"),
        "is_live",
        F.when(g["is_finalize"], g["size"]).alias("size"),
        F.when(g["is_finalize"], g["content_type"]).alias("content_type"),
        "last_event_time",
    )


# Reference SQL (DuckDB) for the jobs above.

TIMESTAMP_TO_EPOCH_SQL = """
WITH d AS (SELECT DISTINCT ON (message_id) message_id, attributes['eventTime'] AS t FROM bucket_notices)
SELECT message_id, t AS event_time_text, CAST(floor(epoch_us(try_cast(t AS TIMESTAMPTZ)) / 1000000) AS BIGINT) AS epoch_seconds
FROM d
"""

_PAYLOAD_SIZE = """CASE WHEN json_valid(decode(data))
      AND regexp_matches(json_extract_string(decode(data), '$.size'), '^[+-]?[0-9]+$')
     THEN CAST(json_extract_string(decode(data), '$.size') AS BIGINT) END"""

BUCKET_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (message_id) * FROM bucket_notices),
e AS (SELECT attributes['bucketId'] AS bucketId, CAST(try_cast(attributes['eventTime'] AS TIMESTAMPTZ) AS DATE) AS day,
             attributes['eventType'] AS et, attributes['objectId'] AS oid,
             attributes['overwroteGeneration'] IS NOT NULL AS overwrote,
             attributes['overwrittenByGeneration'] IS NOT NULL AS overwritten,
             {_PAYLOAD_SIZE} AS size
      FROM d)
SELECT bucketId, day, count_if(et = 'OBJECT_FINALIZE') AS finalized,
       count_if(et = 'OBJECT_FINALIZE' AND overwrote) AS overwrites,
       count_if(et = 'OBJECT_DELETE' AND NOT overwritten) AS deleted,
       count_if(et = 'OBJECT_METADATA_UPDATE') AS metadata_updates,
       CAST(coalesce(sum(CASE WHEN et = 'OBJECT_FINALIZE' THEN size END), 0) AS BIGINT) AS bytes_finalized,
       count(DISTINCT oid) AS objects
FROM e GROUP BY ALL
"""

BUCKET_DAILY_STORAGE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (message_id) * FROM bucket_notices),
e AS (SELECT attributes['bucketId'] AS bucketId, attributes['objectId'] AS o, attributes['objectGeneration'] AS g,
             try_cast(attributes['eventTime'] AS TIMESTAMPTZ) AS t, attributes['eventType'] AS et, {_PAYLOAD_SIZE} AS size
      FROM d),
k AS (SELECT * FROM e WHERE bucketId IS NOT NULL AND o IS NOT NULL AND g IS NOT NULL AND t IS NOT NULL),
s AS (SELECT bucketId, o, g, min(t) FILTER (et = 'OBJECT_FINALIZE') AS stored, min(t) FILTER (et = 'OBJECT_DELETE') AS deleted,
             coalesce(max(size) FILTER (et = 'OBJECT_FINALIZE'), 0) AS size
      FROM k GROUP BY ALL),
b AS (SELECT bucketId, unnest(generate_series(CAST(min(t) AS DATE), CAST(max(t) AS DATE), INTERVAL 1 DAY)) AS day
      FROM k GROUP BY bucketId)
SELECT b.bucketId, CAST(day AS DATE) AS day, count(s.o) AS live_generations, CAST(coalesce(sum(size), 0) AS BIGINT) AS live_bytes
FROM b LEFT JOIN s ON s.bucketId = b.bucketId AND s.stored < day + INTERVAL 1 DAY
                   AND NOT coalesce(s.deleted < day + INTERVAL 1 DAY, false)
GROUP BY ALL
"""

OBJECT_STATE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (message_id) * FROM bucket_notices),
e AS (SELECT attributes['bucketId'] AS bucket, attributes['objectId'] AS name,
             CASE WHEN regexp_matches(attributes['objectGeneration'], '^[+-]?[0-9]+$')
                  THEN try_cast(attributes['objectGeneration'] AS BIGINT) END AS generation,
             attributes['eventType'] AS et, {_PAYLOAD_SIZE} AS size,
             CASE WHEN json_valid(decode(data)) THEN json_extract_string(decode(data), '$.contentType') END AS ct,
             try_cast(attributes['eventTime'] AS TIMESTAMPTZ) AS t
      FROM d),
g AS (SELECT bucket, name, generation, bool_or(et = 'OBJECT_FINALIZE') AS fin, bool_or(et = 'OBJECT_DELETE') AS del,
             max(CASE WHEN et = 'OBJECT_FINALIZE' THEN size END) AS size,
             max(CASE WHEN et = 'OBJECT_FINALIZE' THEN ct END) AS ct, max(t) AS t
      FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, name ORDER BY (fin AND NOT del) DESC, generation DESC NULLS LAST) AS rn,
             bool_or(fin AND NOT del) OVER (PARTITION BY bucket, name) AS is_live,
             max(t) OVER (PARTITION BY bucket, name) AS last_event_time
      FROM g)
SELECT bucket, name, generation, is_live, CASE WHEN fin THEN size END AS size, CASE WHEN fin THEN ct END AS content_type,
       last_event_time
FROM r WHERE rn = 1
"""
