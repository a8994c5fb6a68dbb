"""Accounting for every message between the broker and the comments table.

A stream that tolerates lost offsets skips them without an error. The audit
finds them in the gaps between the offsets that did arrive, and says for each
arrived message whether it reached the comments table and, if not, why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.plans.context import JobContext
from chatterlens.plans.messages import DECODED_MESSAGES_CTE, TOPIC_REQUESTS_SQL
from chatterlens.sources import messages as msg
from chatterlens.storage import stored

FATES = ("undecodable", "unwatched", "undated", "superseded", "stored")
PLACE = ["topic", "partition", "offset"]
#: Offsets whose gaps one task looks for; the first of each range is compared with the range before it.
OFFSET_RANGE = 10_000

STREAM_AUDIT_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
topics AS (""" + TOPIC_REQUESTS_SQL + """),
fates AS (
  SELECT "partition", "offset", CASE WHEN id IS NULL THEN 'undecodable'
    WHEN community IS NULL OR community NOT IN (SELECT topic FROM topics) THEN 'unwatched'
    WHEN created IS NULL THEN 'undated' END AS fate, id, created, "timestamp" AS t FROM decoded),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fate IS NULL, id, created
                                        ORDER BY t DESC, "partition" DESC, "offset" DESC) AS rn FROM fates),
gaps AS (SELECT topic, "partition", "offset", "timestamp",
         coalesce("offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1, 0) AS lost
         FROM comment_messages)
SELECT g.topic, g."partition", date_trunc('hour', g."timestamp") AS hour, count(*) AS messages,
       count(*) FILTER (fate = 'undecodable') AS undecodable, count(*) FILTER (fate = 'unwatched') AS unwatched,
       count(*) FILTER (fate = 'undated') AS undated, count(*) FILTER (fate IS NULL AND rn > 1) AS superseded,
       count(*) FILTER (fate IS NULL AND rn = 1) AS stored, sum(lost)::BIGINT AS lost
FROM gaps g JOIN ranked r USING ("partition", "offset") GROUP BY ALL
"""


def lost_offsets(messages: DataFrame) -> DataFrame:
    """One row per gap: topic, partition, first and last missing offset, and the messages' times before and after it.

    Nothing is missing before a partition's lowest offset. Offsets are compared
    within ranges, and ranges through their ends, so that one busy partition
    is the work of many tasks.
    """
    rows = messages.select(*PLACE, "timestamp", F.floor(F.col("offset") / OFFSET_RANGE).alias("_range"))
    here = F.struct("offset", "timestamp")
    ends = rows.groupBy("topic", "partition", "_range").agg(F.min(here).alias("here"), F.max(here).alias("last"))
    ranges = Window.partitionBy("topic", "partition").orderBy("_range")
    across = ends.select("topic", "partition", "here", F.lag("last").over(ranges).alias("before"))
    within = Window.partitionBy("topic", "partition", "_range").orderBy("offset")
    inside = rows.select("topic", "partition", here.alias("here"), F.lag(here).over(within).alias("before"))
    return across.unionAll(inside).where("here.offset > before.offset + 1").select(
        "topic",
        "partition",
        (F.col("before.offset") + 1).alias("first_lost"),
        (F.col("here.offset") - 1).alias("last_lost"),
        F.col("before.timestamp").alias("before"),
        F.col("here.timestamp").alias("after"),
    )


def message_fates(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Each message's place and time with its ``fate``, the first of ``FATES`` that applies."""
    decoded = msg.decode_messages(messages, keep=(*PLACE, "timestamp"))
    watched = topics.select(F.col("topic").alias("_topic")).distinct()
    rows = decoded.join(watched, F.col("community") == F.col("_topic"), "left")
    early = (
        F.when(F.col("id").isNull(), "undecodable")
        .when(F.col("_topic").isNull(), "unwatched")
        .when(F.col("created").isNull(), "undated")
    )
    rows = rows.select(*PLACE, "timestamp", "id", "created", early.alias("fate"))
    newest = Window.partitionBy("id", "created").orderBy(*[F.col(c).desc() for c in ("timestamp", "partition", "offset")])
    kept = rows.where("fate is null").withColumn(
        "fate", F.when(F.row_number().over(newest) == 1, "stored").otherwise("superseded")
    )
    return rows.where("fate is not null").unionByName(kept).select(*PLACE, "timestamp", "fate")


def audit(fates: DataFrame, lost: DataFrame) -> DataFrame:
    """Messages by fate, and offsets lost before them, per topic, partition and hour."""
    place = ["topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")]
    counts = fates.groupBy(*place).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("fate") == f).alias(f) for f in FATES]
    )
    gaps = lost.groupBy("topic", "partition", F.date_trunc("hour", "after").alias("hour"))
    gaps = gaps.agg(F.sum(F.col("last_lost") - F.col("first_lost") + 1).alias("lost"))
    return counts.join(gaps, ["topic", "partition", "hour"], "left").fillna(0, ["lost"])


def stream_audit(spark: SparkSession, data_dir: str, lost_path: str | None = None) -> DataFrame:
    """The audit of all messages; the lost ranges go to a table of their own, at ``lost_path`` if given, for backfilling."""
    ctx = JobContext(spark, data_dir)
    lost = lost_offsets(ctx.tables.comment_messages)
    if lost_path:
        lost.write.parquet(lost_path)
        lost = spark.read.schema(lost.schema).parquet(lost_path)
    else:
        lost = stored(lost, "lost_offsets")
    return audit(message_fates(ctx.tables.comment_messages, ctx.topics), lost)
