"""Backfilling from API dumps: flattening, publishing, merging and reconciling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import with_sentiment
from chatterlens.operators import dedup, words
from chatterlens.plans.context import JobContext
from chatterlens.plans.ingest import watched_messages
from chatterlens.plans.messages import DECODED_MESSAGES_CTE, TOPIC_REQUESTS_SQL
from chatterlens.schemas import COMMENT_FIELDS
from chatterlens.sources import dumps as dm
from chatterlens.sources import messages as msg


def flatten_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.flatten_raw(JobContext(spark, data_dir).tables.comment_dumps)


def publish_dump_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened dump comments with the JSON payload each is published as."""
    flat = flatten_raw(spark, data_dir)
    return flat.select(*COMMENT_FIELDS, dm.encode_payload().alias("payload"))


def _best_dump_copy(flat: DataFrame) -> DataFrame:
    """One dump row per key: highest score, then smallest body (nulls last), then author."""
    rest = [c for c in COMMENT_FIELDS if c not in ("id", "created")]
    order = F.struct(
        F.col("score").isNull(),
        -F.col("score").cast("long"),
        F.col("body").isNull(),
        F.col("body").cast("binary"),
        F.col("author").isNull(),
        F.col("author").cast("binary"),
    )
    ranked = flat.groupBy("id", "created").agg(F.min_by(F.struct(*rest), order).alias("_w"))
    return ranked.select("id", "created", *[F.col("_w")[c].alias(c) for c in rest])


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comment per key from the stream (preferred) or the dumps, watched topics only."""
    ctx = JobContext(spark, data_dir)
    stream = dedup.latest_per_key(dedup.with_key(watched_messages(ctx))).select(*COMMENT_FIELDS)
    flat = dedup.with_key(dm.flatten_raw(ctx.tables.comment_dumps))
    flat = msg.keep_topics(flat, ctx.topics)
    dump = _best_dump_copy(flat).join(stream.select("id", "created"), ["id", "created"], "left_anti")
    return stream.withColumn("source", F.lit("stream")).unionByName(
        dump.select(*COMMENT_FIELDS).withColumn("source", F.lit("dump"))
    )


def backfill_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals per watched community over the merged comment set."""
    ctx = JobContext(spark, data_dir)
    merged = with_sentiment(backfill_merge(spark, data_dir), ctx.sentiment)
    return words.word_stats(merged, ctx.stop_words)


def dump_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys each side has, and how their scores and bodies compare.

    Dump rows join the last stream message of their key; one aggregation per
    key then gives the status, the best dump score and whether any dump body
    equals the stream body (two nulls being equal).
    """
    ctx = JobContext(spark, data_dir)
    dump = dedup.with_key(dm.flatten_raw(ctx.tables.comment_dumps)).select(
        "id", "created", "score", "body", F.lit(True).alias("_in_dump")
    )
    decoded = msg.decode_messages(ctx.tables.comment_messages, keep=("partition", "offset", "timestamp"))
    stream = dedup.latest_per_key(dedup.with_key(decoded)).select(
        "id",
        "created",
        F.col("score").alias("_stream_score"),
        F.col("body").alias("_stream_body"),
        F.lit(True).alias("_in_stream"),
    )
    joined = dump.join(stream, ["id", "created"], "full_outer")
    per_key = joined.groupBy("id", "created").agg(
        F.max("_in_dump").alias("_in_dump"),
        F.max("_in_stream").alias("_in_stream"),
        F.max("score").alias("dump_score"),
        F.max("_stream_score").alias("stream_score"),
        F.max(F.col("body").eqNullSafe(F.col("_stream_body"))).alias("_matches"),
    )
    both = F.col("_in_dump") & F.col("_in_stream")
    status = (
        F.when(both, F.lit("both"))
        .when(F.col("_in_dump"), F.lit("dump_only"))
        .otherwise(F.lit("stream_only"))
    )
    return per_key.select(
        "id",
        "created",
        status.alias("status"),
        "dump_score",
        "stream_score",
        F.when(both, F.col("_matches")).alias("body_matches"),
    )


def save_backfill_word_counts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the seeded word totals as the stored word table."""
    from chatterlens.sinks.writers import write_table

    write_table(backfill_word_counts(spark, data_dir), out_path, sort_by=["community", "ngram"])


# --- the same results in DuckDB SQL, tables registered as views under their names ---

FLATTEN_RAW_SQL = """
SELECT id, author.name AS author, body, score, CAST(trunc(created) AS BIGINT) AS created,
       lower(community.display_name) AS community, submission.link_flair_text AS flair
FROM comment_dumps
"""

BACKFILL_MERGE_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
topics AS (""" + TOPIC_REQUESTS_SQL + """),
stream AS (
  SELECT id, author, body, score, created, community, flair FROM (
    SELECT *, row_number() OVER (PARTITION BY id, created
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM decoded
    WHERE id IS NOT NULL AND created IS NOT NULL AND community IN (SELECT topic FROM topics)
  ) WHERE rn = 1
),
flat AS (""" + FLATTEN_RAW_SQL + """),
dump AS (
  SELECT id, author, body, score, created, community, flair FROM (
    SELECT *, row_number() OVER (PARTITION BY id, created
                                 ORDER BY score DESC NULLS LAST, body ASC NULLS LAST, author ASC NULLS LAST) AS rn
    FROM flat
    WHERE id IS NOT NULL AND created IS NOT NULL AND community IN (SELECT topic FROM topics)
  ) WHERE rn = 1
)
SELECT id, author, body, score, created, community, flair, 'stream' AS source FROM stream
UNION ALL
SELECT id, author, body, score, created, community, flair, 'dump' AS source FROM dump d
WHERE NOT EXISTS (SELECT 1 FROM stream s WHERE s.id = d.id AND s.created = d.created)
"""

DUMP_STREAM_RECONCILE_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
flat AS (SELECT * FROM (""" + FLATTEN_RAW_SQL + """) WHERE id IS NOT NULL AND created IS NOT NULL),
latest AS (
  SELECT id, created, score, body FROM (
    SELECT *, row_number() OVER (PARTITION BY id, created
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM decoded WHERE id IS NOT NULL AND created IS NOT NULL
  ) WHERE rn = 1
),
dk AS (SELECT id, created, max(score) AS dump_score FROM flat GROUP BY id, created),
bm AS (
  SELECT f.id, f.created, bool_or(f.body IS NOT DISTINCT FROM l.body) AS m
  FROM flat f JOIN latest l ON f.id = l.id AND f.created = l.created
  GROUP BY f.id, f.created
),
keyed AS (
  SELECT coalesce(dk.id, l.id) AS id, coalesce(dk.created, l.created) AS created,
         dk.id IS NOT NULL AS in_dump, l.id IS NOT NULL AS in_stream,
         dk.dump_score, l.score AS stream_score
  FROM dk FULL OUTER JOIN latest l ON dk.id = l.id AND dk.created = l.created
)
SELECT keyed.id, keyed.created,
       CASE WHEN in_dump AND in_stream THEN 'both' WHEN in_dump THEN 'dump_only' ELSE 'stream_only' END AS status,
       keyed.dump_score, keyed.stream_score,
       CASE WHEN in_dump AND in_stream THEN bm.m END AS body_matches
FROM keyed LEFT JOIN bm ON bm.id = keyed.id AND bm.created = keyed.created
"""
