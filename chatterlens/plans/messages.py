"""Jobs over the message table: decoding, quarantine, deduplication and monitoring.

The batch form of each step is the same DataFrame code the streaming jobs
run, applied to the whole table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import with_sentiment
from chatterlens.functions.text import with_content_words
from chatterlens.functions.timefns import event_time
from chatterlens.operators import dedup, serving, words
from chatterlens.plans.context import JobContext
from chatterlens.sources import messages as msg
from chatterlens.sources.dumps import encode_payload
from chatterlens.sources.topics import topic_requests as _topic_requests

LATE_AFTER_SECONDS = 3600


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition, offset and the seven decoded fields of every message."""
    return msg.decode_messages(JobContext(spark, data_dir).tables.comment_messages)


def project_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven decoded fields of every message, envelope dropped."""
    return msg.project_comment(JobContext(spark, data_dir).tables.comment_messages)


def json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each decodable message as a seven-field JSON payload, nulls kept."""
    decoded = msg.decode_messages(JobContext(spark, data_dir).tables.comment_messages)
    return decoded.where(F.col("id").isNotNull()).select(
        "partition", "offset", encode_payload().alias("payload")
    )


def topic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched topics: trimmed, lower-cased, non-blank and distinct."""
    return _topic_requests(JobContext(spark, data_dir).tables.watch_topics)


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages whose community is exactly a watched topic."""
    ctx = JobContext(spark, data_dir)
    return msg.keep_topics(msg.decode_messages(ctx.tables.comment_messages), ctx.topics)


def event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation second of each message as a UTC timestamp."""
    decoded = msg.decode_messages(JobContext(spark, data_dir).tables.comment_messages)
    return decoded.select("partition", "offset", "created", event_time("created").alias("timestamp"))


def _decoded_with_version(ctx: JobContext) -> DataFrame:
    return dedup.with_key(
        msg.decode_messages(ctx.tables.comment_messages, keep=("partition", "offset", "timestamp"))
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last message of each comment key, as a keyed table keeps it."""
    latest = dedup.latest_per_key(_decoded_with_version(JobContext(spark, data_dir)))
    return latest.select(
        "id", "created", "author", "body", "score", "community", "flair", "partition", "offset"
    )


def stream_dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first message of each comment key, all communities."""
    first = dedup.first_per_key(_decoded_with_version(JobContext(spark, data_dir)))
    return first.select(
        "id", "created", "partition", "offset", "author", "body", "score", "community", "flair"
    )


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload gives no comment, with their position on the topic."""
    return msg.undecodable_messages(JobContext(spark, data_dir).tables.comment_messages)


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment keys carried by several messages, with copy and payload counts."""
    m = JobContext(spark, data_dir).tables.comment_messages
    decoded = msg.decode_messages(m, keep=("timestamp", "value"))
    return dedup.duplicate_messages(decoded.select("id", "created", "timestamp", "value"))


def late_arrivals(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per community: messages, those sent over an hour late or before creation, max lag."""
    decoded = msg.decode_messages(
        JobContext(spark, data_dir).tables.comment_messages, keep=("timestamp",)
    ).where(F.col("created").isNotNull() & F.col("community").isNotNull())
    # Decimals cannot overflow, whatever a message claims as its creation time.
    created_micros = F.col("created").cast("decimal(20,0)") * 1_000_000
    lag = (F.unix_micros("timestamp").cast("decimal(20,0)") - created_micros).cast("double") / 1_000_000.0
    return (
        decoded.select("community", lag.alias("lag"))
        .groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > late_after).alias("late"),
            F.count_if(F.col("lag") < 0).alias("early"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every community on the stream, watched or not.

    One aggregation per (id, created, community) gives both the message
    counts and each group's last copy; the last copy per comment key is the
    latest of those. Both branches read the same shuffle, so every payload
    is decoded once.
    """
    ctx = JobContext(spark, data_dir)
    decoded = msg.decode_messages(ctx.tables.comment_messages, keep=("partition", "offset", "timestamp"))
    others = ["author", "body", "score", "flair"]
    version = F.struct("timestamp", "partition", "offset")
    per_group = decoded.groupBy("id", "created", "community").agg(
        F.count(F.lit(1)).alias("_messages"),
        F.max_by(F.struct(*others), version).alias("_row"),
        F.max(version).alias("_version"),
    )
    messages = per_group.groupBy("community").agg(F.sum("_messages").alias("messages"))
    keyed = dedup.with_key(per_group)
    latest = keyed.groupBy("id", "created").agg(
        F.max_by(F.struct("community", "_row"), F.col("_version")).alias("_w")
    ).select(
        "id", "created", F.col("_w.community").alias("community"),
        *[F.col(f"_w._row.{c}").alias(c) for c in others],
    )
    scored = with_sentiment(latest, ctx.sentiment)
    figures = serving.headline_figures(scored).withColumnRenamed("community", "_c")
    joined = messages.join(figures, messages["community"].eqNullSafe(F.col("_c")), "left")
    return joined.select(
        "community",
        "messages",
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
        "mean_score",
        *[F.coalesce(t, F.lit(0)).cast("long").alias(t) for t in serving.TAGS],
    )


def global_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per community over the first copy of every comment."""
    ctx = JobContext(spark, data_dir)
    first = dedup.first_per_key(_decoded_with_version(ctx)).select("community", "body")
    return words.word_counts(first, ctx.stop_words)


def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null authors per community.

    Each task keeps one fixed-size sketch per community and the sketches
    merge in the shuffle, so memory stays bounded however large a community is.
    """
    decoded = msg.project_comment(JobContext(spark, data_dir).tables.comment_messages)
    return (
        decoded.where(F.col("community").isNotNull())
        .groupBy("community")
        .agg(F.approx_count_distinct("author", rsd).cast("long").alias("authors_estimate"))
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = words.TOP_K) -> DataFrame:
    """Each community's k most frequent words over the first copy of every comment.

    See ``approx_top_words_sketch``, which also covers messages without a community.
    """
    return approx_top_words_sketch(spark, data_dir, k).where(F.col("community").isNotNull())


#: Words that a sketch tracks. Its error is below 3.5 / 16,384 of a community's words.
TRACKED_WORDS = 10_000


def approx_top_words_sketch(spark: SparkSession, data_dir: str, k: int = words.TOP_K) -> DataFrame:
    """Each community's k most frequent words, from a frequent-items sketch of fixed size.

    Tasks keep one sketch per community and merge them in the shuffle, so
    memory depends neither on the messages nor on the vocabulary.
    """
    ctx = JobContext(spark, data_dir)
    first = dedup.first_per_key(_decoded_with_version(ctx)).select("community", "body")
    occurrences = with_content_words(first, ctx.stop_words, "_words").select(
        "community", F.explode("_words").alias("ngram")
    )
    # More candidates than asked for, so that ties at the end are broken by the word.
    sketch = F.expr(f"approx_top_k(ngram, {5 * k}, {TRACKED_WORDS})")
    listed = occurrences.groupBy("community").agg(sketch.alias("top")).select("community", F.inline("top"))
    ranked = words.top_k_per_group(
        listed.select("community", F.col("item").alias("ngram"), F.col("count").alias("frequency_estimate")),
        ["community"],
        k,
        score="frequency_estimate",
    )
    return ranked.select("community", "rank", "ngram", "frequency_estimate")


# --- the same results in DuckDB SQL, tables registered as views under their names ---

# Characters Python's str.isspace() accepts (the topic trimming rule).
_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

TOPIC_REQUESTS_SQL = """
WITH t AS (SELECT lower(trim(topic, '""" + _WHITESPACE + """')) AS topic, requested_at FROM watch_topics)
SELECT topic, min(requested_at) AS first_requested_at, count(*) AS requests
FROM t WHERE topic <> '' GROUP BY topic
"""

DECODED_MESSAGES_CTE = """
m AS (SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS v FROM comment_messages),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
                     THEN CAST(v AS JSON) END AS j FROM m),
decoded AS (
  SELECT "partition", "offset", "timestamp", value,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
    CASE WHEN json_type(j, '$.body') = 'VARCHAR' THEN json_extract_string(j, '$.body') END AS body,
    CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score,
    CASE WHEN json_type(j, '$.created') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.created') AS BIGINT) END AS created,
    CASE WHEN json_type(j, '$.community') = 'VARCHAR' THEN json_extract_string(j, '$.community') END AS community,
    CASE WHEN json_type(j, '$.flair') = 'VARCHAR' THEN json_extract_string(j, '$.flair') END AS flair
  FROM j
)"""

JSON_DECODE_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", id, author, body, score, created, community, flair FROM decoded
"""

TOPIC_FILTER_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
topics AS (""" + TOPIC_REQUESTS_SQL + """)
SELECT "partition", "offset", id, author, body, score, created, community, flair
FROM decoded WHERE community IN (SELECT topic FROM topics)
"""

LATEST_PER_KEY_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT id, created, author, body, score, community, flair, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY id, created
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE id IS NOT NULL AND created IS NOT NULL
) WHERE rn = 1
"""

LATE_ARRIVALS_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
lags AS (SELECT community, (epoch_us("timestamp") - created * 1000000) / 1000000.0 AS lag
         FROM decoded WHERE created IS NOT NULL AND community IS NOT NULL)
SELECT community, count(*) AS messages, count(*) FILTER (WHERE lag > 3600) AS late,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_seconds
FROM lags GROUP BY community
"""

DUPLICATE_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT id, created, count(*) AS copies, count(DISTINCT value) AS distinct_payloads,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM decoded WHERE id IS NOT NULL AND created IS NOT NULL
GROUP BY id, created HAVING count(*) >= 2
"""


def save_undecodable_messages(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the quarantined messages to their own table."""
    from chatterlens.sinks.writers import write_table

    write_table(undecodable_messages(spark, data_dir), out_path, sort_by=["partition", "offset"])

UNDECODABLE_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", "timestamp", try(decode(value)) AS payload
FROM decoded WHERE id IS NULL
"""
