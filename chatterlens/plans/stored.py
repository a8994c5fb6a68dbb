"""Jobs over the stored comments table: serving figures, text steps and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions import text as tx
from chatterlens.functions.sentiment import add_sentiment_score, sentiment_tag, with_sentiment
from chatterlens.functions.timefns import event_time, floor_minute, round_score
from chatterlens.operators import serving, words
from chatterlens.plans.context import JobContext
from chatterlens.sources.tables import spread

RECENT_SECONDS = 31
RECENT_MINUTES_SECONDS = 30.5 * 60


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobContext(spark, data_dir).tables.stored_comments


def _stored_text(ctx: JobContext) -> DataFrame:
    """The stored comments spread over all cores, for per-row text work."""
    return spread(ctx.tables.stored_comments)


def table_scan(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The stored comments, all twelve columns, restricted to ``topics`` when given.

    The topic filter is an ``IN`` on the community column and reaches the
    Parquet scan as a pushed filter.
    """
    stored = _stored(spark, data_dir)
    return stored.where(F.col("community").isin(list(topics))) if topics else stored


# --- text steps -------------------------------------------------------------


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_text(JobContext(spark, data_dir)).select("id", tx.strip_urls("body").alias("text"))


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_text(JobContext(spark, data_dir)).select(
        "id", tx.strip_symbols(tx.strip_urls("body")).alias("text")
    )


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_text(JobContext(spark, data_dir)).select("id", tx.clean_text("body").alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_text(JobContext(spark, data_dir)).select("id", tx.tokenize(tx.clean_text("body")).alias("tokens"))


def _without_stop_words(ctx: JobContext) -> DataFrame:
    return tx.remove_stop_words(tx.tokenize(tx.clean_text("body")), ctx.stop_words)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return _stored_text(ctx).select("id", _without_stop_words(ctx).alias("words"))


def valid_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return tx.with_content_words(_stored_text(ctx).select("id", "body"), ctx.stop_words, "words").drop("body")


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return words.explode_words(_stored_text(ctx), ctx.stop_words)


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    listed = tx.with_content_words(_stored_text(ctx).select("id", "body"), ctx.stop_words, "_words")
    return listed.select("id", tx.adjacent_pairs("_words").alias("ng2_body"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with ``cleaned_body`` filled by the tokens after stop-word removal."""
    ctx = JobContext(spark, data_dir)
    stored = _stored_text(ctx)
    return stored.withColumn("cleaned_body", _without_stop_words(ctx)).select(*stored.columns)


def bigram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return words.bigram_stats(_stored_text(ctx), ctx.stop_words)


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return words.word_stats(_stored_text(ctx), ctx.stop_words)


# --- sentiment --------------------------------------------------------------


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return add_sentiment_score(
        _stored_text(ctx).select("id", "body"), ctx.sentiment
    ).select("id", "sentiment_score")


def sentiment_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = sentiment_score(spark, data_dir)
    return scored.withColumn("sentiment_tag", sentiment_tag("sentiment_score"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tag against the lexicon tag, per community, before migrating."""
    ctx = JobContext(spark, data_dir)
    stored = with_sentiment(
        _stored_text(ctx).select(
            "community", "body", F.col("sentiment_tag").alias("stored_tag")
        ),
        ctx.sentiment,
        tag="new_tag",
    )
    return stored.groupBy("community", "stored_tag", "new_tag").agg(
        F.count(F.lit(1)).alias("counts")
    )


def rescore_stored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The migrated comments table: lexicon score and tag, real event time, tokens."""
    ctx = JobContext(spark, data_dir)
    stored = _stored_text(ctx)
    scored = with_sentiment(stored.drop("sentiment_score", "sentiment_tag"), ctx.sentiment)
    scored = tx.with_content_words(scored, ctx.stop_words, "_words", unfiltered="_cleaned")
    return scored.select(
        "id",
        "author",
        "body",
        "score",
        F.col("created").cast("long").alias("created"),
        event_time("created").alias("timestamp"),
        "community",
        "sentiment_score",
        "sentiment_tag",
        "flair",
        F.col("_cleaned").alias("cleaned_body"),
        tx.adjacent_pairs("_words").alias("ng2_body"),
    )


def repair_stored_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored display time against the time rebuilt from created."""
    stored = _stored(spark, data_dir)
    rebuilt = event_time("created")
    return stored.select(
        "id",
        F.col("created").cast("long").alias("created"),
        F.col("timestamp").alias("stored_timestamp"),
        rebuilt.alias("timestamp"),
        (F.col("timestamp") != rebuilt).alias("changed"),
    )


# --- serving figures --------------------------------------------------------


def sentiment_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.sentiment_per_second(_stored(spark, data_dir))


def tags_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.tags_per_minute(_stored(spark, data_dir))


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.tag_distribution(_stored(spark, data_dir))


def overall_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.overall_sentiment(_stored(spark, data_dir))


def total_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.total_comments(_stored(spark, data_dir))


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.distinct_authors(_stored(spark, data_dir))


def comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.comment_feed(_stored(spark, data_dir))


def recent_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.keep_recent(sentiment_per_second(spark, data_dir), RECENT_SECONDS)


def recent_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.keep_recent(tags_per_minute(spark, data_dir), RECENT_MINUTES_SECONDS)


def series_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.series_newest_first(sentiment_per_second(spark, data_dir))


def feed_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.feed_newest_first(comment_feed(spark, data_dir))


def floor_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = event_time("created")
    return _stored(spark, data_dir).select("id", t.alias("timestamp"), floor_minute(t).alias("minute"))


def round_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir).select(
        "id",
        F.col("sentiment_score").cast("double").alias("score"),
        round_score("sentiment_score").alias("rounded"),
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per watched topic, topics without comments included."""
    ctx = JobContext(spark, data_dir)
    return serving.topic_figures(ctx.tables.stored_comments, ctx.topics)


def flair_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, mean stored score and tag counts per community and parent-post flair.

    Flair (the parent post's label) is stored with every comment; grouping by
    it shows which kinds of posts draw positive or negative discussion. Null
    community and null flair form their own groups.
    """
    stored = _stored(spark, data_dir)
    return stored.groupBy("community", "flair").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"),
        *serving.tag_counts(stored),
    )


# --- the same results in DuckDB SQL, tables registered as views under their names ---

SENTIMENT_PER_SECOND_SQL = """
SELECT community, to_timestamp(created) AS "timestamp",
       avg(CAST(sentiment_score AS DOUBLE)) AS sentiment_score
FROM stored_comments
GROUP BY community, to_timestamp(created)
"""

TAGS_PER_MINUTE_SQL = """
SELECT community, date_trunc('minute', to_timestamp(created)) AS "timestamp", sentiment_tag,
       count(*) AS counts
FROM stored_comments
WHERE sentiment_tag IS NOT NULL
GROUP BY ALL
"""

TAG_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT community,
         count(*) FILTER (WHERE sentiment_tag = 'positive') AS positive,
         count(*) FILTER (WHERE sentiment_tag = 'neutral') AS neutral,
         count(*) FILTER (WHERE sentiment_tag = 'negative') AS negative
  FROM stored_comments GROUP BY community
), l AS (
  SELECT community, 'positive' AS sentiment_tag, positive AS counts, positive + neutral + negative AS total FROM c
  UNION ALL SELECT community, 'neutral', neutral, positive + neutral + negative FROM c
  UNION ALL SELECT community, 'negative', negative, positive + neutral + negative FROM c
)
SELECT community, sentiment_tag, counts,
       CASE WHEN total = 0 THEN NULL ELSE counts / total END AS share
FROM l
"""

OVERALL_SENTIMENT_SQL = """
WITH m AS (SELECT community, avg(CAST(sentiment_score AS DOUBLE)) AS mean_score
           FROM stored_comments GROUP BY community)
SELECT community, mean_score, round_even(mean_score, 2) AS shown_score,
       CASE WHEN mean_score >= 0.05 THEN 'positive' WHEN mean_score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS overall_tag
FROM m
"""

TOTAL_COMMENTS_SQL = """
SELECT community, count(*) AS comments FROM stored_comments GROUP BY community
"""

DISTINCT_AUTHORS_SQL = """
SELECT community, count(DISTINCT author) + max(CASE WHEN author IS NULL THEN 1 ELSE 0 END) AS authors
FROM stored_comments GROUP BY community
"""

COMMENT_FEED_SQL = """
SELECT id, community, body, sentiment_tag, CAST(sentiment_score AS DOUBLE) AS sentiment_score,
       author, to_timestamp(created) AS "timestamp"
FROM stored_comments
"""

RECENT_SECONDS_SQL = """
WITH s AS (""" + SENTIMENT_PER_SECOND_SQL + """),
n AS (SELECT community, max("timestamp") AS newest FROM s GROUP BY community)
SELECT s.community, s."timestamp", s.sentiment_score
FROM s JOIN n ON s.community IS NOT DISTINCT FROM n.community
WHERE s."timestamp" >= n.newest - INTERVAL 31 SECOND
"""

RECENT_MINUTES_SQL = """
WITH s AS (""" + TAGS_PER_MINUTE_SQL + """),
n AS (SELECT community, max("timestamp") AS newest FROM s GROUP BY community)
SELECT s.community, s."timestamp", s.sentiment_tag, s.counts
FROM s JOIN n ON s.community IS NOT DISTINCT FROM n.community
WHERE s."timestamp" >= n.newest - INTERVAL 1830 SECOND
"""

SERIES_NEWEST_FIRST_SQL = """
WITH s AS (""" + SENTIMENT_PER_SECOND_SQL + """)
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY "timestamp" DESC) AS pos,
       "timestamp", sentiment_score
FROM s
"""

FEED_NEWEST_FIRST_SQL = """
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY created DESC, id ASC) AS pos,
       id, body, sentiment_tag, to_timestamp(created) AS "timestamp"
FROM stored_comments
"""

FLOOR_MINUTE_SQL = """
SELECT id, to_timestamp(created) AS "timestamp", date_trunc('minute', to_timestamp(created)) AS minute
FROM stored_comments
"""

ROUND_SCORE_SQL = """
SELECT id, CAST(sentiment_score AS DOUBLE) AS score,
       round_even(CAST(sentiment_score AS DOUBLE), 2) AS rounded
FROM stored_comments
"""

REPAIR_STORED_TIMESTAMPS_SQL = """
SELECT id, CAST(created AS BIGINT) AS created, "timestamp" AS stored_timestamp,
       to_timestamp(created) AS "timestamp", "timestamp" <> to_timestamp(created) AS changed
FROM stored_comments
"""

TABLE_SCAN_SQL = "SELECT * FROM stored_comments"


def save_repaired_comments(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the comments table with the time rebuilt from created, keyed by (created, id)."""
    from chatterlens.sinks.writers import write_table

    stored = _stored(spark, data_dir)
    repaired = stored.withColumn("timestamp", event_time("created"))
    write_table(repaired.select(*stored.columns), out_path, sort_by=["created", "id"])


def save_migrated_comments(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the migrated comments table, clustered by its key (created, id)."""
    from chatterlens.sinks.writers import write_table

    write_table(rescore_stored_comments(spark, data_dir), out_path, sort_by=["created", "id"])


def save_stored_tokens(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the comments table with its cleaned_body column filled."""
    from chatterlens.sinks.writers import write_table

    write_table(stored_tokens(spark, data_dir), out_path, sort_by=["created", "id"])


FLAIR_SENTIMENT_SQL = """
SELECT community, flair, count(*) AS comments, avg(CAST(sentiment_score AS DOUBLE)) AS mean_score,
       count(*) FILTER (WHERE sentiment_tag = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_tag = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_tag = 'negative') AS negative
FROM stored_comments GROUP BY community, flair
"""

DASHBOARD_SNAPSHOT_SQL = """
WITH topics AS (
  SELECT topic FROM (
    SELECT lower(trim(topic, '""" + "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace()) + """')) AS topic
    FROM watch_topics
  ) WHERE topic <> '' GROUP BY topic
),
f AS (
  SELECT community, count(*) AS comments,
         count(DISTINCT author) + max(CASE WHEN author IS NULL THEN 1 ELSE 0 END) AS authors,
         avg(CAST(sentiment_score AS DOUBLE)) AS mean_score,
         count(*) FILTER (WHERE sentiment_tag = 'positive') AS positive,
         count(*) FILTER (WHERE sentiment_tag = 'neutral') AS neutral,
         count(*) FILTER (WHERE sentiment_tag = 'negative') AS negative
  FROM stored_comments WHERE community IN (SELECT topic FROM topics) GROUP BY community
)
SELECT t.topic AS community, coalesce(f.comments, 0) AS comments, coalesce(f.authors, 0) AS authors,
       f.mean_score, round_even(f.mean_score, 2) AS shown_score,
       CASE WHEN f.mean_score >= 0.05 THEN 'positive' WHEN f.mean_score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS overall_tag,
       coalesce(f.positive, 0) AS positive, coalesce(f.neutral, 0) AS neutral,
       coalesce(f.negative, 0) AS negative
FROM topics t LEFT JOIN f ON f.community = t.topic
"""

# ASCII white space as a regex class body, and the characters left after symbol stripping
# that can form a deletable run (line feeds and carriage returns never do).
_ASCII_WS = r" \t\n\v\f\r"
_RUN_CHARS = [chr(c) for c in range(ord("a"), ord("z") + 1)] + [chr(c) for c in range(ord("A"), ord("Z") + 1)] + [
    str(d) for d in range(10)
] + [" ", r"\t", r"\v", r"\f"]

_STRIP_URLS_EXPR = (
    "trim(regexp_replace(body, 'www\\.[^" + _ASCII_WS + "]+|https?://[^" + _ASCII_WS + "]+|[^"
    + _ASCII_WS + "]+\\.com', '', 'g'), ' ')"
)
_STRIP_SYMBOLS_EXPR = "trim(regexp_replace(" + _STRIP_URLS_EXPR + ", '[^" + _ASCII_WS + "a-zA-Z0-9]', '', 'g'), ' ')"
_STRIP_REPEATS_EXPR = (
    "trim(regexp_replace(" + _STRIP_SYMBOLS_EXPR + ", '"
    + "|".join(f"{c}{{3,}}" if c.startswith("\\") else f"[{c}]{{3,}}" for c in _RUN_CHARS)
    + "', '', 'g'), ' ')"
)

STRIP_URLS_SQL = "SELECT id, " + _STRIP_URLS_EXPR + " AS text FROM stored_comments"
STRIP_SYMBOLS_SQL = "SELECT id, " + _STRIP_SYMBOLS_EXPR + " AS text FROM stored_comments"
STRIP_REPEATS_SQL = "SELECT id, " + _STRIP_REPEATS_EXPR + " AS text FROM stored_comments"
