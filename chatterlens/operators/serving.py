"""Dashboard figures over a scored comments table.

Every figure groups by community (null forming its own group) and is a
single hash aggregation with map-side partial aggregation, so a hot
community is pre-aggregated on every executor before the shuffle. Time is
always derived from ``created``, never from a stored display timestamp.
Ordering figures number the rows of each slice of time on their own, so a hot
community is split over many tasks, and anchored filters join a small
per-community maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.ranking import number_by_time

from chatterlens.functions.sentiment import sentiment_tag
from chatterlens.functions.timefns import event_time, floor_minute, round_score

TAGS = ("positive", "neutral", "negative")


def _score(df: DataFrame, col: str = "sentiment_score"):
    return F.col(col).cast("double")


def sentiment_per_second(comments: DataFrame) -> DataFrame:
    """Mean of non-null scores per community and second; empty seconds are absent."""
    return (
        comments.withColumn("timestamp", event_time("created"))
        .groupBy("community", "timestamp")
        .agg(F.avg(_score(comments)).alias("sentiment_score"))
    )


def tags_per_minute(comments: DataFrame) -> DataFrame:
    """Comments per community, minute and stored tag, in long form; no zero rows."""
    return (
        comments.where(F.col("sentiment_tag").isNotNull())
        .withColumn("timestamp", floor_minute(event_time("created")))
        .groupBy("community", "timestamp", "sentiment_tag")
        .agg(F.count(F.lit(1)).alias("counts"))
    )


def tag_counts(comments: DataFrame, tag_col: str = "sentiment_tag") -> list:
    """Aggregate expressions counting each of the three tags (zeros included)."""
    return [F.count_if(F.col(tag_col) == t).alias(t) for t in TAGS]


def tag_distribution(comments: DataFrame) -> DataFrame:
    """Counts and shares of the three tags per community, zeros included."""
    wide = comments.groupBy("community").agg(*tag_counts(comments))
    total = F.col("positive") + F.col("neutral") + F.col("negative")
    long = wide.select(
        "community",
        total.alias("_total"),
        F.explode(
            F.array(
                *[F.struct(F.lit(t).alias("sentiment_tag"), F.col(t).alias("counts")) for t in TAGS]
            )
        ).alias("_t"),
    )
    return long.select(
        "community",
        F.col("_t.sentiment_tag").alias("sentiment_tag"),
        F.col("_t.counts").alias("counts"),
        F.try_divide(F.col("_t.counts").cast("double"), F.col("_total")).alias("share"),
    )


def overall_sentiment(comments: DataFrame) -> DataFrame:
    """Mean score, its display rounding and the tag of the unrounded mean."""
    mean = comments.groupBy("community").agg(F.avg(_score(comments)).alias("mean_score"))
    return mean.select(
        "community",
        "mean_score",
        round_score("mean_score").alias("shown_score"),
        sentiment_tag("mean_score").alias("overall_tag"),
    )


def total_comments(comments: DataFrame) -> DataFrame:
    return comments.groupBy("community").agg(F.count(F.lit(1)).alias("comments"))


def distinct_authors(comments: DataFrame) -> DataFrame:
    """Exact distinct authors per community; a null author counts as one value.

    Counting distinct pairs is done as two aggregations: first distinct
    (community, author) pairs, then a count per community. Both are hash
    aggregations with partial aggregation, so a hot community is spread
    over all tasks before its final count.
    """
    pairs = comments.select("community", "author").distinct()
    return pairs.groupBy("community").agg(F.count(F.lit(1)).alias("authors"))


def comment_feed(comments: DataFrame) -> DataFrame:
    """Text, tag, score, author and event time of each comment."""
    return comments.select(
        "id",
        "community",
        "body",
        "sentiment_tag",
        _score(comments).alias("sentiment_score"),
        "author",
        event_time("created").alias("timestamp"),
    )


def _newest_first(df: DataFrame, *tie_break: str) -> DataFrame:
    return number_by_time(df, "community", ties=tie_break)


def series_newest_first(series: DataFrame) -> DataFrame:
    """Number each community's per-second series newest first."""
    return _newest_first(series).select("community", "pos", "timestamp", "sentiment_score")


def feed_newest_first(feed: DataFrame) -> DataFrame:
    """Number each community's feed newest first, ties by id, with no limit."""
    return _newest_first(feed, "id").select(
        "community", "pos", "id", "body", "sentiment_tag", "timestamp"
    )


def keep_recent(series: DataFrame, seconds: float, time_col: str = "timestamp") -> DataFrame:
    """Rows at or after the community's newest time minus ``seconds``.

    Anchored on the data, not the clock. The newest time per community is a
    small aggregate joined back on the community (null-safe).
    """
    newest = series.groupBy("community").agg(F.max(time_col).alias("_newest"))
    joined = series.join(
        newest.withColumnRenamed("community", "_c"),
        series["community"].eqNullSafe(F.col("_c")),
    )
    cutoff = F.unix_micros("_newest") - F.lit(int(round(seconds * 1_000_000)))
    return joined.where(F.unix_micros(time_col) >= cutoff).select(*series.columns)


def headline_figures(comments: DataFrame) -> DataFrame:
    """Comments, authors, mean score and tag counts per community in one pass.

    Distinct authors come from a separate pair aggregation joined back, so
    no group ever holds a community's full author set.
    """
    main = comments.groupBy("community").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(_score(comments)).alias("mean_score"),
        *tag_counts(comments),
    )
    authors = distinct_authors(comments).withColumnRenamed("community", "_c")
    return main.join(authors, main["community"].eqNullSafe(F.col("_c")), "left").select(
        "community", "comments", "authors", "mean_score", *TAGS
    )


def topic_figures(comments: DataFrame, topics: DataFrame) -> DataFrame:
    """Headline figures for every row of ``topics`` (topic); zeros where a topic has no comments."""
    watched = comments.join(topics.select(F.col("topic").alias("community")), "community", "left_semi")
    figures = headline_figures(watched)
    joined = topics.join(figures, topics["topic"] == figures["community"], "left")
    return joined.select(
        F.col("topic").alias("community"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
        "mean_score",
        round_score("mean_score").alias("shown_score"),
        sentiment_tag("mean_score").alias("overall_tag"),
        *[F.coalesce(t, F.lit(0)).cast("long").alias(t) for t in TAGS],
    )
