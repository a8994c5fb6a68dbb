"""Word statistics: occurrences and occurrence-weighted mean sentiment.

Counting explodes each comment's word list, tagged with its community and
score, and aggregates per (community, word) with partial aggregation before
the shuffle, so frequent words and hot communities are combined on each
executor first. Stored word rows merge by summing frequencies and
frequency-weighted score sums, which makes the merge associative: a merge of
merges gives the same totals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import sentiment_tag
from chatterlens.functions.text import adjacent_pairs, with_content_words

MIN_FREQUENCY = 2
TOP_K = 20


def explode_words(
    comments: DataFrame, stop_words: Iterable[str], keep: tuple[str, ...] = ("id",)
) -> DataFrame:
    """One row per word occurrence with its 1-based position and the comment's score."""
    score = F.col("sentiment_score").cast("double").alias("sentiment_score")
    words = with_content_words(comments.select(*keep, score, "body"), stop_words, "_w")
    return words.select(
        *keep,
        F.posexplode("_w").alias("pos", "word"),
        "sentiment_score",
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_occurrences(comments: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """(community, ngram, sentiment_score) per occurrence, without positions."""
    score = F.col("sentiment_score").cast("double").alias("sentiment_score")
    listed = with_content_words(comments.select("community", score, "body"), stop_words, "_w")
    return listed.select("community", "sentiment_score", F.explode("_w").alias("ngram"))


def word_stats(comments: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Occurrences and mean score of the comments using each word, per community."""
    occ = word_occurrences(comments, stop_words)
    return occ.groupBy("community", "ngram").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.avg("sentiment_score").alias("mean_sentiment"),
    )


def word_counts(comments: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Occurrences per (community, word), with no sentiment."""
    listed = with_content_words(comments.select("community", "body"), stop_words, "_w")
    occ = listed.select("community", F.explode("_w").alias("ngram"))
    return occ.groupBy("community", "ngram").agg(F.count(F.lit(1)).alias("frequency"))


def merge_word_rows(rows: DataFrame, group: tuple[str, ...] = ("community", "ngram")) -> DataFrame:
    """Sum frequencies; mean = sum(f * m over rows with a mean) / sum(f over all rows).

    Stored floats enter at their exact value (a float widens to double exactly).
    """
    f = F.col("frequency").cast("long")
    m = F.col("mean_sentiment").cast("double")
    return rows.groupBy(*group).agg(
        F.sum(f).alias("frequency"),
        F.sum(F.when(m.isNotNull(), f * m)).alias("_weighted"),
    ).select(
        *group,
        "frequency",
        F.try_divide(F.col("_weighted"), F.col("frequency").cast("double")).alias("mean_sentiment"),
    )


def min_frequency(word_rows: DataFrame, minimum: int = MIN_FREQUENCY) -> DataFrame:
    """Keep merged totals with frequency of at least ``minimum``."""
    return word_rows.where(F.col("frequency") >= minimum)


def top_k_per_group(
    rows: DataFrame, group: list[str], k: int = TOP_K, score: str = "frequency", name: str = "ngram"
) -> DataFrame:
    """The k rows with the highest ``score`` per group, ties by ``name`` ascending.

    ``row_number() <= k`` plans as a WindowGroupLimit: each task keeps only its
    k best rows per group before the shuffle, so no group sends more than k
    rows per task to its final ranking.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(name).asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def top_words(word_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k merged words per community, ranked 1..k."""
    ranked = top_k_per_group(word_rows, ["community"], k)
    return ranked.select("community", "rank", "ngram", "frequency", "mean_sentiment")


def top_words_overall(word_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k words across all communities: merged per word, frequency of 2 or more."""
    merged = min_frequency(merge_word_rows(word_rows, group=("ngram",)))
    ranked = merged.orderBy(F.col("frequency").desc(), F.col("ngram").asc()).limit(k)
    w = Window.orderBy(F.col("frequency").desc(), F.col("ngram").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "ngram", "frequency", "mean_sentiment"
    )


def word_polarity(top: DataFrame) -> DataFrame:
    """Tag each word's mean sentiment with the comment thresholds."""
    return top.withColumn("polarity", sentiment_tag("mean_sentiment"))


def bigram_stats(comments: DataFrame, stop_words: Iterable[str], minimum: int = MIN_FREQUENCY) -> DataFrame:
    """Occurrences and mean score of adjacent word pairs per community, above 1."""
    score = F.col("sentiment_score").cast("double").alias("sentiment_score")
    listed = with_content_words(comments.select("community", score, "body"), stop_words, "_words")
    pairs = listed.select(
        "community", "sentiment_score", F.explode(adjacent_pairs("_words")).alias("bigram")
    )
    stats = pairs.groupBy("community", "bigram").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.avg("sentiment_score").alias("mean_sentiment"),
    )
    return stats.where(F.col("frequency") >= minimum)
