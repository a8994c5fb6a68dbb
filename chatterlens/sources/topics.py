"""Watched topics: turning raw community requests into the list of topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import WHITESPACE_RUN

_EDGE_WHITESPACE = f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$"


def normalise_topic(topic: Column | str) -> Column:
    """Strip surrounding white space (Unicode included) and lower-case."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.lower(F.regexp_replace(t, _EDGE_WHITESPACE, ""))


def topic_requests(watch_topics: DataFrame) -> DataFrame:
    """One row per non-blank normalised topic, with its first request and count."""
    return (
        watch_topics.select(normalise_topic("topic").alias("topic"), "requested_at")
        .where(F.col("topic").isNotNull() & (F.col("topic") != ""))
        .groupBy("topic")
        .agg(
            F.min("requested_at").alias("first_requested_at"),
            F.count(F.lit(1)).alias("requests"),
        )
    )
