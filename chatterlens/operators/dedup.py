"""Resolving repeated messages of one comment.

A comment is keyed by (id, created). Re-sent messages repeat a key; a keyed
table keeps the last write, while word counting keeps the first message.
The message order is (timestamp, partition, offset). Both resolutions are a
single aggregation keyed on the comment, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["id", "created"]
VERSION = ["timestamp", "partition", "offset"]


def _pick(df: DataFrame, key: list[str], version: list[str], latest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in key]
    chooser = F.max_by if latest else F.min_by
    picked = df.groupBy(*key).agg(
        chooser(F.struct(*others), F.struct(*version)).alias("_w")
    )
    return picked.select(*key, *[F.col("_w")[c].alias(c) for c in others])


def latest_per_key(df: DataFrame, key: list[str] = KEY, version: list[str] = VERSION) -> DataFrame:
    """One row per key: the copy with the greatest version, as a keyed upsert leaves it."""
    return _pick(df, key, version, latest=True)


def first_per_key(df: DataFrame, key: list[str] = KEY, version: list[str] = VERSION) -> DataFrame:
    """One row per key: the copy with the smallest version, the first message received."""
    return _pick(df, key, version, latest=False)


def with_key(df: DataFrame) -> DataFrame:
    """Drop rows that cannot form a comment key."""
    return df.where(F.col("id").isNotNull() & F.col("created").isNotNull())


def duplicate_messages(decoded: DataFrame) -> DataFrame:
    """Keys carried by two or more messages, with copy and payload counts.

    ``decoded`` holds the key, the message ``timestamp`` and its raw ``value``.
    The payload count hashes the bytes (xxhash64 plus length) so that the
    distinct count does not carry whole payloads through the shuffle.
    """
    fingerprint = F.struct(F.xxhash64("value"), F.length("value"), F.hash("value"))
    return (
        with_key(decoded)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(fingerprint).alias("distinct_payloads"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )
