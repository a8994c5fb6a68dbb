"""Comment objects from the forum API: flattening and publishing as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.schemas import COMMENT_FIELDS


def flatten_raw(dumps: DataFrame) -> DataFrame:
    """Nested API comments to the seven comment fields.

    ``created`` is truncated toward zero to whole seconds and the community
    display name is lower-cased (Unicode rules, no trimming).
    """
    return dumps.select(
        "id",
        F.col("author.name").alias("author"),
        "body",
        "score",
        F.col("created").cast("long").alias("created"),
        F.lower(F.col("community.display_name")).alias("community"),
        F.col("submission.link_flair_text").alias("flair"),
    )


def encode_payload(fields: list[str] | None = None) -> Column:
    """One JSON object with the seven fields in order, nulls written as null."""
    names = fields or COMMENT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def to_envelope(comments: DataFrame, topic: str = "comments") -> DataFrame:
    """Key-less Kafka records (value, topic) for publishing comments as messages."""
    return comments.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_payload(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_kafka(comments: DataFrame, servers: str, topic: str = "comments") -> None:
    """Publish comments to the topic without a message key (needs the Kafka connector)."""
    (
        to_envelope(comments, topic)
        .select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(comments: DataFrame, folder: str, topic: str = "comments") -> None:
    """Write comments as key-less message rows into a message folder (Parquet).

    Each call adds new files, which a file message stream picks up in order.
    """
    to_envelope(comments, topic).write.mode("append").parquet(folder)
