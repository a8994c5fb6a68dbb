"""The comment pipeline on a message stream: keyed comments, word totals, figures.

One read of the message stream feeds every output. Each micro-batch is
decoded, filtered to the watched communities and scored once; then the
keyed comments table (last copy per key), the first-copy log that word
totals count, and the summaries over them are updated from that batch.
State lives in a folder under the session's checkpoint directory, next to
the streaming checkpoint, so a restart continues where the last committed
micro-batch ended.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.functions.sentiment import SentimentModel, with_sentiment
from chatterlens.functions.text import with_content_words
from chatterlens.functions.timefns import event_time, floor_minute
from chatterlens.operators.dedup import with_key
from chatterlens.schemas import SCORED_COMMENT_COLUMNS
from chatterlens.sources import messages as msg
from chatterlens.sources.tables import dealt
from chatterlens.streaming.incremental import KeyedChangeLog, Summary, score_units

KEY = ["id", "created"]
VERSION = ["sent_at", "partition", "offset"]

ROW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("community", T.StringType()),
        T.StructField("flair", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_tag", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

OUTPUTS = ("comments", "metrics", "series", "words", "dedup")


def _long_schema(groups: list[T.StructField], measures: list[str]) -> T.StructType:
    return T.StructType(groups + [T.StructField(m, T.LongType()) for m in measures])


def _str(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _ts(name: str) -> T.StructField:
    return T.StructField(name, T.TimestampType())


def word_summary(stop_words: Iterable[str]) -> Summary:
    words = list(stop_words)

    def contributions(rows: DataFrame) -> DataFrame:
        listed = with_content_words(rows.select("community", "body", "sentiment_score"), words, "_words")
        occ = listed.select("community", F.explode("_words").alias("ngram"), "sentiment_score")
        return occ.select(
            "community",
            "ngram",
            F.lit(1).cast("long").alias("frequency"),
            score_units(F.col("sentiment_score")).alias("score_units"),
            F.col("sentiment_score").isNotNull().cast("long").alias("scored"),
        )

    measures = ["frequency", "score_units", "scored"]
    return Summary(
        "words", ["community", "ngram"], measures, contributions, "frequency",
        _long_schema([_str("community"), _str("ngram")], measures),
    )


def metrics_summary() -> Summary:
    measures = ["comments", "score_units", "scored", "positive", "neutral", "negative"]

    def contributions(rows: DataFrame) -> DataFrame:
        return rows.select(
            "community",
            F.lit(1).cast("long").alias("comments"),
            F.coalesce(score_units(F.col("sentiment_score")), F.lit(0)).alias("score_units"),
            F.col("sentiment_score").isNotNull().cast("long").alias("scored"),
            *[(F.col("sentiment_tag") == t).cast("long").alias(t) for t in ("positive", "neutral", "negative")],
        )

    return Summary("metrics", ["community"], measures, contributions, "comments",
                   _long_schema([_str("community")], measures))


def authors_summary() -> Summary:
    def contributions(rows: DataFrame) -> DataFrame:
        return rows.select("community", "author", F.lit(1).cast("long").alias("comments"))

    return Summary("authors", ["community", "author"], ["comments"], contributions, "comments",
                   _long_schema([_str("community"), _str("author")], ["comments"]))


def seconds_summary() -> Summary:
    measures = ["comments", "score_units", "scored"]

    def contributions(rows: DataFrame) -> DataFrame:
        return rows.select(
            "community",
            "timestamp",
            F.lit(1).cast("long").alias("comments"),
            F.coalesce(score_units(F.col("sentiment_score")), F.lit(0)).alias("score_units"),
            F.col("sentiment_score").isNotNull().cast("long").alias("scored"),
        )

    return Summary("seconds", ["community", "timestamp"], measures, contributions, "comments",
                   _long_schema([_str("community"), _ts("timestamp")], measures))


def minutes_summary() -> Summary:
    def contributions(rows: DataFrame) -> DataFrame:
        return rows.select(
            "community",
            floor_minute("timestamp").alias("minute"),
            "sentiment_tag",
            F.lit(1).cast("long").alias("counts"),
        )

    return Summary("minutes", ["community", "minute", "sentiment_tag"], ["counts"], contributions,
                   "counts", _long_schema([_str("community"), _ts("minute"), _str("sentiment_tag")], ["counts"]))


def _mean(units: str = "score_units", scored: str = "scored"):
    return F.try_divide(F.col(units).cast("double") / F.lit(10_000.0), F.col(scored))


def print_batch(rows: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch as JSON from the task that holds it, and here how many there were."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in batch.column("line").to_pylist():
                sys.stdout.write(f"{line}\n")  # at once, since tasks share the output
                sys.stdout.flush()
            yield pa.record_batch([pa.array([batch.num_rows])], names=["printed"])

    lines = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    printed = lines.mapInArrow(show, "printed long").agg(F.sum("printed")).first()[0]
    print(f"Batch {batch_id}: {printed or 0} comments")


class CommentPipeline:
    """State and per-batch processing of the comment outputs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sentiment: SentimentModel,
        stop_words: Iterable[str],
        topics: DataFrame | None,
        outputs: Iterable[str] = ("comments", "words"),
        compact_every: int = 100,
        console: bool = False,
    ):
        self.spark = spark
        self.console = console
        self.root = root
        self.sentiment = sentiment
        self.topics = topics
        self.outputs = set(outputs)
        unknown = self.outputs - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.last = KeyedChangeLog(spark, f"{root}/last", ROW_SCHEMA, KEY, VERSION, keep="last",
                                   compact_every=compact_every)
        self.first = KeyedChangeLog(spark, f"{root}/first", ROW_SCHEMA, KEY, VERSION, keep="first",
                                    compact_every=compact_every)
        self.words = word_summary(stop_words).bind(spark, f"{root}/first", compact_every)
        self.metrics = metrics_summary().bind(spark, f"{root}/last", compact_every)
        self.authors = authors_summary().bind(spark, f"{root}/last", compact_every)
        self.seconds = seconds_summary().bind(spark, f"{root}/last", compact_every)
        self.minutes = minutes_summary().bind(spark, f"{root}/last", compact_every)

    # --- per micro-batch ---------------------------------------------------

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Decode, keep watched communities and comment keys, add event time and score."""
        decoded = msg.decode_messages(messages, keep=("partition", "offset", "timestamp"))
        decoded = decoded.withColumnRenamed("timestamp", "sent_at")
        if self.topics is not None:
            decoded = msg.keep_topics(decoded, self.topics)
        rows = with_key(decoded).withColumn("timestamp", event_time("created"))
        return with_sentiment(rows, self.sentiment).select(*ROW_SCHEMA.fieldNames())

    def process(self, messages: DataFrame, batch_id: int) -> None:
        # A micro-batch does not tell how its rows lie in its partitions; most may be empty.
        rows = self.prepare(dealt(messages)).persist()
        try:
            if self.console:
                print_batch(rows.select(*SCORED_COMMENT_COLUMNS), batch_id)
            if self.outputs & {"comments", "metrics", "series"}:
                changes = self.last.record(rows, batch_id)
                if "metrics" in self.outputs:
                    self.metrics.apply(changes, KEY, batch_id)
                    self.authors.apply(changes, KEY, batch_id)
                if "series" in self.outputs:
                    self.seconds.apply(changes, KEY, batch_id)
                    self.minutes.apply(changes, KEY, batch_id)
            if self.outputs & {"words", "dedup"}:
                changes = self.first.record(rows, batch_id)
                if "words" in self.outputs:
                    self.words.apply(changes, KEY, batch_id)
        finally:
            rows.unpersist()

    # --- reading the outputs -------------------------------------------------

    def comments(self) -> DataFrame:
        """The keyed comments table: last message per (id, created), scored."""
        return self.last.table().select(*SCORED_COMMENT_COLUMNS)

    def first_copies(self) -> DataFrame:
        """First message per (id, created), with its position on the topic."""
        return self.first.table().select(
            "id", "created", "partition", "offset", "author", "body", "score", "community", "flair"
        )

    def word_table(self) -> DataFrame:
        """Running word totals: every (community, word) count, with mean score."""
        return self.words.read().select(
            "community", "ngram", "frequency", _mean().alias("mean_sentiment")
        )

    def headline(self) -> DataFrame:
        m = self.metrics.read()
        a = self.authors.read().groupBy("community").agg(F.count(F.lit(1)).alias("authors"))
        a = a.withColumnRenamed("community", "_c")
        j = m.join(a, m["community"].eqNullSafe(F.col("_c")), "left")
        return j.select(
            "community",
            "comments",
            F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
            _mean().alias("mean_score"),
            "positive",
            "neutral",
            "negative",
        )

    def per_second(self) -> DataFrame:
        return self.seconds.read().select(
            "community", "timestamp", _mean().alias("sentiment_score")
        )

    def per_minute(self) -> DataFrame:
        return self.minutes.read().select("community", "minute", "sentiment_tag", "counts")

    # --- running --------------------------------------------------------------

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None, name: str | None = None):
        """Start the streaming query; ``trigger`` as for ``DataStreamWriter.trigger``."""
        writer = (
            messages.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"}))
        )
        if name:
            writer = writer.queryName(name)
        return writer.start()

