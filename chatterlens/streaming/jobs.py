"""Streaming jobs over the message table read as a stream.

Each job reads ``comment_messages`` from a data folder as a file stream,
drains it with an ``availableNow`` trigger and returns what its sink holds.
In production the same pipeline reads the Kafka topic
(``sources.messages.kafka_message_stream``) with a processing-time trigger.
State and checkpoints go to a fresh folder under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.text import with_content_words
from chatterlens.operators.words import MIN_FREQUENCY
from chatterlens.plans.context import JobContext
from chatterlens.plans.dashboard import all_panels, panel_tables
from chatterlens.plans.ingest import enrich
from chatterlens.schemas import SCORED_COMMENT_COLUMNS
from chatterlens.sinks.tables import BatchPartitionedTable
from chatterlens.sources import messages as msg
from chatterlens.sources.tables import table_path
from chatterlens.storage import new_folder, stored
from chatterlens.streaming.pipeline import CommentPipeline, print_batch

MESSAGE_TABLE = "comment_messages"
DRAIN = {"availableNow": True}
EVERY_SECOND = {"processingTime": "1 second"}
STOPPED = "stopped inside a micro-batch"


new_run_dir = new_folder


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message table of a data folder, read as a stream, be it one file or a folder of files.

    A stream refuses the path of a single file, but takes a pattern that matches it.
    """
    folder, name = table_path(data_dir, MESSAGE_TABLE).rsplit("/", 1)
    return msg.file_message_stream(spark, f"{folder}/{{{name}}}", max_files_per_trigger=max_files_per_trigger)


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    outputs: tuple[str, ...],
    job: str,
    watched_only: bool = True,
    messages: DataFrame | None = None,
    run_dir: str | None = None,
    trigger: dict | None = None,
    stop_in_batch: int | None = None,
    console: bool = False,
) -> CommentPipeline:
    """Run the comment pipeline over the message stream until it is drained.

    ``stop_in_batch`` ends the run inside that micro-batch, after its outputs
    are written and before the stream records it, as a lost driver would.
    """
    ctx = JobContext(spark, data_dir)
    run_dir = run_dir or new_run_dir(spark, job)
    pipeline = CommentPipeline(
        spark,
        f"{run_dir}/state",
        ctx.sentiment,
        ctx.stop_words,
        ctx.topics if watched_only else None,
        outputs,
        console=console,
    )
    stream = messages if messages is not None else message_stream(spark, data_dir)
    if stop_in_batch is None:
        pipeline.start(stream, f"{run_dir}/checkpoint", trigger or DRAIN).awaitTermination()
        return pipeline

    def process(batch: DataFrame, batch_id: int) -> None:
        pipeline.process(batch, batch_id)
        if batch_id == stop_in_batch:
            raise InterruptedError(STOPPED)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{run_dir}/checkpoint")
    try:
        writer.trigger(**(trigger or DRAIN)).start().awaitTermination()
    except StreamingQueryException as error:
        if STOPPED not in str(error):
            raise
    return pipeline


class LiveComments:
    """A comment stream that keeps running while its outputs are read.

    Every trigger commits what its messages change, and each read below takes
    what is committed at that moment. The state lies in ``run_dir``; a later
    start with the same folder goes on where this one ended.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_dir: str,
        outputs: tuple[str, ...] = ("comments", "words", "metrics"),
        trigger: dict | None = None,
        messages: DataFrame | None = None,
    ):
        ctx = JobContext(spark, data_dir)
        self.topics = ctx.topics
        self.pipeline = CommentPipeline(spark, f"{run_dir}/state", ctx.sentiment, ctx.stop_words, ctx.topics, outputs)
        stream = messages if messages is not None else message_stream(spark, data_dir)
        self.query = self.pipeline.start(stream, f"{run_dir}/checkpoint", trigger or EVERY_SECOND)

    def figures(self) -> DataFrame:
        """Headline figures of each community that has comments so far; needs the output ``metrics``."""
        return self._running().headline()

    def panels(self) -> DataFrame:
        """All dashboard panels of the watched topics; needs the outputs ``comments`` and ``words``."""
        pipeline = self._running()
        comments = stored(pipeline.comments(), "live_dashboard")  # most panels read it
        return all_panels(panel_tables(comments, pipeline.word_table(), self.topics))

    def _running(self) -> CommentPipeline:
        if error := self.query.exception():
            raise error
        return self.pipeline

    def drain(self) -> LiveComments:
        """Wait until a stream with an ``availableNow`` trigger has ended; an error in any output is raised here."""
        self.query.awaitTermination()
        return self

    def stop(self) -> None:
        self.query.stop()


# --- stateless ----------------------------------------------------------------


def _drained(df: DataFrame, run_dir: str, mode: str = "append") -> DataFrame:
    """What the stream delivers until it is drained; an empty table where no message has arrived."""
    out = f"{run_dir}/out"
    query = (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .outputMode(mode)
        .trigger(**DRAIN)
        .start()
    )
    query.awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(out)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message in its envelope, unchanged, as the stream delivers it."""
    run_dir = new_run_dir(spark, "stream_source")
    return _drained(message_stream(spark, data_dir), run_dir)


def enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched messages scored and tagged, one row per message, no state."""
    ctx = JobContext(spark, data_dir)
    decoded = msg.decode_messages(message_stream(spark, data_dir), keep=("partition", "offset"))
    kept = msg.keep_topics(decoded, ctx.topics)
    return enrich(kept, ctx).select("partition", "offset", *SCORED_COMMENT_COLUMNS)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_enrich")
    return _drained(enriched_stream(spark, data_dir), run_dir)


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every scored comment of each micro-batch; returns the rows as printed."""
    run_dir = new_run_dir(spark, "console_sink")
    enriched = enriched_stream(spark, data_dir)
    printed = BatchPartitionedTable(spark, f"{run_dir}/printed", enriched.schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        printed.write(batch, batch_id)
        print_batch(printed.read(only=batch_id).drop("batch_id"), batch_id)

    writer = enriched.writeStream.foreachBatch(process).option("checkpointLocation", f"{run_dir}/checkpoint")
    writer.trigger(**DRAIN).start().awaitTermination()
    return printed.read().drop("batch_id")


# --- keyed comments and word totals ------------------------------------------


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed comments table built from the message stream; prints each micro-batch."""
    return run_pipeline(
        spark, data_dir, ("comments",), "ingest_comments", console=True
    ).comments()


def comments_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the keyed comments sink after draining the stream."""
    return run_pipeline(spark, data_dir, ("comments",), "comments_sink").comments()


def maintain_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals per watched community, every count stored."""
    return run_pipeline(spark, data_dir, ("words",), "maintain_word_table").word_table()


def word_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest committed word snapshot after draining the stream."""
    return run_pipeline(spark, data_dir, ("words",), "word_snapshot_sink").word_table()


def stream_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals as shown: from a word's second occurrence on."""
    table = run_pipeline(spark, data_dir, ("words",), "stream_word_stats").word_table()
    return table.where(F.col("frequency") >= MIN_FREQUENCY)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First message per comment key, all communities."""
    return run_pipeline(
        spark, data_dir, ("dedup",), "stream_dedup", watched_only=False
    ).first_copies()


def stream_metrics(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Headline figures per community, maintained from the keyed comments, once the stream is drained.

    ``LiveComments`` keeps them current, each second unless told otherwise.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_metrics")
    return LiveComments(spark, data_dir, run_dir, ("metrics",), DRAIN).drain().figures()


def stream_tags_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline(spark, data_dir, ("series",), "stream_tags_per_minute").per_minute()


def stream_sentiment_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline(spark, data_dir, ("series",), "stream_sentiment_per_second").per_second()


def multi_topic_report(pipeline: CommentPipeline, topics: DataFrame) -> DataFrame:
    """Per topic: comment rows, word rows, and word rows shown (frequency of 2+)."""
    comments = pipeline.comments().groupBy("community").agg(F.count(F.lit(1)).alias("comments"))
    table = pipeline.word_table().groupBy("community").agg(
        F.count(F.lit(1)).alias("words"),
        F.count_if(F.col("frequency") >= MIN_FREQUENCY).alias("scored_words"),
    )
    out = topics.join(comments, topics["topic"] == comments["community"], "left").drop("community")
    out = out.join(table, out["topic"] == table["community"], "left").drop("community")
    return out.select(
        "topic",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("comments", "words", "scored_words")],
    )


def stream_multi_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and words for every watched topic from one read of the stream."""
    pipeline = run_pipeline(spark, data_dir, ("comments", "words"), "stream_multi_topic")
    return multi_topic_report(pipeline, JobContext(spark, data_dir).topics)


def live_dashboard(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the whole service until the stream is drained, and return the panels as they then stand.

    One read of the stream keeps both tables. An error in any output ends the
    query and is raised here. With the same ``run_dir`` the next start
    continues from the checkpoint. To read the panels while the stream runs
    on, start ``LiveComments``.
    """
    run_dir = run_dir or new_run_dir(spark, "live_dashboard")
    return LiveComments(spark, data_dir, run_dir, ("comments", "words"), DRAIN).drain().panels()


def resume_comment_streams(
    spark: SparkSession, data_dir: str, messages_folder: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Run the comment and word streams, stop them, restart from the checkpoints, drain.

    ``messages_folder`` holds envelope files read as a stream, a few files
    per micro-batch. The first run stops inside its second micro-batch, with
    later files unread; the second replays that batch and drains the folder. The
    comments table read back afterwards is returned; the word table sits in
    the same state folder.
    """
    run_dir = new_run_dir(spark, "stream_resume")

    def stream() -> DataFrame:
        return msg.file_message_stream(spark, messages_folder, max_files_per_trigger=max_files_per_trigger)

    outputs = ("comments", "words")
    run_pipeline(spark, data_dir, outputs, "stream_resume", messages=stream(), run_dir=run_dir,
                 stop_in_batch=1)
    resumed = run_pipeline(spark, data_dir, outputs, "stream_resume", messages=stream(), run_dir=run_dir)
    return resumed.comments()


# --- native watermarked state -------------------------------------------------

WORD_WINDOW = "1 hour"
LATE_LIMIT = "2 hours"
RESEND_LIMIT = "3 hours"


def watermarked_word_stats(spark: SparkSession, data_dir: str, window: str = WORD_WINDOW,
                           late_limit: str = LATE_LIMIT) -> DataFrame:
    """Hourly word totals per watched community with bounded state.

    Event time carries a watermark: comments more than ``late_limit`` behind
    the newest event time are dropped, and windows older than the watermark
    leave the state store. Copies are dropped within the watermark.
    """
    ctx = JobContext(spark, data_dir)
    enriched = enriched_stream(spark, data_dir)
    words = (
        enriched.withWatermark("timestamp", late_limit)
        .dropDuplicatesWithinWatermark(["id", "created"])
        .transform(with_content_words, ctx.stop_words, "_words")
        .select("community", "timestamp", "sentiment_score", F.explode("_words").alias("ngram"))
        .groupBy(F.window("timestamp", window).alias("window"), "community", "ngram")
        .agg(F.count(F.lit(1)).alias("frequency"), F.avg("sentiment_score").alias("mean_sentiment"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "community",
            "ngram",
            "frequency",
            "mean_sentiment",
        )
    )
    run_dir = new_run_dir(spark, "watermarked_word_stats")
    # Each micro-batch hands over the totals that it changed, so windows still open show up too.
    totals = BatchPartitionedTable(spark, f"{run_dir}/totals", words.schema)
    writer = words.writeStream.foreachBatch(totals.write).outputMode("update")
    writer.option("checkpointLocation", f"{run_dir}/checkpoint").trigger(**DRAIN).start().awaitTermination()
    key = ["window_start", "window_end", "community", "ngram"]
    latest = totals.read().groupBy(*key).agg(F.max_by(F.struct("frequency", "mean_sentiment"), "batch_id").alias("t"))
    return latest.select(*key, "t.*")


def watermarked_dedup(spark: SparkSession, data_dir: str, resend_limit: str = RESEND_LIMIT) -> DataFrame:
    """Drop re-sent copies seen within ``resend_limit`` of send time; state stays bounded."""
    decoded = msg.decode_messages(message_stream(spark, data_dir), keep=("partition", "offset", "timestamp"))
    kept = (
        decoded.where(F.col("id").isNotNull() & F.col("created").isNotNull())
        .withWatermark("timestamp", resend_limit)
        .dropDuplicatesWithinWatermark(["id", "created"])
    )
    run_dir = new_run_dir(spark, "watermarked_dedup")
    return _drained(kept, run_dir)
