"""Loading the message stream day by day into one lasting comments table."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.plans.context import JobContext
from chatterlens.schemas import SCORED_COMMENT_COLUMNS
from chatterlens.storage import new_folder
from chatterlens.streaming.pipeline import KEY, CommentPipeline

FIRST_DAY = date(1970, 1, 1)


def ingest_day(pipeline: CommentPipeline, messages: DataFrame, day: date) -> None:
    """Add the messages sent on one UTC day to the comments table; a day already loaded changes nothing.

    The day's number is its batch id, so the table itself records how far loading has come.
    """
    number = (day - FIRST_DAY).days
    if number in pipeline.last.changes.batch_ids():
        return
    start = datetime.combine(day, time(), timezone.utc)
    sent = F.col("timestamp")
    pipeline.process(messages.where((sent >= F.lit(start)) & (sent < F.lit(start + timedelta(days=1)))), number)


def run_log(pipeline: CommentPipeline, days: DataFrame) -> DataFrame:
    """What each day's run did to the comments table, for ``days`` (day number, messages)."""
    columns = [c for c in SCORED_COMMENT_COLUMNS if c not in KEY]
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in columns]) for side in ("old", "new"))
    added = F.col("old").isNull()
    changes = (
        pipeline.last.changes.read()
        .groupBy(F.col("batch_id").alias("day"))
        .agg(F.count_if(added).alias("added"), F.count_if(~added & ~old.eqNullSafe(new)).alias("changed"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return (
        days.join(changes, "day", "left")
        .na.fill(0, ["added", "changed"])
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("run_date"),
            "messages",
            "added",
            "changed",
            F.sum("added").over(so_far).alias("total"),
        )
    )


def daily_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """One run per day of the message table, all into the comments table in ``run_dir``; returns the log.

    With the same ``run_dir`` a later call loads only the days that are new.
    ``comments_table`` reads the finished table.
    """
    messages = spark.read.parquet(f"{data_dir.rstrip('/')}/comment_messages.parquet")
    day = F.floor(F.unix_seconds("timestamp") / 86_400).alias("day")
    days = messages.groupBy(day).agg(F.count("*").alias("messages"))
    pipeline = _pipeline(spark, data_dir, run_dir or new_folder(spark, "daily_ingest"))
    for row in days.select("day").orderBy("day").toLocalIterator():
        ingest_day(pipeline, messages, FIRST_DAY + timedelta(days=row["day"]))
    return run_log(pipeline, days)


def comments_table(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """The comments that the daily runs into ``run_dir`` have loaded so far."""
    return _pipeline(spark, data_dir, run_dir).comments()


def _pipeline(spark: SparkSession, data_dir: str, run_dir: str) -> CommentPipeline:
    ctx = JobContext(spark, data_dir)
    return CommentPipeline(spark, f"{run_dir}/state", ctx.sentiment, ctx.stop_words, ctx.topics, ("comments",))
