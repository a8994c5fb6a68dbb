"""The newest half hour of every community, kept current by a running stream.

Spark keeps the sums of each community's seconds in its RocksDB state store and
hands over those that a trigger changed. A watermark lets go of seconds that no
comment can reach any more, so the state depends on how much is written within
the time allowed for delay, not on how long the stream has run. What the charts
show is a small table beside it, replaced with each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.timefns import floor_minute
from chatterlens.operators.serving import keep_recent
from chatterlens.sinks.tables import BatchPartitionedTable
from chatterlens.storage import new_folder
from chatterlens.streaming.jobs import DRAIN, EVERY_SECOND, LATE_LIMIT, enriched_stream

SECONDS_SHOWN = 31
MINUTES_SHOWN = 30.5
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEY = ["community", "timestamp", "sentiment_tag"]


class RecentSeries:
    """Per-second sentiment and per-minute tag counts up to each community's newest comment."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.run_dir = run_dir
        schema = spark.createDataFrame(
            [], "community string, timestamp timestamp, sentiment_tag string, counts long, scored long, score_sum double"
        ).schema
        self.shown = BatchPartitionedTable(spark, f"{run_dir}/shown", schema)

    def start(self, comments: DataFrame, trigger: dict | None = None, late_limit: str = LATE_LIMIT) -> StreamingQuery:
        """Follow a stream of scored comments; copies and comments later than ``late_limit`` are left out."""
        sums = (
            comments.withWatermark("timestamp", late_limit)
            .dropDuplicatesWithinWatermark(["id", "created"])
            .groupBy(*KEY)
            .agg(
                F.count(F.lit(1)).alias("counts"),
                F.count("sentiment_score").alias("scored"),
                F.sum("sentiment_score").alias("score_sum"),
            )
        )
        spark = comments.sparkSession
        before = spark.conf.get(PROVIDER)
        spark.conf.set(PROVIDER, ROCKSDB)  # a query keeps the settings that it started with
        try:
            writer = sums.writeStream.outputMode("update").foreachBatch(self._show)
            return writer.option("checkpointLocation", f"{self.run_dir}/checkpoint").trigger(**(trigger or EVERY_SECOND)).start()
        finally:
            spark.conf.set(PROVIDER, before)

    def _show(self, changed: DataFrame, batch_id: int) -> None:
        """Put the changed seconds in place of what was shown for them, and drop what is too old to be shown."""
        earlier = self.shown.latest(before=batch_id)
        kept = earlier.join(changed.select(*[F.col(c).alias(f"_{c}") for c in KEY]), self._same_key(), "left_anti")
        rows = changed.unionByName(kept)
        self.shown.write(keep_recent(rows, (MINUTES_SHOWN + 1) * 60), batch_id)

    @staticmethod
    def _same_key():
        community, timestamp, tag = (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY)
        return community & timestamp & tag

    def seconds(self) -> DataFrame:
        """Mean sentiment per community and second, for the last 31 seconds before its newest comment."""
        rows = self.shown.latest().groupBy("community", "timestamp")
        series = rows.agg(F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("sentiment_score"))
        return keep_recent(series, SECONDS_SHOWN)

    def minutes(self) -> DataFrame:
        """Comments per community, minute and tag, for the last half hour before its newest minute."""
        rows = self.shown.latest().where("sentiment_tag is not null")
        minute = floor_minute("timestamp").alias("timestamp")
        counts = rows.groupBy("community", minute, "sentiment_tag").agg(F.sum("counts").alias("counts"))
        return keep_recent(counts, MINUTES_SHOWN * 60)


def _drained(spark: SparkSession, data_dir: str, job: str) -> RecentSeries:
    recent = RecentSeries(spark, new_folder(spark, job))
    recent.start(enriched_stream(spark, data_dir), DRAIN).awaitTermination()
    return recent


def stream_recent_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last seconds of each watched community's sentiment once the message stream is drained."""
    return _drained(spark, data_dir, "stream_recent_seconds").seconds()


def stream_recent_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last half hour of each watched community's tag counts once the message stream is drained."""
    return _drained(spark, data_dir, "stream_recent_minutes").minutes()
