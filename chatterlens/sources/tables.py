"""Access to the comment tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "comment_messages",
    "comment_dumps",
    "stored_comments",
    "word_tallies",
    "lexicon",
    "modifiers",
    "watch_topics",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables every job decodes or scores, worth spreading over all cores.
TEXT_TABLES = ("comment_messages", "comment_dumps")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if name in TEXT_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that has fewer partitions or files than the cluster has cores.

    Text work (decoding, cleaning, scoring) is per-row CPU. A table stored as
    one large row group would otherwise run it in a single task, even where
    the file is split: all but one of the splits are empty. Inputs that already span many files keep their partitioning, so no shuffle is added
    at scale. Filters and column pruning still reach the scan below the
    repartition.
    """
    pieces = df.rdd.getNumPartitions()
    if min(pieces, len(df.inputFiles()) or pieces) < df.sparkSession.sparkContext.defaultParallelism:
        return dealt(df)
    return df


def dealt(df: DataFrame) -> DataFrame:
    """The rows in equal parts, at least one for each core."""
    return df.repartition(max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism))


class Tables:
    """Lazy accessors for the tables in one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
