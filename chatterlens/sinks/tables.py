"""Batch-id partitioned Parquet tables for idempotent streaming sinks.

Each micro-batch writes one partition ``<column>=<batch id>`` with dynamic
partition overwrite: Spark stages the files and moves the partition in place
when the write commits. A marker then records the batch id, for empty batches
too. A replayed batch that has its marker changes nothing; one without it
replaces what an interrupted attempt left, which no reader has seen. Readers
select partitions by a range of batch ids, which Spark prunes at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def listing(spark: SparkSession, root: str) -> list[str]:
    """Names of the entries directly under ``root`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


class BatchPartitionedTable:
    """A Parquet table with one partition per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, column: str = "batch_id"):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.column = column

    def write(
        self, df: DataFrame, batch_id: int, sort_by: list[str] | None = None, replace: bool = False
    ) -> None:
        """Commit a batch; one that is committed already stays as it is, unless ``replace`` is set."""
        if not replace and batch_id in self.batch_ids():
            return
        out = df.select(*self.schema.fieldNames()).withColumn(self.column, F.lit(int(batch_id)))
        if sort_by:
            # Clustering each batch by a column keeps row-group statistics tight.
            out = out.sortWithinPartitions(*sort_by)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.column)
            .parquet(self.root)
        )
        # An empty batch leaves no partition, so each commit also gets a marker.
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{int(batch_id)}")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        marker.getFileSystem(conf).create(marker, True).close()

    def batch_ids(self) -> list[int]:
        """Committed batches, empty ones included."""
        return sorted(int(name) for name in listing(self.spark, f"{self.root}/_commits") if name.isdigit())

    def read(self, before: int | None = None, only: int | None = None) -> DataFrame:
        """Rows of committed batches (all, those below ``before``, or just ``only``)."""
        ids = self.batch_ids()
        if before is not None:
            ids = [i for i in ids if i < before]
        if only is not None:
            ids = [i for i in ids if i == only]
        return self._with_ids(ids)

    def _with_ids(self, ids: list[int]) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField(self.column, T.LongType())])
        if not ids:
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.root)
        return df.where(F.col(self.column).between(ids[0], ids[-1])).select(*full.fieldNames())

    def latest(self, before: int | None = None) -> DataFrame:
        """Rows of the newest committed batch (below ``before`` when given)."""
        ids = self.batch_ids()
        if before is not None:
            ids = [i for i in ids if i < before]
        return self._with_ids(ids[-1:]).drop(self.column)
