"""Where jobs keep what several steps or several executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The column that tells rows apart in a numbered table.
ROW = "_row"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which driver and executors must share.

    A session on a single machine may leave it unset; it then gets a
    temporary folder of its own. On a cluster a missing setting is an error,
    because each executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="chatterlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A path of its own for one run of a job; the writer creates it."""
    return f"{shared_root(spark)}/chatterlens/{job}/{uuid.uuid4().hex}"


def kept(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder, so that a lost executor or a second reader repeats no work."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def kept_by_key(df: DataFrame, key: str, parts: int) -> DataFrame:
    """The same rows, kept in ``parts`` partitions by key.

    Joins on the key bring the other side to these rows and do not shuffle
    them again. Spark forgets how rows were dealt if it plans the write
    adaptively, so that is off until they are written.
    """
    adaptive, conf = "spark.sql.adaptive.enabled", df.sparkSession.conf
    before = conf.get(adaptive)
    conf.set(adaptive, "false")
    try:
        return kept(df.repartition(parts, key))
    finally:
        conf.set(adaptive, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows as a Parquet table in the shared folder: compressed, and read by column."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, job: str) -> DataFrame:
    """The same rows, stored with a number of their own in ``ROW``, which stays the same each time they are read."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), job)
