"""Writing job results as tables.

Results go to a new location given by the caller; the input tables are never
overwritten in place. Versioned writes put each version in its own
partition with dynamic partition overwrite, so rerunning a version replaces
only that version and readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.sinks.tables import BatchPartitionedTable
from chatterlens.schemas import STORED_COMMENTS_DDL


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet, clustered by ``sort_by`` inside each file."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write one version of a table; writing the same version again replaces it."""
    table = BatchPartitionedTable(df.sparkSession, root, df.schema, column="version")
    table.write(df, version, replace=True)


def read_newest_version(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame | None:
    """The newest version (below ``before`` when given), or None if there is none."""
    table = BatchPartitionedTable(spark, root, schema, column="version")
    if not any(before is None or v < before for v in table.batch_ids()):
        return None
    return table.latest(before)


def create_comment_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the comments and word tables if they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.comments ({STORED_COMMENTS_DDL}) USING parquet"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.word_table "
        "(community string, ngram string, frequency bigint, mean_sentiment double) USING parquet"
    )
