"""A lasting catalog table of comments, laid out by community and day.

A part holds one community's comments of one UTC day, in its own folder, so a
query on some communities and days reads their folders only. Hive-style folders
cannot tell a missing name from an empty one; the partition column ``part``
therefore holds the name behind a sign, and a different sign where it is missing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.timefns import event_time
from chatterlens.sinks.tables import listing

KEY = ["id", "created"]
PART = ["part", "day"]


def part_of(community: Column) -> Column:
    return F.coalesce(F.concat(F.lit("+"), community), F.lit("-"))


def create_archive(spark: SparkSession, table: str, columns: DataFrame, location: str) -> None:
    """Create the table for comments with the given columns, if it is absent; parts found at its location are taken over."""
    if spark.catalog.tableExists(table):
        return
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    spark.sql(
        f"CREATE TABLE {table} ({fields}, part string, day date) USING parquet "
        f"PARTITIONED BY (part, day) LOCATION '{location}'"
    )
    if listing(spark, location):
        spark.sql(f"MSCK REPAIR TABLE {table}")


def add_to_archive(comments: DataFrame, table: str) -> None:
    """Add the comments that the archive lacks, and replace those that it holds, by id and creation time, with other content.

    Only parts with something new are written again, each as a whole and in
    few files: Spark splits a part over several tasks only where it is large.
    An interrupted run leaves whole parts behind, and the next one completes them.
    """
    spark = comments.sparkSession
    archive = spark.table(table)
    time = event_time("created")
    incoming = comments.withColumns(
        {"timestamp": time, "part": part_of(F.col("community")), "day": F.to_date(time)}
    ).dropDuplicates(KEY)
    content = F.xxhash64(*archive.columns).alias("_content")  # compared for equal keys only
    near = archive.join(incoming.select(*PART).distinct(), PART, "left_semi").select(*PART, *KEY, content)
    fresh = incoming.select("*", content).join(near, [*PART, *KEY, "_content"], "left_anti")
    kept = archive.join(fresh.select(*PART).distinct(), PART, "left_semi").join(fresh, [*PART, *KEY], "left_anti")
    rows = fresh.select(*archive.columns).unionAll(kept.select(*archive.columns)).hint("rebalance", *PART)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def archived_comments(
    spark: SparkSession, table: str, communities: list[str | None] | None = None, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Comments of some communities and days, both ends included, read from their parts alone."""
    found = spark.table(table)
    if communities is not None:
        found = found.where(F.col("part").isin(["-" if c is None else f"+{c}" for c in communities]))
    if first is not None:
        found = found.where(F.col("day") >= F.lit(first))
    if last is not None:
        found = found.where(F.col("day") <= F.lit(last))
    return found.drop("part")
