"""Publishing stored and streamed comments as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.plans.context import JobContext
from chatterlens.sinks.archive import add_to_archive, archived_comments, create_archive
from chatterlens.storage import new_folder
from chatterlens.streaming.jobs import DRAIN, LiveComments

ARCHIVE_COMMENTS_SQL = """
SELECT community, CAST(make_timestamp(created::BIGINT * 1000000) AS DATE) AS day, count(*) AS comments,
       min(created)::BIGINT AS first_created, max(created)::BIGINT AS last_created
FROM stored_comments GROUP BY ALL
"""


def archive_comments(
    spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None
) -> DataFrame:
    """Add the stored comments to the archive ``table`` and list its parts with their size and time range.

    The table is created at ``location`` if it is absent. Without a name each
    call makes an archive of its own in the shared folder.
    """
    comments = JobContext(spark, data_dir).tables.stored_comments
    table = table or f"comment_archive_{uuid.uuid4().hex}"
    create_archive(spark, table, comments, location or new_folder(spark, "comment_archive"))
    add_to_archive(comments, table)
    created = F.col("created").cast("long")
    return (
        archived_comments(spark, table)
        .groupBy("community", "day")
        .agg(F.count(F.lit(1)).alias("comments"), F.min(created).alias("first_created"), F.max(created).alias("last_created"))
    )


def ingest_into_table(spark: SparkSession, data_dir: str, table: str, run_dir: str) -> DataFrame:
    """Drain the message stream into the catalog table ``table``, which is created if it is absent, and return it.

    The stream's state lies in ``run_dir``. A later call with the same folder
    reads only new messages; comments edited since replace their former version.
    """
    comments = LiveComments(spark, data_dir, run_dir, ("comments",), DRAIN).drain().pipeline.comments()
    create_archive(spark, table, comments, f"{run_dir}/table")
    add_to_archive(comments, table)
    return archived_comments(spark, table)
