"""Streaming jobs equal their batch results, across restarts and replays."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows

from chatterlens.operators import words
from chatterlens.plans import messages
from chatterlens.plans.context import JobContext
from chatterlens.sources import messages as msg
from chatterlens.streaming import jobs
from chatterlens.streaming.pipeline import CommentPipeline


def _same(a, b, columns=None, tol=1e-9):
    cols = columns or a.columns
    assert_same_rows(spark_rows(a, cols), spark_rows(b, cols), tol)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_stream_dedup_equals_batch(spark, folder):
    _same(jobs.stream_dedup(spark, folder), messages.stream_dedup_batch(spark, folder))


def _split_messages(spark, data_dir, files):
    folder = jobs.new_run_dir(spark, "test_split") + "/messages"
    m = spark.read.parquet(f"{data_dir}/comment_messages.parquet")
    # Files in reverse send-time order: later copies may arrive before earlier ones.
    m.repartitionByRange(files, F.col("timestamp").desc()).write.parquet(folder)
    return folder


def test_watermarked_dedup_keeps_one_row_per_key_within_limit(spark, data_dir):
    got = jobs.watermarked_dedup(spark, data_dir)
    decoded = msg.decode_messages(
        spark.read.parquet(f"{data_dir}/comment_messages.parquet"), keep=("partition", "offset")
    ).where(F.col("id").isNotNull() & F.col("created").isNotNull())
    keys = decoded.select("id", "created").distinct().count()
    assert keys <= got.count() <= decoded.count()
    assert got.select("id", "created").distinct().count() == keys
